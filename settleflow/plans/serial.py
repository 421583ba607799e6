"""Serial settlement: each order settles before the next event is read.

Under this schedule a verdict's commit or release applies right after the
event that completes its reply pair, so a released hold can help a later
order. That couples customers to products, and no single partitioning
computes it in one pass. It is solved by fixed-point rounds:

1. Candidate pairs (a payment reply and a stock reply of one order id within
   the bound) do not depend on decisions; they are computed once.
2. Each round folds the payment side and then the stock side. Besides its own
   events, each entity's stream carries one *effect row* per pair whose
   verdict lands on it, placed right after the event completing the pair.
   The effect uses the decision just made in the same stream when the pair
   is completed by that very event, and the previous round's decision
   otherwise.
3. The first round folds every entity. A later one folds only customers and
   products of which a pair's decision has changed since their last fold; all
   others would come out the same. So the work of a round follows what the
   round before it changed, not the length of the log.
4. Rounds stop when no decision changes. The earliest wrong decision is
   always corrected within a round, so the rounds end; the fixed point is the
   serial result, which is unique. Only if the earliest changed decision fails
   to move on does it raise, rather than return an unsettled result.

Each round's results are written to the checkpoint folder, cutting lineage.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, LongType, StructField, StructType

from settleflow.operators.ledger import (
    ACCEPT,
    COMMIT,
    EVENT,
    LEDGER_PASSTHROUGH,
    OPENING,
    PAYMENT,
    REJECT,
    RELEASE,
    RESERVE,
    STOCK,
    Side,
    action,
    fold,
    reply_text,
)
from settleflow.operators.reply_join import DEFAULT_BOUND_SECONDS, pair_replies
from settleflow.functions.verdict import verdict_source, verdict_status
from settleflow.plans.settlement import replies_of, with_closing
from settleflow.sources.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SerialDidNotSettle(RuntimeError):
    """The rounds make no progress; no partial result is returned."""


_OUT = StructType(
    [
        StructField("_k", LongType(), True),
        StructField("_o", ByteType(), True),
        StructField("seq", LongType(), True),
        StructField("_reply", ByteType(), True),
        StructField("_a", LongType(), True),
        StructField("_r", LongType(), True),
    ]
)
CLOSING_KIND = 2


def _serial_partition(batches, is_payment: bool):
    """Fold events and verdict effects of one sorted partition."""
    cur = None
    have = False
    a = r = 0
    last_seq = None
    last_reply = 0
    for batch in batches:
        n = batch.num_rows
        k = batch.column("_k").to_numpy(zero_copy_only=False).tolist()
        kind = batch.column("_o").to_numpy(zero_copy_only=False).tolist()
        seq = pc.fill_null(batch.column("seq"), -1).to_numpy(zero_copy_only=False).tolist()
        eff = pc.fill_null(batch.column("_eff"), 0).to_numpy(zero_copy_only=False).tolist()
        act = pc.fill_null(batch.column("_act"), 0).to_numpy(zero_copy_only=False).tolist()
        q = pc.fill_null(batch.column("_q"), 0).to_numpy(zero_copy_only=False).tolist()
        a0 = pc.fill_null(batch.column("_a0"), 0).to_numpy(zero_copy_only=False).tolist()
        r0 = pc.fill_null(batch.column("_r0"), 0).to_numpy(zero_copy_only=False).tolist()
        pv = pc.fill_null(batch.column("_pv"), 0).to_numpy(zero_copy_only=False).tolist()
        sv = pc.fill_null(batch.column("_sv"), 0).to_numpy(zero_copy_only=False).tolist()
        fseq = pc.fill_null(batch.column("_fseq"), -2).to_numpy(zero_copy_only=False).tolist()
        gseq = pc.fill_null(batch.column("_gseq"), -2).to_numpy(zero_copy_only=False).tolist()
        out = ([], [], [], [], [], [])
        for i in range(n):
            ki = k[i]
            if ki != cur:
                if have:
                    _emit(out, cur, CLOSING_KIND, None, 0, a, r)
                cur, have, last_seq, last_reply = ki, False, None, 0
            if kind[i] == OPENING:
                a, r, have = a0[i], r0[i], True
                continue
            if not have:
                continue
            if eff[i]:
                if is_payment:
                    p = last_reply if last_seq == fseq[i] else pv[i]
                    s = sv[i]
                    if p == ACCEPT and s == ACCEPT:
                        r -= q[i]
                    elif p == ACCEPT and s == REJECT:
                        a += q[i]
                        r -= q[i]
                else:
                    p = pv[i]
                    s = last_reply if last_seq == gseq[i] else sv[i]
                    if p == ACCEPT and s == ACCEPT:
                        r -= q[i]
                    elif p == REJECT and s == ACCEPT:
                        a += q[i]
                        r -= q[i]
                continue
            s_i = seq[i]
            if s_i == last_seq:
                continue
            last_seq = s_i
            last_reply = 0
            c = act[i]
            if c == RESERVE:
                if q[i] <= a:
                    a -= q[i]
                    r += q[i]
                    last_reply = ACCEPT
                else:
                    last_reply = REJECT
                _emit(out, ki, EVENT, s_i, last_reply, a, r)
            elif c == COMMIT:
                r -= q[i]
            elif c == RELEASE:
                a += q[i]
                r -= q[i]
        if out[0]:
            yield _batch(*out)
    if have:
        yield _batch([cur], [CLOSING_KIND], [None], [0], [a], [r])


def _emit(out, *values):
    for column, value in zip(out, values):
        column.append(value)


def _batch(k, kind, seq, reply, a, r):
    return pa.RecordBatch.from_arrays(
        [
            pa.array(k, type=pa.int64()),
            pa.array(kind, type=pa.int8()),
            pa.array(seq, type=pa.int64()),
            pa.array(reply, type=pa.int8()),
            pa.array(a, type=pa.int64()),
            pa.array(r, type=pa.int64()),
        ],
        names=["_k", "_o", "seq", "_reply", "_a", "_r"],
    )


def _serial_fold(order_log: DataFrame, effects: DataFrame, entities: DataFrame, side: Side) -> DataFrame:
    """Reservation decisions (``_o`` = 1) and closing balances (``_o`` = 2) of one side."""
    ev = order_log.where(F.col(side.key).isNotNull()).select(
        F.col(side.key).cast("long").alias("_k"),
        F.lit(EVENT).cast("byte").alias("_o"),
        F.col("seq"),
        F.lit(0).cast("byte").alias("_eff"),
        action(side).alias("_act"),
        F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long")).alias("_q"),
    )
    eff = effects.select(
        F.col("_k"),
        F.lit(EVENT).cast("byte").alias("_o"),
        F.col("pos").alias("seq"),
        F.lit(1).cast("byte").alias("_eff"),
        F.col("_q"),
        F.col("_pv").cast("byte"),
        F.col("_sv").cast("byte"),
        F.col("_fseq"),
        F.col("_gseq"),
    )
    op = entities.select(
        F.col("id").cast("long").alias("_k"),
        F.lit(OPENING).cast("byte").alias("_o"),
        F.col(side.available).cast("long").alias("_a0"),
        F.col(side.reserved).cast("long").alias("_r0"),
    ).where(F.col("_k").isNotNull())
    merged = ev.unionByName(eff, allowMissingColumns=True).unionByName(op, allowMissingColumns=True)
    is_payment = side.name == PAYMENT.name

    def run(batches):
        return _serial_partition(batches, is_payment)

    return (
        merged.repartition(F.col("_k"))
        .sortWithinPartitions("_k", "_o", "seq", "_eff")
        .mapInArrow(run, _OUT)
    )


def _decisions(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("_o") == EVENT).select("seq", F.col("_reply").alias("reply"))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once. Its size is known from then on, so joins with the few rows that change are broadcast."""
    return stored(df, "serial")


@dataclass
class _Folds:
    """The latest fold of every entity of one side: the first one, and those of entities folded again."""

    first: DataFrame
    again: DataFrame | None = None

    def rows(self) -> DataFrame:
        if self.again is None:
            return self.first
        return self.first.join(self.again.select("_k").distinct(), "_k", "left_anti").unionByName(self.again)

    def decisions(self) -> DataFrame:
        return _decisions(self.rows())

    def replace(self, new: DataFrame) -> DataFrame:
        """Take over ``new`` folds of some entities; returns ``seq`` of the decisions that differ from before."""
        changed = _changed(self.decisions(), _decisions(new))
        if self.again is not None:
            new = _kept(self.again.join(new.select("_k").distinct(), "_k", "left_anti").unionByName(new))
        self.again = new
        return changed


@dataclass
class SerialResult:
    verdicts: DataFrame
    customers: DataFrame
    products: DataFrame
    rounds: int


def serial_settlement(
    order_log: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    bound_seconds: float = DEFAULT_BOUND_SECONDS,
) -> SerialResult:
    """Settle the log one event at a time; see the module notes for the method."""
    cols = LEDGER_PASSTHROUGH
    pay0 = _kept(fold(order_log, customers, PAYMENT, cols))
    stock0 = _kept(fold(order_log, products, STOCK, cols))
    pay_replies = replies_of(pay0)
    stock_replies = replies_of(stock0)
    pairs = _kept(
        pair_replies(pay_replies, stock_replies, key="id", bound_seconds=bound_seconds).select(
            F.col("p_id").alias("id"),
            F.col("p_seq").alias("_fseq"),
            F.col("s_seq").alias("_gseq"),
            F.col("p_customer_id").alias("customer_id"),
            F.col("p_product_id").alias("product_id"),
            F.col("p_product_count").alias("product_count"),
            F.col("p_price").alias("price"),
            F.greatest(F.col("p_ts"), F.col("s_ts")).alias("ts"),
            F.greatest(F.col("p_seq"), F.col("s_seq")).alias("pos"),
        )
    )
    code = F.when(F.col("status") == "ACCEPT", F.lit(ACCEPT)).otherwise(F.lit(REJECT)).cast("byte")
    decided_p = _kept(pay_replies.select("seq", code.alias("reply")))
    decided_s = _kept(stock_replies.select("seq", code.alias("reply")))

    def with_decisions(p: DataFrame, s: DataFrame) -> DataFrame:
        return pairs.join(p.select(F.col("seq").alias("_fseq"), F.col("reply").alias("_pv")), "_fseq").join(
            s.select(F.col("seq").alias("_gseq"), F.col("reply").alias("_sv")), "_gseq"
        )

    def effects(p: DataFrame, s: DataFrame, side: Side) -> DataFrame:
        return with_decisions(p, s).select(
            F.col(side.key).alias("_k"), "pos", "_fseq", "_gseq", "_pv", "_sv", F.col(side.qty).cast("long").alias("_q"))

    def fold_again(entities: DataFrame, side: Side, changed_p: DataFrame, changed_s: DataFrame) -> DataFrame:
        """The side's entities with a pair of which a decision has changed, folded with the latest decisions."""
        touched = (
            pairs.join(changed_p.withColumnRenamed("seq", "_fseq"), "_fseq", "left_semi").select(side.key)
            .unionByName(pairs.join(changed_s.withColumnRenamed("seq", "_gseq"), "_gseq", "left_semi").select(side.key))
            .distinct())
        own = effects(payments.decisions(), stocks.decisions(), side).join(touched.withColumnRenamed(side.key, "_k"), "_k", "left_semi")
        log = order_log.join(touched, side.key, "left_semi")
        return _kept(_serial_fold(log, own, entities.join(touched.withColumnRenamed(side.key, "id"), "id", "left_semi"), side))

    payments = _Folds(_kept(_serial_fold(order_log, effects(decided_p, decided_s, PAYMENT), customers, PAYMENT)))
    changed_p = _changed(decided_p, payments.decisions())
    stocks = _Folds(_kept(_serial_fold(order_log, effects(payments.decisions(), decided_s, STOCK), products, STOCK)))
    changed_s = _changed(decided_s, stocks.decisions())
    rounds, earliest = 1, None
    while (first := changed_p.unionByName(changed_s).agg(F.min("seq")).first()[0]) is not None:
        if earliest is not None and first <= earliest:
            raise SerialDidNotSettle(f"decisions at seq {first} keep changing after {rounds} rounds")
        earliest = first
        rounds += 1
        before_s = changed_s
        changed_p = payments.replace(fold_again(customers, PAYMENT, changed_p, before_s))
        changed_s = stocks.replace(fold_again(products, STOCK, changed_p, before_s))

    final = with_decisions(payments.decisions(), stocks.decisions())
    p_text, s_text = reply_text(F.col("_pv")), reply_text(F.col("_sv"))
    verdicts = final.select(
        "id",
        F.col("_fseq").alias("payment_seq"),
        F.col("_gseq").alias("stock_seq"),
        "customer_id",
        "product_id",
        "product_count",
        "price",
        verdict_status(p_text, s_text).alias("status"),
        verdict_source(p_text, s_text).alias("source"),
        "ts",
    )

    def closing(folded: DataFrame, side: Side) -> DataFrame:
        return folded.where(F.col("_o") == CLOSING_KIND).select(
            F.col("_k").alias("id"), F.col("_a").alias(side.available), F.col("_r").alias(side.reserved)
        )

    return SerialResult(
        verdicts,
        with_closing(customers, closing(payments.rows(), PAYMENT), PAYMENT),
        with_closing(products, closing(stocks.rows(), STOCK), STOCK),
        rounds,
    )


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """``seq`` of the decisions that differ between two folds of the same reservations."""
    joined = before.select("seq", F.col("reply").alias("_before")).join(after, "seq")
    return _kept(joined.where("reply != _before").select("seq"))


__all__ = ["SerialResult", "SerialDidNotSettle", "serial_settlement"]
