"""The ledger rule: an ordered fold of order events per customer or product.

Each customer (payment side) or product (stock side) holds an available
amount ``a`` and a reserved amount ``r``. Events are applied in log order:

* ``NEW``: if the quantity fits (``q <= a``) it is held (``a - q``, ``r + q``)
  and the reply is ``ACCEPT``; otherwise the reply is ``REJECT``.
* ``CONFIRMED``: the held quantity is spent (``r - q``).
* ``ROLLBACK`` whose ``source`` is another non-null side: the hold is released
  (``a + q``, ``r - q``). The refusing side itself holds nothing.
* anything else changes nothing and gets no reply.

A rejected order consumes nothing, so this is a fold and not a running sum.

Plan: the opening balances are unioned into the event stream as the first row
of each key, so one hash exchange on the entity key feeds a sort by
``(key, seq)`` and a ``mapInArrow`` fold that holds one balance at a time and
carries it across Arrow batches. There is no join and no per-key collection;
hot keys are settled in parallel apart from it. Copies of one log row
(same ``seq``) sort next to each other and are applied once.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import BooleanType, ByteType, LongType, StructField, StructType

from settleflow.operators.hot_keys import hot_keys, settle_hot

# The fold runs on executors; ship this module's code with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Side:
    """Parameters that turn the shared rule into the payment or the stock ledger."""

    name: str
    key: str
    qty: str
    available: str
    reserved: str
    topic: str


PAYMENT = Side("PAYMENT", "customer_id", "price", "amount_available", "amount_reserved", "payment-orders")
STOCK = Side("STOCK", "product_id", "product_count", "available_items", "reserved_items", "stock-orders")

# What an event does to a balance, decided JVM-side before the fold.
NOOP, RESERVE, COMMIT, RELEASE = 0, 1, 2, 3
# Reply codes produced by the fold.
NO_REPLY, ACCEPT, REJECT = 0, 1, 2
# Row kinds inside the fold's input and output. OPENING sets an entity's
# balances (also mid-stream, for a table edit); DROP removes the entity.
OPENING, EVENT, CLOSING, DROP = 0, 1, 2, 3


def action(side: Side, status: Column | None = None, source: Column | None = None) -> Column:
    """The balance action of an event; statuses are compared exactly."""
    status = F.col("status") if status is None else status
    source = F.col("source") if source is None else source
    return (
        F.when(status == "NEW", F.lit(RESERVE))
        .when(status == "CONFIRMED", F.lit(COMMIT))
        .when((status == "ROLLBACK") & source.isNotNull() & (source != side.name), F.lit(RELEASE))
        .otherwise(F.lit(NOOP))
        .cast("byte")
    )


def error_reason(found: Column, status: Column | None = None, source: Column | None = None) -> Column:
    """Why the ledger skipped an event, in precedence order, or null."""
    status = F.col("status") if status is None else status
    source = F.col("source") if source is None else source
    return (
        F.when(~found, F.lit("unknown_entity"))
        .when(status.isNull(), F.lit("null_status"))
        .when((status == "ROLLBACK") & source.isNull(), F.lit("null_source"))
    )


def reply_text(code: Column) -> Column:
    return F.when(code == ACCEPT, F.lit("ACCEPT")).when(code == REJECT, F.lit("REJECT"))


_FOLD_FIELDS = [
    StructField("_reply", ByteType(), True),
    StructField("_a", LongType(), True),
    StructField("_r", LongType(), True),
    StructField("_found", BooleanType(), True),
]


def _fold_partition(batches, emit_closing: bool, passthrough: list[str]):
    """Fold one sorted partition; state survives Arrow batch boundaries."""
    cur_key = None
    have = False
    last_seq = None
    a = r = 0
    schema = None
    for batch in batches:
        schema = batch.schema
        n = batch.num_rows
        k = batch.column("_k").to_numpy(zero_copy_only=False).tolist()
        kind = batch.column("_o").to_numpy(zero_copy_only=False).tolist()
        seq = pc.fill_null(batch.column("seq"), -1).to_numpy(zero_copy_only=False).tolist()
        act = pc.fill_null(batch.column("_act"), 0).to_numpy(zero_copy_only=False).tolist()
        q = pc.fill_null(batch.column("_q"), 0).to_numpy(zero_copy_only=False).tolist()
        a0 = pc.fill_null(batch.column("_a0"), 0).to_numpy(zero_copy_only=False).tolist()
        r0 = pc.fill_null(batch.column("_r0"), 0).to_numpy(zero_copy_only=False).tolist()
        keep = np.zeros(n, dtype=bool)
        found = np.zeros(n, dtype=bool)
        reply = np.zeros(n, dtype=np.int8)
        out_a = np.zeros(n, dtype=np.int64)
        out_r = np.zeros(n, dtype=np.int64)
        closing_k, closing_a, closing_r = [], [], []
        for i in range(n):
            ki = k[i]
            if ki != cur_key:
                if emit_closing and have:
                    closing_k.append(cur_key)
                    closing_a.append(a)
                    closing_r.append(r)
                cur_key, have, last_seq = ki, False, None
            if kind[i] == OPENING:
                a, r, have = a0[i], r0[i], True
                continue
            if kind[i] == DROP:
                have = False
                continue
            s = seq[i]
            if s == last_seq:
                continue
            last_seq = s
            keep[i] = True
            if not have:
                continue
            found[i] = True
            c = act[i]
            if c == RESERVE:
                qi = q[i]
                if qi <= a:
                    a -= qi
                    r += qi
                    reply[i] = ACCEPT
                else:
                    reply[i] = REJECT
            elif c == COMMIT:
                r -= q[i]
            elif c == RELEASE:
                qi = q[i]
                a += qi
                r -= qi
            out_a[i] = a
            out_r[i] = r
        yield _event_batch(batch, keep, found, reply, out_a, out_r, passthrough)
        if closing_k:
            yield _closing_batch(batch.schema, closing_k, closing_a, closing_r, passthrough)
    if emit_closing and have:
        yield _closing_batch(schema, [cur_key], [a], [r], passthrough)


def _event_batch(batch, keep, found, reply, out_a, out_r, passthrough):
    mask = pa.array(keep)
    cols = [batch.column("_k").filter(mask), batch.column("_o").filter(mask)]
    cols += [batch.column(c).filter(mask) for c in passthrough]
    invalid = ~found[keep]
    cols += [
        pa.array(reply[keep], type=pa.int8()),
        pa.array(out_a[keep], type=pa.int64(), mask=invalid),
        pa.array(out_r[keep], type=pa.int64(), mask=invalid),
        pa.array(found[keep], type=pa.bool_()),
    ]
    names = ["_k", "_o", *passthrough, "_reply", "_a", "_r", "_found"]
    return pa.RecordBatch.from_arrays(cols, names=names)


def _closing_batch(in_schema, keys, avail, reserved, passthrough):
    n = len(keys)
    cols = [pa.array(keys, type=pa.int64()), pa.array([CLOSING] * n, type=pa.int8())]
    names = ["_k", "_o"]
    for c in passthrough:
        cols.append(pa.nulls(n, type=in_schema.field(c).type))
        names.append(c)
    cols += [
        pa.array([NO_REPLY] * n, type=pa.int8()),
        pa.array(avail, type=pa.int64()),
        pa.array(reserved, type=pa.int64()),
        pa.array([True] * n, type=pa.bool_()),
    ]
    names += ["_reply", "_a", "_r", "_found"]
    return pa.RecordBatch.from_arrays(cols, names=names)


def fold(
    events: DataFrame,
    openings: DataFrame,
    side: Side,
    passthrough: list[str],
    *,
    act: Column | None = None,
    emit_closing: bool = False,
    hot: list[int] | None = None,
) -> DataFrame:
    """Run the ledger rule over ``events`` starting from ``openings``.

    ``events`` needs ``seq``, the side's key and quantity columns, ``status`` and
    ``source``; rows with a null key are not events of this side. ``openings``
    holds ``id`` and the side's available and reserved columns, one row per
    entity. ``act`` overrides the per-event action (see :func:`action`).
    ``passthrough`` must include ``seq``.

    Entities with more events than one core's share are settled in parallel
    (see :mod:`settleflow.operators.hot_keys`), all others in order. ``hot``
    names them where the caller knows them, which saves counting.

    Returns the passthrough columns plus ``_k`` (entity key), ``_o`` (1 for an
    event, 2 for an entity's closing balance), ``_reply`` (0 none, 1 accept,
    2 reject), ``_a``/``_r`` (balances after the event; null for an unknown
    entity) and ``_found``.
    """
    act = action(side) if act is None else act
    ev = events.where(F.col(side.key).isNotNull()).select(
        F.col(side.key).cast("long").alias("_k"),
        act.alias("_act"),
        F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long")).alias("_q"),
        *[F.col(c) for c in passthrough],
    )
    op = openings.select(
        F.col("id").cast("long").alias("_k"),
        F.col(side.available).cast("long").alias("_a0"),
        F.col(side.reserved).cast("long").alias("_r0"),
    ).where(F.col("_k").isNotNull())
    keys = hot_keys(ev) if hot is None else hot
    if not keys:
        return _sequential_fold(ev, op, passthrough, emit_closing)
    is_hot = F.col("_k").isin(keys)
    settled, closings = settle_hot(ev.where(is_hot), op.where(is_hot))
    # An opening without events passes through the fold as the entity's closing balance.
    folded = _sequential_fold(
        ev.where(~is_hot), op.where(~is_hot).unionByName(closings), passthrough, emit_closing
    )
    return folded.unionByName(settled.withColumn("_o", F.lit(EVENT).cast("byte")).select(*folded.columns))


def _sequential_fold(ev: DataFrame, op: DataFrame, passthrough: list[str], emit_closing: bool) -> DataFrame:
    """One hash exchange on the key, a sort by (key, seq), and the streaming fold."""
    merged = ev.withColumn("_o", F.lit(EVENT).cast("byte")).unionByName(
        op.withColumn("_o", F.lit(OPENING).cast("byte")), allowMissingColumns=True
    )
    in_fields = {f.name: f for f in merged.schema.fields}
    out_schema = StructType(
        [StructField("_k", LongType(), True), StructField("_o", ByteType(), True)]
        + [in_fields[c] for c in passthrough]
        + _FOLD_FIELDS
    )
    cols = list(passthrough)

    def run(batches):
        return _fold_partition(batches, emit_closing, cols)

    return (
        merged.repartition(F.col("_k"))
        .sortWithinPartitions("_k", "_o", "seq")
        .mapInArrow(run, out_schema)
    )


def fold_with_controls(
    events: DataFrame,
    openings: DataFrame,
    controls: DataFrame,
    side: Side,
    passthrough: list[str],
    position: Column,
    *,
    emit_closing: bool = False,
) -> DataFrame:
    """The ledger fold with table edits interleaved as control rows.

    ``controls`` has ``id``, ``_pos``, ``effect`` (``"write"`` sets the
    balances from the side's columns, ``"delete"`` removes the entity) and the
    side's balance columns. Events are placed by ``position``; at an equal
    position a control row comes first. Openings come before everything.
    """
    ev = events.where(F.col(side.key).isNotNull()).select(
        F.col(side.key).cast("long").alias("_k"),
        position.cast("long").alias("_pos"),
        F.lit(1).cast("byte").alias("_lane"),
        F.lit(EVENT).cast("byte").alias("_o"),
        action(side).alias("_act"),
        F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long")).alias("_q"),
        *[F.col(c) for c in passthrough],
    )
    op = openings.select(
        F.col("id").cast("long").alias("_k"),
        F.lit(-(2**63)).cast("long").alias("_pos"),
        F.lit(0).cast("byte").alias("_lane"),
        F.lit(OPENING).cast("byte").alias("_o"),
        F.col(side.available).cast("long").alias("_a0"),
        F.col(side.reserved).cast("long").alias("_r0"),
    ).where(F.col("_k").isNotNull())
    ctl = controls.select(
        F.col("id").cast("long").alias("_k"),
        F.col("_pos").cast("long").alias("_pos"),
        F.lit(0).cast("byte").alias("_lane"),
        F.col("edit_seq").cast("long").alias("seq"),
        F.when(F.col("effect") == "delete", F.lit(DROP)).otherwise(F.lit(OPENING)).cast("byte").alias("_o"),
        F.col(side.available).cast("long").alias("_a0"),
        F.col(side.reserved).cast("long").alias("_r0"),
    ).where(F.col("_k").isNotNull())
    merged = ev.unionByName(op, allowMissingColumns=True).unionByName(ctl, allowMissingColumns=True)
    in_fields = {f.name: f for f in merged.schema.fields}
    out_schema = StructType(
        [StructField("_k", LongType(), True), StructField("_o", ByteType(), True)]
        + [in_fields[c] for c in passthrough]
        + _FOLD_FIELDS
    )
    cols = list(passthrough)

    def run(batches):
        return _fold_partition(batches, emit_closing, cols)

    return (
        merged.repartition(F.col("_k"))
        .sortWithinPartitions("_k", "_pos", "_lane", "seq")
        .mapInArrow(run, out_schema)
    )


LEDGER_PASSTHROUGH = ["seq", "key", "id", "customer_id", "product_id", "status", "source", "price", "product_count", "ts"]


def ledger_rows(folded: DataFrame, side: Side) -> DataFrame:
    """Event rows of a fold as the ledger's public columns."""
    return folded.where(F.col("_o") == EVENT).select(
        "seq",
        "id",
        F.col(side.key),
        "status",
        "source",
        F.coalesce(F.col(side.qty), F.lit(0)).alias(side.qty),
        reply_text(F.col("_reply")).alias("reply"),
        F.col("_a").alias(side.available),
        F.col("_r").alias(side.reserved),
        error_reason(F.col("_found")).alias("error"),
    )


def closing_balances(folded: DataFrame, side: Side) -> DataFrame:
    """One row per known entity with its balances after its last event."""
    return folded.where(F.col("_o") == CLOSING).select(
        F.col("_k").alias("id"), F.col("_a").alias(side.available), F.col("_r").alias(side.reserved)
    )


def run_ledger(order_log: DataFrame, entities: DataFrame, side: Side, *, emit_closing: bool = False) -> DataFrame:
    """The full ledger fold over an order log, every status included."""
    return fold(order_log, entities, side, LEDGER_PASSTHROUGH, emit_closing=emit_closing)
