"""Batch settlement of an order log against customer balances and product stock.

``burst`` schedule: every event of the log is decided before any new verdict
applies. Each ledger folds the whole log once (one shuffle per side), the
replies of ``NEW`` events are paired into verdicts (one shuffle on the order
id and time bucket), and the verdicts' commits and releases are summed per
entity with map-side partial aggregation before they meet the closing
balances. The hot-key cost is only in the folds, which stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.operators.ledger import (
    EVENT,
    LEDGER_PASSTHROUGH,
    PAYMENT,
    STOCK,
    Side,
    closing_balances,
    fold,
    ledger_rows,
    reply_text,
)
from settleflow.operators.reply_join import DEFAULT_BOUND_SECONDS, pair_replies, verdicts_from_pairs
from pyspark import StorageLevel

def replies_of(folded: DataFrame) -> DataFrame:
    """Reply rows of a fold: the event's body with its status replaced by the reply."""
    return folded.where((F.col("_o") == EVENT) & F.col("_found") & (F.col("_reply") > 0)).select(
        "seq",
        "key",
        "id",
        "ts",
        "customer_id",
        "product_id",
        F.coalesce(F.col("product_count"), F.lit(0)).alias("product_count"),
        F.coalesce(F.col("price"), F.lit(0)).alias("price"),
        reply_text(F.col("_reply")).alias("status"),
        "source",
    )


_FOLD_COLUMNS = LEDGER_PASSTHROUGH


def reservation_fold(order_log: DataFrame, entities: DataFrame, side: Side) -> DataFrame:
    """The side's fold over ``NEW`` events alone, as the reservation decisions."""
    return fold(order_log.where(F.col("status") == "NEW"), entities, side, _FOLD_COLUMNS)


def reservations(order_log: DataFrame, entities: DataFrame, side: Side) -> DataFrame:
    """Reservation decisions for ``NEW`` events of known entities, in the reserve view."""
    folded = reservation_fold(order_log, entities, side)
    return folded.where((F.col("_o") == EVENT) & F.col("_found")).select(
        "seq",
        "id",
        F.col(side.key),
        F.coalesce(F.col(side.qty), F.lit(0)).alias(side.qty),
        reply_text(F.col("_reply")).alias("reply"),
        F.col("_a").alias(side.available),
        F.col("_r").alias(side.reserved),
    )


def verdicts_of(payment_replies: DataFrame, stock_replies: DataFrame, bound_seconds: float) -> DataFrame:
    """Pair replies on the order id and turn each pair into a verdict."""
    pairs = pair_replies(payment_replies, stock_replies, key="id", bound_seconds=bound_seconds)
    return verdicts_from_pairs(pairs)


def order_verdicts(
    order_log: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    bound_seconds: float = DEFAULT_BOUND_SECONDS,
) -> DataFrame:
    """Decide every submitted order from the opening balances and stock.

    Only ``NEW`` events take part; each side folds them per entity, and every
    payment reply pairs with every stock reply of the same order id sent within
    the bound.
    """
    pay = replies_of(reservation_fold(order_log, customers, PAYMENT))
    stock = replies_of(reservation_fold(order_log, products, STOCK))
    return verdicts_of(pay, stock, bound_seconds)


@dataclass
class Settlement:
    """All outputs of one burst settlement; every member is a lazy DataFrame."""

    payment_fold: DataFrame
    stock_fold: DataFrame
    verdicts: DataFrame
    customers: DataFrame
    products: DataFrame

    def payment_ledger(self) -> DataFrame:
        return ledger_rows(self.payment_fold, PAYMENT)

    def stock_ledger(self) -> DataFrame:
        return ledger_rows(self.stock_fold, STOCK)

    def payment_replies(self) -> DataFrame:
        return replies_of(self.payment_fold)

    def stock_replies(self) -> DataFrame:
        return replies_of(self.stock_fold)

    def release(self) -> None:
        """Drop the persisted folds once every output that needs them is written."""
        self.payment_fold.unpersist()
        self.stock_fold.unpersist()


def verdict_effects(verdicts: DataFrame, side: Side) -> DataFrame:
    """Per entity, the quantity committed and released by a batch of verdicts.

    A ``CONFIRMED`` verdict spends the hold on both sides; a ``ROLLBACK``
    refused by the other side releases this side's hold. Quantities come from
    the verdict, i.e. from the payment reply's row.
    """
    other = "STOCK" if side.name == "PAYMENT" else "PAYMENT"
    qty = F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long"))
    return (
        verdicts.where(F.col(side.key).isNotNull())
        .groupBy(F.col(side.key).alias("id"))
        .agg(
            F.sum(F.when(F.col("status") == "CONFIRMED", qty).otherwise(0)).alias("_committed"),
            F.sum(
                F.when((F.col("status") == "ROLLBACK") & (F.col("source") == other), qty).otherwise(0)
            ).alias("_released"),
        )
    )


def apply_effects(table: DataFrame, closing: DataFrame, effects: DataFrame, side: Side) -> DataFrame:
    """The entity table with closing balances, then commits and releases, applied."""
    a, r = side.available, side.reserved
    cols = list(table.columns)
    joined = (
        table.join(closing.withColumnRenamed(a, "_ca").withColumnRenamed(r, "_cr"), "id", "left")
        .join(effects, "id", "left")
    )
    committed = F.coalesce(F.col("_committed"), F.lit(0))
    released = F.coalesce(F.col("_released"), F.lit(0))
    new_a = F.coalesce(F.col("_ca"), F.col(a)) + released
    new_r = F.coalesce(F.col("_cr"), F.col(r)) - committed - released
    return joined.select(*[new_a.alias(a) if c == a else new_r.alias(r) if c == r else F.col(c) for c in cols])


def with_closing(table: DataFrame, closing: DataFrame, side: Side) -> DataFrame:
    """The entity table with each entity's closing balances from a fold, others unchanged."""
    a, r = side.available, side.reserved
    joined = table.join(closing.withColumnRenamed(a, "_ca").withColumnRenamed(r, "_cr"), "id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("_ca"), F.col(a)).alias(a) if c == a
            else F.coalesce(F.col("_cr"), F.col(r)).alias(r) if c == r
            else F.col(c)
            for c in table.columns
        ]
    )


def burst_settlement(
    order_log: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    bound_seconds: float = DEFAULT_BOUND_SECONDS,
    materialize: bool = False,
    hot: dict[str, list[int]] | None = None,
) -> Settlement:
    """Settle the whole log under the burst schedule.

    With ``materialize`` the two folds are persisted (memory, spilling to
    disk) on first use, so outputs read together do not fold twice; lineage
    here is short, so a lost block is simply recomputed. ``hot`` names each
    side's hot entities, if they are known.
    """
    known = {side.name: None if hot is None else hot.get(side.name, []) for side in (PAYMENT, STOCK)}
    pay_fold = fold(order_log, customers, PAYMENT, _FOLD_COLUMNS, emit_closing=True, hot=known[PAYMENT.name])
    stock_fold = fold(order_log, products, STOCK, _FOLD_COLUMNS, emit_closing=True, hot=known[STOCK.name])
    if materialize:
        pay_fold = pay_fold.persist(StorageLevel.MEMORY_AND_DISK)
        stock_fold = stock_fold.persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = verdicts_of(replies_of(pay_fold), replies_of(stock_fold), bound_seconds)
    return Settlement(pay_fold, stock_fold, verdicts, *settled_tables(customers, products, pay_fold, stock_fold, verdicts))


def settled_tables(customers: DataFrame, products: DataFrame, payment_fold: DataFrame, stock_fold: DataFrame,
                   verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both entity tables with the closing balances of their folds and the effects of ``verdicts``."""
    return tuple(
        apply_effects(table, closing_balances(folded, side), verdict_effects(verdicts, side), side)
        for table, folded, side in ((customers, payment_fold, PAYMENT), (products, stock_fold, STOCK))
    )
