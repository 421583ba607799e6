"""Audit reports over one burst settlement: outcomes, stranded holds, reconciliation, flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.operators.hot_keys import hot_threshold
from settleflow.operators.ledger import PAYMENT, STOCK, Side
from settleflow.operators.reply_join import DEFAULT_BOUND_SECONDS, interval_join
from settleflow.operators.views import distinct_events
from settleflow.plans.settlement import Settlement


def outcome_counts(verdicts: DataFrame) -> DataFrame:
    """Number of verdicts per (status, source)."""
    return verdicts.groupBy("status", "source").agg(F.count(F.lit(1)).alias("verdicts"))


def dead_letters(settled: Settlement) -> DataFrame:
    """Events either ledger skipped, with the reason; one row per ledger and event."""

    def of(rows: DataFrame, side: Side) -> DataFrame:
        return rows.where(F.col("error").isNotNull()).select(
            F.lit(side.name).alias("ledger"),
            "seq",
            "id",
            F.col(side.key).alias("entity_id"),
            "status",
            "source",
            F.col("error").alias("reason"),
        )

    return of(settled.payment_ledger(), PAYMENT).unionByName(of(settled.stock_ledger(), STOCK))


def stranded_holds(settled: Settlement, *, bound_seconds: float = DEFAULT_BOUND_SECONDS) -> DataFrame:
    """Events with an accepted hold that took part in no verdict pair."""
    pay = settled.payment_replies()
    stock = settled.stock_replies()

    def lonely(accepts: DataFrame, others: DataFrame, flag: str) -> DataFrame:
        left = accepts.where(F.col("status") == "ACCEPT").select("seq", "id", "ts")
        right = others.select(F.col("id").alias("_oid"), F.col("ts").alias("_ots"))
        return interval_join(
            left, right, left_key="id", right_key="_oid", left_ts="ts", right_ts="_ots",
            bound_seconds=bound_seconds, how="left_anti",
        ).select("seq", F.lit(True).alias(flag))

    stranded = lonely(pay, stock, "_ps").join(lonely(stock, pay, "_ss"), "seq", "full")
    p = pay.select(
        "seq",
        F.col("id").alias("_pid"),
        F.col("customer_id").alias("_pc"),
        F.col("product_id").alias("_pp"),
        F.col("price").alias("_price"),
        F.col("product_count").alias("_pcount"),
        F.col("status").alias("payment_reply"),
    )
    s = stock.select(
        "seq",
        F.col("id").alias("_sid"),
        F.col("customer_id").alias("_sc"),
        F.col("product_id").alias("_sp"),
        F.col("price").alias("_sprice"),
        F.col("product_count").alias("_scount"),
        F.col("status").alias("stock_reply"),
    )
    joined = stranded.join(p, "seq", "left").join(s, "seq", "left")
    return joined.select(
        "seq",
        F.coalesce("_pid", "_sid").alias("id"),
        F.coalesce("_pc", "_sc").alias("customer_id"),
        F.coalesce("_pp", "_sp").alias("product_id"),
        "payment_reply",
        "stock_reply",
        F.when(F.col("_ps"), F.coalesce("_price", "_sprice")).otherwise(F.lit(0)).alias("held_price"),
        F.when(F.col("_ss"), F.coalesce("_scount", "_pcount")).otherwise(F.lit(0)).alias("held_count"),
    )


def reconciliation(
    order_log: DataFrame, customers: DataFrame, products: DataFrame, settled: Settlement
) -> DataFrame:
    """Opening and closing totals per entity and what was consumed in between."""

    def one(side: Side, table: DataFrame, closing: DataFrame) -> DataFrame:
        qty = F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long"))
        from_log = distinct_events(
            order_log.where((F.col("status") == "CONFIRMED") & F.col(side.key).isNotNull())
        ).select(F.col(side.key).alias("id"), qty.alias("_q"))
        from_verdicts = settled.verdicts.where(F.col("status") == "CONFIRMED").select(
            F.col(side.key).alias("id"), qty.alias("_q")
        )
        consumed = from_log.unionByName(from_verdicts).groupBy("id").agg(F.sum("_q").alias("_c"))
        opening = table.select("id", (F.col(side.available) + F.col(side.reserved)).alias("opening_total"))
        final = closing.select(
            "id",
            (F.col(side.available) + F.col(side.reserved)).alias("closing_total"),
            F.col(side.reserved).alias("closing_reserved"),
        )
        return opening.join(final, "id", "left").join(consumed, "id", "left").select(
            F.lit(side.name).alias("ledger"),
            F.col("id").alias("entity_id"),
            "opening_total",
            "closing_total",
            F.coalesce(F.col("_c"), F.lit(0).cast("long")).alias("consumed"),
            "closing_reserved",
        )

    return one(PAYMENT, customers, settled.customers).unionByName(one(STOCK, products, settled.products))


def flow_counts(order_log: DataFrame, settled: Settlement) -> DataFrame:
    """Record counts per stage: events in, replies out of each ledger, dead letters, verdicts."""

    def count(df: DataFrame, stage: str, col: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("status")).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(stage).alias("stage"), "status", "records"
        )

    submitted = count(distinct_events(order_log), "submitted", "status")
    pay = count(settled.payment_ledger().where(F.col("reply").isNotNull()), "payment_reply", "reply")
    stock = count(settled.stock_ledger().where(F.col("reply").isNotNull()), "stock_reply", "reply")
    dead = count(dead_letters(settled), "dead_letter", "reason")
    verdict = count(settled.verdicts, "verdict", "status")
    return submitted.unionByName(pay).unionByName(stock).unionByName(dead).unionByName(verdict)


def hot_entities(order_log: DataFrame) -> DataFrame:
    """Events per customer and per product, with their share of the side's events.

    ``hot`` marks entities with more events than one core's share,
    which the ledgers settle apart from the rest (see
    :func:`settleflow.operators.hot_keys.hot_threshold`). Copies of one log
    record count once.
    """
    events = distinct_events(order_log)
    spark = order_log.sparkSession

    def one(side: Side) -> DataFrame:
        counts = events.where(F.col(side.key).isNotNull()).groupBy(F.col(side.key).alias("entity_id")).agg(
            F.count(F.lit(1)).alias("events")
        )
        total = int(counts.agg(F.sum("events")).collect()[0][0] or 0)
        threshold = hot_threshold(spark, total)
        return counts.select(
            F.lit(side.name).alias("ledger"),
            "entity_id",
            "events",
            (F.col("events") / F.lit(max(total, 1))).alias("share"),
            (F.col("events") > F.lit(threshold)).alias("hot"),
        )

    return one(PAYMENT).unionByName(one(STOCK))
