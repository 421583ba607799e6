"""How long orders waited: per hour of submission, the delay to each reply and to the verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.operators.replies import PAYMENT_TOPIC, STOCK_TOPIC
from settleflow.plans.followups import VERDICT_STATUSES

STAGES = ("payment_reply", "stock_reply", "verdict")


def with_rank(rows: DataFrame, groups: list[str], value: str, coarse: Column) -> DataFrame:
    """Distinct values of each group with ``up_to``, the number of the group's rows that don't exceed them.

    ``coarse`` cuts the values into consecutive ranges. Only rows of one range are sorted together, so a group of any
    size is spread over tasks.
    """
    counted = rows.groupBy(*groups, value).count().withColumn("_range", coarse)
    ranges = counted.groupBy(*groups, "_range").agg(F.sum("count").alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return counted.join(ranges, [*groups, "_range"]).select(
        *groups, value, "count", (F.col("_before") + F.sum("count").over(inside)).alias("up_to"))


def settlement_delays(order_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Per UTC hour and stage: orders submitted, how many reached the stage, and the delays in microseconds.

    An order is submitted at its first ``NEW`` record and reaches a stage at the first record of it.
    """
    keyed = order_log.where(F.col("key").isNotNull())
    status = F.col("status")
    orders = keyed.groupBy("key").agg(
        F.min(F.when(status == "NEW", F.col("ts"))).alias("sent"),
        F.min(F.when(status.isin(*VERDICT_STATUSES), F.col("ts"))).alias("verdict"),
    ).where(F.col("sent").isNotNull())
    replied = reply_log.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min(F.when(F.col("topic") == PAYMENT_TOPIC, F.col("ts"))).alias("payment_reply"),
        F.min(F.when(F.col("topic") == STOCK_TOPIC, F.col("ts"))).alias("stock_reply"),
    )
    seconds, micro = F.unix_seconds("sent"), F.unix_micros
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    stages = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), (micro(s) - micro("sent")).alias("delay")) for s in STAGES]))
    delays = orders.join(replied, "key", "left").select(hour.alias("hour"), stages.alias("s")).select("hour", "s.*")
    totals = delays.groupBy("hour", "stage").agg(F.count("*").alias("orders"), F.count("delay").alias("reached"))
    ranked = with_rank(delays.where(F.col("delay").isNotNull()), ["hour", "stage"], "delay", F.floor(F.col("delay") / 1_000_000))

    def least(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("reached") * percent, F.col("delay")))

    spread = ranked.join(totals, ["hour", "stage"]).groupBy("hour", "stage").agg(
        least(50).alias("median_us"), least(95).alias("p95_us"), F.max("delay").alias("longest_us"))
    return totals.join(spread, ["hour", "stage"], "left")
