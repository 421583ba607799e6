"""Rebuild the entity tables after a crash from a backup and what the logs captured.

No decision is made again. Captured accepts are holds; recorded verdicts, and
those that captured replies call for but nobody recorded, spend or release
them. All of it only adds and subtracts, so each table needs one grouped sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.operators.ledger import COMMIT, RELEASE, Side, action
from settleflow.plans.followups import VERDICT_STATUSES, last_verdicts


def unrecorded_verdicts(order_log: DataFrame, reply_verdicts: DataFrame) -> DataFrame:
    """The last verdict that captured replies call for, for orders without any verdict in the log."""
    recorded = order_log.where(F.col("key").isNotNull() & F.col("status").isin(*VERDICT_STATUSES)).select(
        F.col("key").alias("id")).distinct()
    return last_verdicts(reply_verdicts).join(recorded, "id", "left_anti")


def recovered_table(table: DataFrame, reply_log: DataFrame, order_log: DataFrame, missing: DataFrame, side: Side) -> DataFrame:
    """``table``, the backup, with every captured hold, commit and release applied; other columns stay.

    Replies delivered again under one order key count once, as do identical log rows.
    """
    quantity = F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long"))
    zero = F.lit(0).cast("long")

    def moves(rows: DataFrame, available: Column, reserved: Column) -> DataFrame:
        return rows.select(F.col(side.key).cast("long").alias("id"), available.alias("_a"), reserved.alias("_r"))

    accepted = reply_log.where((F.col("topic") == side.topic) & (F.col("status") == "ACCEPT"))
    accepted = accepted.select("seq", "key", side.key, side.qty)
    held = accepted.where("key IS NOT NULL").dropDuplicates(["key", side.key, side.qty]).unionByName(
        accepted.where("key IS NULL").dropDuplicates(["seq"]))
    # The log's ``seq`` names a record; missing verdicts have none and are one row for each order already.
    settling = order_log.dropDuplicates(["seq"]).select("status", "source", side.key, side.qty).unionByName(
        missing.select("status", "source", side.key, side.qty)).withColumn("_act", action(side))
    released = F.when(F.col("_act") == RELEASE, quantity).otherwise(zero)
    changes = moves(held, -quantity, quantity).unionByName(
        moves(settling.where(F.col("_act").isin(COMMIT, RELEASE)), released, -quantity))
    sums = changes.where("id IS NOT NULL").groupBy("id").agg(F.sum("_a").alias("_a"), F.sum("_r").alias("_r"))
    return table.join(sums, "id", "left").withColumns({
        side.available: F.col(side.available) + F.coalesce("_a", zero),
        side.reserved: F.col(side.reserved) + F.coalesce("_r", zero),
    }).select(*table.columns)
