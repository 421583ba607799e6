"""Consecutive numbering of rows in a total order, without a single-partition window.

Rows are range-partitioned on the ordering columns and sorted within each
partition, then materialised so the partitioning is stable. Each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33), and each
partition's offset is the number of rows in the partitions before it: one
small row per partition, joined back by broadcast. Only per-partition counts
ever meet in one place, never the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.sources.workspace import cut_lineage

_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], *, start: int | Column = 1, name: str = "n") -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (ties broken by a unique column).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = cut_lineage(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_pid", "_pos", "_off")
    )
