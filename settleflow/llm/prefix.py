"""Global running totals over the rows of a table without moving the rows.

Tasks sum up their own rows and note their number and what came before each row
in the task; the totals of the tasks, one small row each, are then summed in
task order and sent back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(rows: DataFrame, *, part: str, amount: str, within: str, name: str) -> DataFrame:
    """Add ``name``: all ``amount`` of smaller ``part`` numbers plus ``within``. Drops both helper columns.

    ``rows`` must be a stored table, so that ``part`` stays what it was when written. The broadcast side has
    one row for each task that wrote the table.
    """
    totals = rows.groupBy(part).agg(F.sum(amount).alias("total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(part, F.coalesce(F.sum("total").over(before), F.lit(0)).cast("long").alias("base"))
    return rows.join(F.broadcast(bases), part).withColumn(name, F.col("base") + F.col(within)).drop("base", part, within)
