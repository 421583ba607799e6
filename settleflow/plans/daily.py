"""Nightly settlement: the burst settlement run once per UTC calendar day.

Day d settles only the log rows whose ``ts`` falls on d, starting from the
tables day d-1 left, so day d's verdicts commit or release their holds before
day d+1 is decided. Days depend on each other and run in order; each day is a
full distributed burst settlement. The log is split by day once, and each day
reads its own part alone. Every finished day leaves its verdicts and closing snapshots in its
own folder, the product snapshot last, so its commit marker shows the day
is done; a rerun skips finished days and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators.hot_keys import hot_keys_by
from settleflow.operators.ledger import PAYMENT, STOCK
from settleflow.plans.settlement import burst_settlement, settled_tables
from settleflow.schemas import CUSTOMERS, DAILY_VERDICTS, PRODUCTS, VERDICTS
from settleflow.sources import sinks
from settleflow.sources.workspace import new_folder

DAY_MICROS = 86_400_000_000


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def settlement_days(order_log: DataFrame) -> list[dt.date]:
    """The calendar days present in the log, in order (one small row per day)."""
    return [r["day"] for r in order_log.select(utc_day(F.col("ts")).alias("day")).distinct().orderBy("day").collect()]


def split_by_day(spark: SparkSession, order_log: DataFrame) -> str:
    """Write the log to a fresh folder with one subfolder for each day and return its path."""
    folder = new_folder(spark, "log-by-day")
    order_log.withColumn("log_day", utc_day(F.col("ts"))).write.partitionBy("log_day").parquet(folder)
    return folder


def hot_entities_by_day(order_log: DataFrame) -> dict[dt.date, dict[str, list[int]]]:
    """Each day's hot customers and products by side name, counted for all days at once."""
    found: dict[dt.date, dict[str, list[int]]] = {}
    for side in (PAYMENT, STOCK):
        events = order_log.select(utc_day(F.col("ts")).alias("day"), F.col(side.key).cast("long").alias("_k"))
        for day, keys in hot_keys_by(events, "day").items():
            found.setdefault(day, {})[side.name] = keys
    return found


def daily_settlement(
    spark: SparkSession, order_log: DataFrame, customers: DataFrame, products: DataFrame, out: str
) -> DataFrame:
    """Settle day by day into ``out``; returns every day's verdicts with their day."""
    current_c, current_p = customers, products
    by_day, hot = None, {}
    for day in settlement_days(order_log):
        folder = os.path.join(out, f"day={day.isoformat()}")
        # The product snapshot is written last; its commit marker means the day is done.
        done = os.path.join(folder, "product_stock", "_SUCCESS")
        if not sinks.folder_exists(spark, done):
            if by_day is None:
                by_day, hot = split_by_day(spark, order_log), hot_entities_by_day(order_log)
            events = spark.read.schema(order_log.schema).parquet(os.path.join(by_day, f"log_day={day.isoformat()}"))
            settled = burst_settlement(events, current_c, current_p, materialize=True, hot=hot.get(day, {}))
            tag = os.path.join(folder, "verdicts")
            settled.verdicts.select(F.lit(day).alias("day"), *VERDICTS.fieldNames()).write.mode(
                "overwrite"
            ).parquet(tag)
            # The stored verdicts, so that neither table pairs the replies again.
            verdicts = spark.read.schema(VERDICTS).parquet(tag)
            tables = settled_tables(current_c, current_p, settled.payment_fold, settled.stock_fold, verdicts)
            for name, table in zip(("customer_accounts", "product_stock"), tables):
                table.write.mode("overwrite").parquet(os.path.join(folder, name))
            settled.release()
        current_c = spark.read.schema(CUSTOMERS).parquet(os.path.join(folder, "customer_accounts"))
        current_p = spark.read.schema(PRODUCTS).parquet(os.path.join(folder, "product_stock"))
    return spark.read.schema(DAILY_VERDICTS).parquet(os.path.join(out, "day=*", "verdicts"))
