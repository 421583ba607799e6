"""Replies whose join window has closed without a partner, reported while the settlement runs.

A reply can pair as long as its partner may still arrive in time: until a
reply more than the allowance and the pairing bound newer has been read. What
counts is the greatest time among the replies up to each one in log order, not
the size of a micro-batch, so any cut of the log gives the same report.

Each micro-batch joins the replies still waiting with the new ones, reports
those that have expired and never paired, and writes the rest as the next
waiting table. That table holds about a day of replies, whatever the length of
the log. All folders are named by the batch, so a repeated one changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settleflow.operators.replies import split_topics
from settleflow.operators.reply_join import DEFAULT_BOUND_SECONDS, interval_join
from settleflow.sources import sinks
from settleflow.streaming.runs import start

REPLY = "seq long, topic string, key long, ts timestamp, status string"
_WAITING = f"{REPLY}, newest long, paired boolean"
ALLOWANCE_SECONDS = 24 * 3600
_STRETCH = 1 << 16


def with_newest(replies: DataFrame, before: int | None) -> DataFrame:
    """``replies`` with ``newest``: the greatest time, in microseconds, of all up to each one in ``seq`` order.

    Sorted in stretches of the log; of each stretch only its greatest time meets the others.
    """
    micros = F.unix_micros("ts")
    placed = replies.withColumn("_stretch", F.floor(F.col("seq") / _STRETCH))
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    tops = placed.groupBy("_stretch").agg(F.max(micros).alias("_top")).select(
        "_stretch", F.max("_top").over(earlier).alias("_earlier"))
    inside = Window.partitionBy("_stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.greatest(F.max(micros).over(inside), F.col("_earlier"), F.lit(before).cast("long"))
    return placed.join(tops, "_stretch").withColumn("newest", newest).drop("_stretch", "_earlier")


def _paired(rows: DataFrame, window: int) -> DataFrame:
    """``seq`` of replies that have a partner which came in time."""
    payment, stock = (side.where("key IS NOT NULL") for side in split_topics(rows))
    other = stock.select(*[F.col(c).alias(f"s_{c}") for c in ("seq", "key", "ts", "newest")])
    pairs = interval_join(payment, other, left_key="key", right_key="s_key", left_ts="ts", right_ts="s_ts",
                          bound_seconds=DEFAULT_BOUND_SECONDS)
    # Whichever came second finds the other still waiting, and isn't too old itself.
    in_time = F.least(F.unix_micros("ts"), F.unix_micros("s_ts")) >= F.greatest("newest", "s_newest") - window
    pairs = pairs.where(in_time)
    return pairs.select("seq").unionByName(pairs.select(F.col("s_seq").alias("seq"))).distinct()


def _writer(out: str, allowance_seconds: int):
    window = (allowance_seconds + DEFAULT_BOUND_SECONDS) * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = os.path.join(out, "waiting", f"batch{batch_id - 1:09d}")
        held = spark.read.schema(_WAITING).parquet(waiting) if batch_id else spark.createDataFrame([], _WAITING)
        before = held.agg(F.max("newest")).first()[0]
        fresh = with_newest(batch.select("seq", "topic", "key", "ts", "status").dropDuplicates(["seq"]), before)
        rows = held.unionByName(fresh.withColumn("paired", F.lit(False))).persist()
        newest = rows.agg(F.max("newest")).first()[0]
        found = _paired(rows, window).withColumn("_found", F.lit(True))
        known = rows.join(found, "seq", "left").withColumn("paired", F.col("paired") | F.coalesce("_found", F.lit(False)))
        known = known.drop("_found").persist()
        expired = F.unix_micros("ts") < F.lit(newest) - window
        known.where(expired & ~F.col("paired")).select("seq", "topic", "key", "ts", "status").write.mode("overwrite").parquet(
            os.path.join(out, "expired", f"batch{batch_id:09d}"))
        # The reply that holds the greatest time is never expired, so the next batch finds it here.
        known.where(~expired).write.mode("overwrite").parquet(os.path.join(out, "waiting", f"batch{batch_id:09d}"))
        known.unpersist()
        rows.unpersist()

    return write


def start_expired_replies(replies: DataFrame, out: str, checkpoint: str, every: str | None = None, *,
                          allowance_seconds: int = ALLOWANCE_SECONDS) -> StreamingQuery:
    """Start reporting (see :func:`settleflow.streaming.runs.start` for ``every``); the log must come in ``seq`` order."""
    return start(replies, _writer(out, allowance_seconds), checkpoint, every)


def read_expired(spark: SparkSession, out: str) -> DataFrame:
    """All replies reported so far."""
    path = os.path.join(out, "expired")
    if not sinks.folder_exists(spark, path):
        return spark.createDataFrame([], REPLY)
    return spark.read.schema(REPLY).parquet(os.path.join(path, "*"))
