"""Order intake: number waiting requests after the log's high-water mark and append them.

Numbering is consecutive in arrival order (``received_at``, ties broken by
``request_id``), distributed with :func:`settleflow.operators.numbering.number_rows`.
The high-water marks (greatest key and greatest seq of the log, and of earlier
submissions) are two scalars read by one aggregation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from settleflow.operators.numbering import number_rows
from settleflow.schemas import ORDER_LOG
from settleflow.sources import sinks

ARRIVAL_ORDER = ["received_at", "request_id"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request; rows sharing a ``request_id`` are copies."""
    return requests.dropDuplicates(["request_id"])


def assign_ids(requests: DataFrame) -> DataFrame:
    """Ids 1, 2, 3, ... in arrival order; a client-supplied id plays no part."""
    return number_rows(distinct_requests(requests), ARRIVAL_ORDER, start=1, name="id").select("request_id", "id")


def high_water_marks(order_log: DataFrame) -> tuple[int, int]:
    """Greatest non-null key and greatest seq of a log (0 when empty)."""
    row = order_log.agg(F.max("key").alias("k"), F.max("seq").alias("s")).collect()[0]
    return int(row["k"] or 0), int(row["s"] or 0)


def number_requests(requests: DataFrame, key_mark: int, seq_mark: int) -> DataFrame:
    """Order-log rows (plus ``request_id``) for requests numbered after the given marks."""
    numbered = number_rows(distinct_requests(requests), ARRIVAL_ORDER, start=1, name="_i")
    return numbered.select(
        (F.lit(seq_mark) + F.col("_i")).alias("seq"),
        (F.lit(key_mark) + F.col("_i")).alias("key"),
        F.col("received_at").alias("ts"),
        (F.lit(key_mark) + F.col("_i")).alias("id"),
        "customer_id",
        "product_id",
        F.coalesce(F.col("product_count"), F.lit(0)).alias("product_count"),
        F.coalesce(F.col("price"), F.lit(0)).alias("price"),
        "status",
        "source",
        "request_id",
    )


_REGISTRY = StructType([*ORDER_LOG.fields, StructField("request_id", StringType())])


def submitted(spark: SparkSession, state: str) -> DataFrame:
    """All orders that this intake appended so far, with their ``request_id``.

    The schema is fixed: a batch folder left without data by a write that was cut off has none of its own.
    """
    path = os.path.join(state, "batches")
    if not sinks.folder_exists(spark, path):
        return spark.createDataFrame([], _REGISTRY)
    return spark.read.schema(_REGISTRY).parquet(path).select(*_REGISTRY.fieldNames())


def append_generated(spark: SparkSession, make, order_log: DataFrame, state: str) -> DataFrame:
    """Append the orders that ``make(key_mark, seq_mark)`` gives to the intake, numbered after all it has issued.

    Such orders answer no request, so their ``request_id`` is null.
    """
    marks = [high_water_marks(df) for df in (order_log, submitted(spark, state))]
    rows = make(*map(max, zip(*marks, strict=True))).withColumn("request_id", F.lit(None).cast("string"))
    path = os.path.join(state, "batches", f"batch={uuid.uuid4().hex}")
    return sinks.write_snapshot(rows, path, sort_by="seq").select(*ORDER_LOG.fieldNames())


def submit(spark: SparkSession, requests: DataFrame, order_log: DataFrame, state: str) -> DataFrame:
    """Number and append waiting requests; safe to rerun and to restart.

    ``state`` is a folder of this intake's own. Each call appends one batch
    folder of order-log rows that also records each row's ``request_id``; the
    batches are the registry of submitted requests and hold the high-water
    marks. Requests already submitted are skipped, and numbering continues
    after both the log's marks and the batches' marks, so a restart never
    reissues an id. Returns the rows appended by this call.
    """
    batches = os.path.join(state, "batches")
    key_mark, seq_mark = high_water_marks(order_log)
    pending = distinct_requests(requests)
    if sinks.folder_exists(spark, batches):
        done = submitted(spark, state)
        pending = pending.join(done.select("request_id"), "request_id", "left_anti")
        stored_key, stored_seq = high_water_marks(done)
        key_mark, seq_mark = max(key_mark, stored_key), max(seq_mark, stored_seq)
    rows = number_requests(pending, key_mark, seq_mark)
    if rows.isEmpty():
        return spark.createDataFrame([], ORDER_LOG)
    path = os.path.join(batches, f"batch={uuid.uuid4().hex}")
    written = sinks.write_snapshot(rows, path, sort_by="seq")
    return written.select(*ORDER_LOG.fieldNames())
