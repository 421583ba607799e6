"""Intermediate tables in the shared folder, and the packed forms of numpy arrays in columns."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from settleflow.sources.tables import table_path
from settleflow.sources.workspace import new_folder


_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of at most 8 MB, since texts can be long; a smaller setting stays."""
    held = int(spark.conf.get(_BATCH).rstrip("b"))
    if not 0 < held <= _BATCH_BYTES:
        spark.conf.set(_BATCH, f"{_BATCH_BYTES}b")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and return a reader of it.

    Cuts the lineage: what follows survives lost executors without repeating
    the work before, and plans its own exchanges, which lets Spark split skewed joins.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        name = __name__.partition(".")[0]
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)
        context.addPyFile(shutil.make_archive(archive, "zip", root, name))
        _shipped.add(context.applicationId)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, with all its columns."""
    ship_package(spark)
    bound_batches(spark)
    return spark.read.parquet(table_path(folder, name))
