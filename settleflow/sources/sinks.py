"""Writers: table snapshots, the orders table and append-only logs.

Tables are never rewritten in place. Each edit produces a new snapshot folder,
written through Spark's commit protocol, so a failed or repeated run leaves
the snapshot being read untouched. Appends are made idempotent by an
anti-join against what the target already holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, such as a table that Spark wrote as part files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if absent."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)


def write_snapshot(df: DataFrame, path: str, *, sort_by: str | None = "id") -> DataFrame:
    """Write ``df`` as a new snapshot folder and return a DataFrame reading it.

    Rows are range-partitioned and sorted by ``sort_by`` so that Parquet
    row-group statistics let later id lookups skip most of the file. An
    existing folder is an error: snapshots are immutable.
    """
    spark = df.sparkSession
    out = df.repartitionByRange(F.col(sort_by)).sortWithinPartitions(sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def snapshot_once(df: DataFrame, path: str, *, sort_by: str | None = "id") -> DataFrame:
    """The snapshot at ``path``, written from ``df`` only if no earlier run finished it."""
    if folder_exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write_snapshot(df, path, sort_by=sort_by)


def append_new_keys(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` lacks; return the table.

    Rerunning with the same rows, for example after a restart, adds nothing.
    """
    spark = df.sparkSession
    if folder_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(key)
        fresh = df.join(stored, key, "left_anti")
    else:
        fresh = df
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_log(df: DataFrame, path: str, key_columns: list[str]) -> DataFrame:
    """Append records to a log folder of its own, skipping records it already holds."""
    return append_new_keys_multi(df, path, key_columns)


def append_new_keys_multi(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    spark = df.sparkSession
    if folder_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(*keys)
        cond = [df[k].eqNullSafe(stored[k]) for k in keys]
        fresh = df.join(stored, cond, "left_anti")
    else:
        fresh = df
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_in_order(df: DataFrame, order_col: str, parts: int, dest: str) -> list[str]:
    """Write ``df`` as ``parts`` folders of consecutive ``order_col`` ranges, oldest first.

    A file stream source reading ``dest`` with ``maxFilesPerTrigger=1`` then
    replays the table in log order over several micro-batches. Range bounds
    come from approximate quantiles, so no row is dropped or repeated.
    """
    bounds = sorted(set(df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.001))) if parts > 1 else []
    edges = [None, *bounds, None]
    written = []
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= F.lit(edges[i + 1]))
        path = os.path.join(dest, f"part{i:05d}")
        df.where(cond).coalesce(1).write.parquet(path)
        written.append(path)
    return written
