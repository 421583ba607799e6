"""Read the engine's tables from a folder of Parquet files with fixed schemas.

A folder holds one ``<name>.parquet`` file or directory per table. Every reader
applies the schema from :mod:`settleflow.schemas`, so nothing is inferred and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from settleflow.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Tables:
    """The named tables of one folder, read lazily on attribute access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
