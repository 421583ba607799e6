"""Kafka topics and JDBC tables as inputs and outputs.

The engine's operators take DataFrames, so any source works; these helpers
only wire Spark's own connectors to the fixed schemas. Kafka rows already
carry the columns the topic decoder expects (``topic``, ``partition``,
``offset``, ``timestamp``, ``key``, ``value``). JDBC tables are read with the
fixed schema's column types and written back in batches; snapshots are
written to a new table, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.schemas import TABLES, TOPIC_RECORDS


def kafka_records(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], *, streaming: bool = True, **options: str
) -> DataFrame:
    """Raw records of the given topics from Kafka (needs Spark's Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*TOPIC_RECORDS.fieldNames())


def write_kafka(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send encoded records (``topic``, ``key``, ``value``) to Kafka in one batch."""
    writer = records.select("topic", "key", F.col("value").cast("binary").alias("value")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None) -> DataFrame:
    """A database table read over JDBC, cast to the fixed schema of table ``name``."""
    schema = TABLES[name]
    df = spark.read.jdbc(url, table, properties=properties or {})
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Write ``df`` as a new table; an existing table of that name is an error."""
    df.write.mode("errorifexists").jdbc(url, table, properties=properties or {})
