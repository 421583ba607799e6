"""Kafka-shaped records: decode the three topics into typed rows, and encode replies and verdicts.

A record has ``topic``, ``partition``, ``offset``, ``timestamp``, a binary
``key`` (the order id as 8 big-endian bytes) and a binary ``value`` (UTF-8
JSON with camelCase fields). Decoding is all JVM-side expressions:

* the value must be valid UTF-8 and exactly one JSON object: wrapped in
  ``[...]`` it must parse as a one-element array holding an object, which also
  catches trailing text after the object; unknown fields may repeat;
* integer fields must be JSON integers in range: ``from_json`` with the fixed
  schema flags ``"10"``, ``10.7``, ``5.0``, ``true`` and overflow as corrupt;
* text fields must be JSON strings or null, checked on the parsed variant
  (``from_json`` would quietly turn a number into text);
* the key must be null or 8 bytes.

A record failing any check goes to the reject output unchanged. A null value
is a deletion: every body column is null. Copies of one record (same topic,
partition and offset) are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.functions.codec import WIRE_FIELDS, key_to_long, long_to_key, order_json

ORDERS_TOPIC = "orders"
PAYMENT_TOPIC = "payment-orders"
STOCK_TOPIC = "stock-orders"

_WIRE_SCHEMA = (
    "id BIGINT, customerId BIGINT, productId BIGINT, productCount INT, price INT, "
    "status STRING, source STRING, _corrupt STRING"
)
_TEXT_FIELDS = ("status", "source")
_COUNT_FIELDS = ("productCount", "price")


def _text_field_ok(obj: Column, field: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))
    return kind.isNull() | kind.isin("STRING", "VOID")


def check_records(records: DataFrame) -> DataFrame:
    """Add ``_ok`` (the record is readable) and ``_p`` (its parsed fields)."""
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    obj = F.variant_get(wrapped, "$[0]", "variant")
    one_object = (
        F.is_valid_utf8(text)
        & wrapped.isNotNull()
        & F.schema_of_variant(obj).startswith("OBJECT")
        & F.variant_get(wrapped, "$[1]", "variant").isNull()
    )
    parsed = F.from_json(text, _WIRE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    value_ok = one_object & parsed.isNotNull() & parsed["_corrupt"].isNull()
    for field in _TEXT_FIELDS:
        value_ok = value_ok & _text_field_ok(obj, field)
    key_ok = F.col("key").isNull() | (F.length(F.col("key")) == 8)
    ok = key_ok & (F.col("value").isNull() | F.coalesce(value_ok, F.lit(False)))
    return records.withColumn("_ok", ok).withColumn("_p", parsed)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are identical."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into typed rows (all topics, tagged) and rejects (raw, unchanged)."""
    return split_checked(check_records(distinct_records(records)))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and raw rejects of records marked by :func:`check_records`."""
    deletion = F.col("value").isNull()

    def body(name: str, wire: str) -> Column:
        value = F.col("_p")[wire]
        if wire in _COUNT_FIELDS:
            value = F.coalesce(value, F.lit(0))
        return F.when(deletion, F.lit(None)).otherwise(value).alias(name)

    typed = checked.where(F.col("_ok")).select(
        "topic",
        "partition",
        "offset",
        key_to_long(F.col("key")).alias("key"),
        F.col("timestamp").alias("ts"),
        *[body(col, wire) for wire, col in WIRE_FIELDS],
    )
    rejects = checked.where(~F.col("_ok")).select("topic", "partition", "offset", "key", "value")
    return typed, rejects


def ingest_topic(records: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one topic, without the topic column."""
    typed, _ = decode_records(records.where(F.col("topic") == topic))
    return typed.drop("topic")


def ingest_rejects(records: DataFrame) -> DataFrame:
    return decode_records(records)[1]


def reply_records(replies: DataFrame, topic: str, *, with_origin: bool = False) -> DataFrame:
    """One keyed record per ledger reply (status already replaced by the reply).

    ``with_origin`` keeps the event's ``seq``, which identifies the record for
    idempotent appends.
    """
    origin = [F.col("seq").alias("origin_seq")] if with_origin else []
    return replies.select(
        F.lit(topic).alias("topic"),
        long_to_key(F.col("id")).alias("key"),
        order_json().alias("value"),
        *origin,
    )


def verdict_records(verdicts: DataFrame, *, with_origin: bool = False) -> DataFrame:
    """One record per verdict for the order topic, keyed by the verdict id.

    ``with_origin`` keeps the verdict's reply pair, which identifies it.
    """
    origin = [F.col("payment_seq"), F.col("stock_seq")] if with_origin else []
    return verdicts.select(
        F.lit(ORDERS_TOPIC).alias("topic"),
        long_to_key(F.col("id")).alias("key"),
        order_json().alias("value"),
        *origin,
    )
