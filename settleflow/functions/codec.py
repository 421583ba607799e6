"""Wire encodings: 8-byte big-endian record keys and camelCase JSON values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire field names of the order body, in the order they are written.
WIRE_FIELDS = [
    ("id", "id"),
    ("customerId", "customer_id"),
    ("productId", "product_id"),
    ("productCount", "product_count"),
    ("price", "price"),
    ("status", "status"),
    ("source", "source"),
]


def long_to_key(value: Column) -> Column:
    """A long as 8 big-endian two's-complement bytes; null stays null."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def key_to_long(key: Column) -> Column:
    """8 big-endian two's-complement bytes back to a long; other lengths give null."""
    return F.when(F.length(key) == 8, F.conv(F.hex(key), 16, -10).cast("long"))


def order_json(status: Column | None = None) -> Column:
    """The order body as one JSON object with every field present, nulls written as null."""
    fields = []
    for wire, col in WIRE_FIELDS:
        value = status if (wire == "status" and status is not None) else F.col(col)
        fields.append(value.alias(wire))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
