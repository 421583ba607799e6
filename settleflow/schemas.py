"""Fixed schemas of every table and log the engine reads or writes.

Nothing is inferred: readers apply these types, and every operator returns
columns in the order given here.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The order body shared by submissions, replies and verdicts.
ORDER_BODY = [
    ("id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("product_count", IntegerType()),
    ("price", IntegerType()),
    ("status", StringType()),
    ("source", StringType()),
]

ORDER_LOG = _struct(("seq", LongType()), ("key", LongType()), ("ts", TimestampType()), *ORDER_BODY)

REPLY_LOG = _struct(
    ("seq", LongType()), ("topic", StringType()), ("key", LongType()), ("ts", TimestampType()), *ORDER_BODY
)

TOPIC_RECORDS = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

CUSTOMERS = _struct(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address", StringType()),
    ("amount_available", LongType()),
    ("amount_reserved", LongType()),
)

PRODUCTS = _struct(
    ("id", LongType()),
    ("code", StringType()),
    ("name", StringType()),
    ("color", StringType()),
    ("available_items", LongType()),
    ("reserved_items", LongType()),
)

_EDIT_HEAD = [
    ("edit_seq", LongType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("target_id", LongType()),
    ("id", LongType()),
]

ACCOUNT_EDITS = _struct(*_EDIT_HEAD, *[(f.name, f.dataType) for f in CUSTOMERS.fields[1:]])
STOCK_EDITS = _struct(*_EDIT_HEAD, *[(f.name, f.dataType) for f in PRODUCTS.fields[1:]])

ORDER_REQUESTS = _struct(("request_id", StringType()), ("received_at", TimestampType()), *ORDER_BODY)

# The lanes of an arrival log. At one place edits come first; verdicts without a place come before all else.
EDIT_LANE, VERDICT_LANE, ORDER_LANE = -1, 0, 1

# One side's order events and table edits in the order in which they take effect.
ARRIVAL_LOG = StructType([
    *ORDER_LOG.fields,
    *_struct(("pos", LongType()), ("lane", IntegerType()), ("effect", StringType()), ("set_available", LongType()),
             ("set_reserved", LongType())).fields,
])

# Rows of the orders table: one stored verdict per order id.
ORDERS_TABLE = _struct(*ORDER_BODY)

# A verdict: the pair of replies it came from plus the order body.
VERDICTS = _struct(
    ("id", LongType()),
    ("payment_seq", LongType()),
    ("stock_seq", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("product_count", IntegerType()),
    ("price", IntegerType()),
    ("status", StringType()),
    ("source", StringType()),
    ("ts", TimestampType()),
)

DAILY_VERDICTS = _struct(("day", DateType()), *[(f.name, f.dataType) for f in VERDICTS.fields])

# A decoded record of any topic.
TYPED_RECORDS = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", LongType()),
    ("ts", TimestampType()),
    *ORDER_BODY,
)

ENCODED_RECORDS = _struct(("topic", StringType()), ("key", BinaryType()), ("value", StringType()))

VIOLATIONS = _struct(
    ("table_name", StringType()), ("row_ref", LongType()), ("column_name", StringType()), ("rule", StringType())
)

TABLES = {
    "order_log": ORDER_LOG,
    "reply_log": REPLY_LOG,
    "topic_records": TOPIC_RECORDS,
    "customer_accounts": CUSTOMERS,
    "product_stock": PRODUCTS,
    "account_edits": ACCOUNT_EDITS,
    "stock_edits": STOCK_EDITS,
    "order_requests": ORDER_REQUESTS,
}
