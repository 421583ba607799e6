"""Set-based views over the order log and the entity tables.

None of these needs ordering beyond "greatest seq per key", so they are plain
aggregations and joins that Catalyst plans: partial aggregation before each
shuffle, and AQE's skew handling for the joins on a hot customer or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.operators.ledger import Side

LOG_BODY = ["seq", "ts", "id", "customer_id", "product_id", "product_count", "price", "status", "source"]


def distinct_events(order_log: DataFrame) -> DataFrame:
    """Log rows with copies removed; rows that share a ``seq`` are copies of one record."""
    return order_log.dropDuplicates(["seq"])


def is_deletion(price=None, count=None):
    price = F.col("price") if price is None else price
    count = F.col("product_count") if count is None else count
    return price.isNull() & count.isNull()


def latest_order_state(order_log: DataFrame) -> DataFrame:
    """Last record per order key in log order; keys whose last record is a deletion are gone."""
    latest = (
        order_log.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct(*LOG_BODY), F.col("seq")).alias("_r"))
        .select("key", "_r.*")
    )
    return latest.where(~is_deletion()).select("key", *LOG_BODY)


def open_orders(order_log: DataFrame) -> DataFrame:
    """Orders whose latest record is a plain ``NEW`` submission."""
    return latest_order_state(order_log).where(F.col("status") == "NEW").select(
        "key", "seq", "ts", "customer_id", "product_id", "product_count", "price"
    )


def apply_log_verdicts(table: DataFrame, order_log: DataFrame, side: Side, kind: str) -> DataFrame:
    """Apply a batch of verdicts found in the log to the entity table.

    ``kind`` is ``"commit"`` (``CONFIRMED``: the hold is spent) or
    ``"rollback"`` (``ROLLBACK`` refused by any other non-null side: the hold
    returns to the free balance). Quantities are summed per entity with
    map-side partial aggregation, then joined onto the table.
    """
    status, source = F.col("status"), F.col("source")
    if kind == "commit":
        cond = status == "CONFIRMED"
    elif kind == "rollback":
        cond = (status == "ROLLBACK") & source.isNotNull() & (source != side.name)
    else:
        raise ValueError(kind)
    sums = (
        distinct_events(order_log.where(cond & F.col(side.key).isNotNull()))
        .groupBy(F.col(side.key).alias("id"))
        .agg(F.sum(F.coalesce(F.col(side.qty).cast("long"), F.lit(0).cast("long"))).alias("_s"))
    )
    s = F.coalesce(F.col("_s"), F.lit(0))
    a, r = side.available, side.reserved
    out = []
    for c in table.columns:
        if c == a and kind == "rollback":
            out.append((F.col(a) + s).alias(a))
        elif c == r:
            out.append((F.col(r) - s).alias(r))
        else:
            out.append(F.col(c))
    return table.join(sums, "id", "left").select(*out)


def lookup_join(order_log: DataFrame, table: DataFrame, side: Side, columns: list[str]) -> DataFrame:
    """Attach the entity's stored row to every distinct event; ``found`` flags known entities."""
    events = distinct_events(order_log.where(F.col(side.key).isNotNull())).select("seq", side.key)
    stored = table.select(F.col("id").alias("_id"), *columns)
    return events.join(stored, F.col(side.key) == F.col("_id"), "left").select(
        "seq", side.key, F.col("_id").isNotNull().alias("found"), *columns
    )


def rows_by_id(table: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id is among ``requested_ids`` (column ``id``); one row per id."""
    wanted = requested_ids.where(F.col("id").isNotNull()).select("id")
    return table.join(wanted, "id", "left_semi")


RETRY_BODY = ["customer_id", "product_id", "product_count", "price"]


def order_retries(order_log: DataFrame) -> DataFrame:
    """Submissions repeated under a new ``seq`` with the same key and body.

    Each repeat reserves again, so these rows are where holds get doubled. The
    original is the earliest ``seq`` of the key and body; copies of one record
    (same ``seq``) are not retries. The grouping is on the key and body, so a
    key retried many times spreads no wider than its own group.
    """
    submitted = distinct_events(order_log.where((F.col("status") == "NEW") & F.col("key").isNotNull()))
    group = ["key", *RETRY_BODY]
    first = submitted.groupBy(*group).agg(
        F.min_by(F.struct("seq", "ts"), F.col("seq")).alias("_first")
    ).select(*[F.col(c).alias(f"_g_{c}") for c in group], "_first")
    joined = submitted.join(first, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group])
    return joined.where(F.col("seq") > F.col("_first.seq")).select(
        "key",
        "seq",
        F.col("_first.seq").alias("original_seq"),
        "ts",
        F.col("_first.ts").alias("original_ts"),
        *RETRY_BODY,
    )
