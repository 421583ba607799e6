"""Pair payment and stock replies of one order sent at most a bound apart.

The join is an equi-join on ``(key, time bucket)``: the time axis is cut into
buckets twice as wide as the bound, and each right row is copied into one
neighbouring bucket as well as its own: the earlier one if it lies in the
first half of its bucket, the later one otherwise. A left row within the
bound of a right row then lies in exactly one of those two buckets, so every
pair meets exactly once; the inclusive range test runs on the joined rows.
The right side is shuffled twice over, and an order with many replies is
spread over its buckets instead of pairing every reply with every other one
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.functions.verdict import verdict_source, verdict_status

DEFAULT_BOUND_SECONDS = 10


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _bucket(ts: Column, width: int) -> Column:
    """Exact floor division of the timestamp's microseconds by the bucket width."""
    m = _micros(ts)
    return ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("long")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    bound_seconds: float = DEFAULT_BOUND_SECONDS,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal non-null keys whose times differ by at most the bound.

    The bound is inclusive and symmetric. With ``how="inner"`` every qualifying
    pair is returned; ``"left_semi"`` and ``"left_anti"`` keep the left rows
    that have, or lack, a partner (a left row with a null key has none).
    Column names of the two sides must not overlap.
    """
    width = int(round(bound_seconds * 1_000_000))
    bucket = 2 * max(width, 1)
    lb = (left if how == "left_anti" else left.where(F.col(left_key).isNotNull())).withColumn(
        "_lb", _bucket(F.col(left_ts), bucket)
    )
    own = _bucket(F.col(right_ts), bucket)
    offset = F.pmod(_micros(F.col(right_ts)), F.lit(bucket))
    neighbour = F.when(offset < F.lit(bucket // 2), own - 1).otherwise(own + 1)
    rb = (
        right.where(F.col(right_key).isNotNull())
        .withColumn("_rb", F.explode(F.array(own, neighbour)))
    )
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.abs(_micros(F.col(left_ts)) - _micros(F.col(right_ts))) <= F.lit(width))
    )
    joined = lb.join(rb, cond, how)
    return joined.drop("_lb", "_rb") if how == "inner" else joined.drop("_lb")


def pair_replies(
    payment: DataFrame, stock: DataFrame, *, key: str = "key", bound_seconds: float = DEFAULT_BOUND_SECONDS
) -> DataFrame:
    """Join payment and stock replies; both need ``seq``, ``ts``, ``status`` and ``key``.

    Returns the payment columns prefixed ``p_`` and the stock columns prefixed ``s_``.
    """
    p = payment.select([F.col(c).alias(f"p_{c}") for c in payment.columns])
    s = stock.select([F.col(c).alias(f"s_{c}") for c in stock.columns])
    return interval_join(
        p, s, left_key=f"p_{key}", right_key=f"s_{key}", left_ts="p_ts", right_ts="s_ts", bound_seconds=bound_seconds
    )


def verdicts_from_pairs(pairs: DataFrame, *, id_col: str = "p_id") -> DataFrame:
    """Verdict rows of joined reply pairs; body fields come from the payment reply."""
    p, s = F.col("p_status"), F.col("s_status")
    return pairs.select(
        F.col(id_col).alias("id"),
        F.col("p_seq").alias("payment_seq"),
        F.col("s_seq").alias("stock_seq"),
        F.col("p_customer_id").alias("customer_id"),
        F.col("p_product_id").alias("product_id"),
        F.col("p_product_count").alias("product_count"),
        F.col("p_price").alias("price"),
        verdict_status(p, s).alias("status"),
        verdict_source(p, s).alias("source"),
        F.greatest(F.col("p_ts"), F.col("s_ts")).alias("ts"),
    )
