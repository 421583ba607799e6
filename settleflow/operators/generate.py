"""Seeded bulk generators for orders, customers and products.

Rows come from ``spark.range`` and every value is a hash of (seed, row
number, field), so the same ``n`` and seed give the same rows however the
range is partitioned. Names, addresses and codes are built from short
invented syllables and words; they name no real person or product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented name parts: first-name openings and endings, surname roots and endings.
NAME_OPENINGS = ["Al", "Bri", "Cas", "Dor", "El", "Fen", "Gar", "Hol", "Ira", "Jes", "Kal", "Lor", "Mer",
                 "Nol", "Orl", "Pel", "Quil", "Ros", "Sil", "Tam", "Ulv", "Ves", "Wil", "Yar", "Zan"]
NAME_ENDINGS = ["a", "an", "ek", "ella", "en", "ia", "ic", "in", "is", "o", "on", "or", "ra", "us", "yn"]
SURNAME_ROOTS = ["Ash", "Birch", "Cold", "Dun", "East", "Fair", "Green", "Hazel", "Iron", "Kings", "Long",
                 "Marsh", "North", "Oak", "Pine", "Red", "Stone", "Thorn", "West", "Wood"]
SURNAME_ENDINGS = ["bury", "by", "dale", "field", "ford", "gate", "ham", "hurst", "ley", "mere", "ton", "well"]
# Invented address parts.
STREET_WORDS = ["Amber", "Beacon", "Cedar", "Dove", "Elm", "Fern", "Harbor", "Lantern", "Maple", "Meadow",
                "Orchard", "Quarry", "River", "Willow"]
STREET_KINDS = ["Road", "Lane", "Street", "Way", "Row", "Court", "Place", "Terrace"]
TOWNS = ["Aldmoor", "Brackwater", "Corrindale", "Dunmere", "Eastholt", "Fallowick", "Greyhaven", "Highcombe"]
# Product words and colours.
PRODUCT_ADJECTIVES = ["Compact", "Deluxe", "Everyday", "Folding", "Heavy", "Light", "Modular", "Portable",
                      "Rugged", "Smart", "Soft", "Travel"]
PRODUCT_NOUNS = ["Basket", "Bottle", "Chair", "Clock", "Desk", "Kettle", "Lamp", "Mug", "Pillow", "Shelf",
                 "Stool", "Tray"]
COLORS = ["amber", "black", "blue", "brown", "cyan", "gray", "green", "indigo", "ivory", "orange", "pink",
          "purple", "red", "silver", "teal", "white", "yellow"]


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in 0..modulus-1 for row ``n`` of the range."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("n"), F.lit(field)), F.lit(modulus))


def _pick(seed: int, field: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (_draw(seed, field, len(words)) + 1).cast("int"))


def _rows(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "n")


def generate_orders(spark: SparkSession, n: int, seed: int, key_mark: int, seq_mark: int) -> DataFrame:
    """``n`` new orders numbered after the marks; customer and product in 1..100, count in 1..5."""
    count = (_draw(seed, "count", 5) + 1).cast("int")
    return _rows(spark, n).select(
        (F.lit(seq_mark) + F.col("n")).alias("seq"),
        (F.lit(key_mark) + F.col("n")).alias("key"),
        F.current_timestamp().alias("ts"),
        (F.lit(key_mark) + F.col("n")).alias("id"),
        (_draw(seed, "customer", 100) + 1).alias("customer_id"),
        (_draw(seed, "product", 100) + 1).alias("product_id"),
        count.alias("product_count"),
        (count * F.lit(100)).alias("price"),
        F.lit("NEW").alias("status"),
        F.lit(None).cast("string").alias("source"),
    )


def generate_customers(spark: SparkSession, n: int, seed: int, id_mark: int) -> DataFrame:
    """``n`` new customers with invented names and address, 0..999 free, nothing held."""
    return _rows(spark, n).select(
        (F.lit(id_mark) + F.col("n")).alias("id"),
        F.concat(_pick(seed, "first1", NAME_OPENINGS), _pick(seed, "first2", NAME_ENDINGS)).alias("first_name"),
        F.concat(_pick(seed, "last1", SURNAME_ROOTS), _pick(seed, "last2", SURNAME_ENDINGS)).alias("last_name"),
        F.format_string(
            "%d %s %s, %s",
            (_draw(seed, "house", 999) + 1).cast("int"),
            _pick(seed, "street", STREET_WORDS),
            _pick(seed, "kind", STREET_KINDS),
            _pick(seed, "town", TOWNS),
        ).alias("address"),
        _draw(seed, "available", 1000).alias("amount_available"),
        F.lit(0).cast("long").alias("amount_reserved"),
    )


def generate_products(spark: SparkSession, n: int, seed: int, id_mark: int) -> DataFrame:
    """``n`` new products with invented code, name and colour, 0..999 in stock, nothing held."""
    return _rows(spark, n).select(
        (F.lit(id_mark) + F.col("n")).alias("id"),
        F.format_string(
            "%s-%05d", _pick(seed, "code1", ["AX", "BQ", "CM", "DL", "EV", "FR"]),
            _draw(seed, "code2", 100000).cast("int"),
        ).alias("code"),
        F.concat_ws(" ", _pick(seed, "adj", PRODUCT_ADJECTIVES), _pick(seed, "noun", PRODUCT_NOUNS)).alias("name"),
        _pick(seed, "color", COLORS).alias("color"),
        _draw(seed, "available", 1000).alias("available_items"),
        F.lit(0).cast("long").alias("reserved_items"),
    )
