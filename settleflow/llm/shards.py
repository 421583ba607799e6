"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

Within each source rows are shuffled by a seeded hash and ranked. The rank as a
fraction of the source's size places the row among all others, so any stretch
of the whole order holds each source in proportion, and cutting it into equal
stretches gives the shards. Only ids, sources and sizes are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.work import written
from settleflow.operators.numbering import number_rows


def interleaved_shards(docs: DataFrame, shards: int, *, seed: int = 0, id_column: str = "doc_id",
                       source_column: str = "source", text_column: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, source, ``size`` (bytes of the text), ``text_crc32``, ``shard`` and ``slot``.

    Row counts of shards differ by one at most. Rows without a source are a source of their own; null texts have
    no bytes; repeated rows and null ids are dealt like others.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.octet_length(text).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("stratum"))
    ranked = number_rows(rows, ["stratum", "draw", "id", "text_crc32"], start=0, name="place")
    strata = written(ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count("*").alias("rows")), "strata")
    total = strata.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    spread = ranked.join(strata, "stratum").withColumn("fraction", (F.col("place") - F.col("first") + 0.5) / F.col("rows"))
    dealt = number_rows(spread.drop("place", "first", "rows", "stratum"), ["fraction", "draw", "id", "text_crc32"],
                        start=0, name="place")
    return dealt.withColumn("shard", F.expr(f"int((place * {shards}L) div {max(1, total)}L)")).select(
        F.col("id").alias(id_column), "source", "size", "text_crc32", "shard",
        F.expr(f"place - (shard * {total}L + {shards - 1}L) div {shards}L").alias("slot"))
