"""Validate tables and edit bodies against the tables' key, not-null and length rules.

Rules: ``id`` not null and unique, balance columns not null, text columns at
most 255 characters (code points, white space included). Edit bodies of
saves and replaces are held to the text rule only. Each violation is one
row; valid rows can be written on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.operators.edits import MAX_TEXT, TableSpec, distinct_edits


def _broken(rule: str, column: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _too_long(spec: TableSpec) -> list[Column]:
    return [_broken("too_long", c, F.length(F.col(c)) > MAX_TEXT) for c in spec.text]


def _report(df: DataFrame, table: str, ref: str, rules: list[Column]) -> DataFrame:
    """One row for every rule that a row of ``df`` breaks, in one scan."""
    return df.select(
        F.lit(table).alias("table_name"), F.col(ref).cast("long").alias("row_ref"),
        F.inline(F.array_compact(F.array(*rules))),
    )


def table_violations(table: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    nulls = [_broken("null", c, F.col(c).isNull()) for c in ("id", *spec.amounts)]
    repeated = table.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
    return _report(table, name, "id", nulls + _too_long(spec)).unionByName(
        _report(repeated, name, "id", [_broken("duplicate", "id", F.lit(True))])
    )


def edit_violations(edits: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    bodies = distinct_edits(edits).where(F.col("method").isin("POST", "PUT"))
    return _report(bodies, name, "edit_seq", _too_long(spec))


def valid_rows(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break no rule: id present and unique, balances present, texts within the limit."""
    ok = F.col("id").isNotNull()
    for c in spec.amounts:
        ok = ok & F.col(c).isNotNull()
    for c in spec.text:
        ok = ok & F.coalesce(F.length(F.col(c)) <= MAX_TEXT, F.lit(True))
    unique = table.groupBy("id").count().where(F.col("count") == 1).select("id")
    return table.where(ok).join(unique, "id", "left_semi")
