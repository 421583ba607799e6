"""Benchmark passages in training texts.

The word windows of all benchmark items form a hash set that every task holds.
Tasks slide windows over their texts, look them up, verify hits by a second,
independent hash of the same words, and mark the words inside. Sets beyond a
stated size are searched in slices of that size, one pass over the texts each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.llm.words import ALPHANUMERIC, mix, windows, word_hashes
from settleflow.llm.work import written

WIDTH = 13
HITS = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<long>>"
_FIRST_BITS = 22


@dataclass(frozen=True)
class Grams:
    """Windows of a benchmark, by hash: 32 bytes each."""

    hashes: np.ndarray
    checks: np.ndarray
    widths: np.ndarray
    items: np.ndarray


def _check(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A second hash of the windows that start at the places ``at``."""
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        out = mix(out + words[at + k]) * np.uint64(0xFF51AFD7ED558CCD)
    return out


def _item_windows(width: int):
    def item_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, words in zip(frame["item"], word_hashes(frame["text"], ALPHANUMERIC), strict=True):
                own = min(width, len(words))
                if own:
                    hashes = windows(words, own)
                    yield pd.DataFrame({"hash": hashes.view(np.int64), "width": own, "item": item,
                                        "check": _check(words, np.arange(len(hashes)), own).view(np.int64)})
    return item_windows


def _search(grams: Grams, widths: list[int], words: np.ndarray, first: np.ndarray) -> tuple[list, list]:
    """Merged hit stretches of a text and the items that occur in it."""
    starts, ends, items = [], [], set()
    for width in widths:
        if len(words) < width:
            continue
        hashes = windows(words, width)
        at = np.flatnonzero(first[hashes >> np.uint64(64 - _FIRST_BITS)])
        low = np.searchsorted(grams.hashes, hashes[at], "left")
        high = np.searchsorted(grams.hashes, hashes[at], "right")
        at, low, high = at[high > low], low[high > low], high[high > low]
        row = np.repeat(np.arange(len(at)), high - low)
        gram = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(row))
        right = (grams.widths[gram] == width) & (grams.checks[gram] == _check(words, at, width)[row])
        items.update(np.unique(grams.items[gram[right]]).tolist())
        found = np.unique(at[row[right]])
        starts.append(found)
        ends.append(found + width)
    if not items:
        return [], []
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, np.concatenate(starts), 1)
    np.add.at(change, np.concatenate(ends), -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)])))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], sorted(items)


def benchmark_hits(text: Column | str, grams: Grams) -> Column:
    """For a text column: its number of words, the stretches of words that windows cover, and their items."""
    widths = np.unique(grams.widths).tolist()

    @F.pandas_udf(HITS)
    def hits(texts: pd.Series) -> pd.DataFrame:
        first = np.zeros(1 << _FIRST_BITS, dtype=bool)
        first[grams.hashes >> np.uint64(64 - _FIRST_BITS)] = True
        rows = [(len(words), *_search(grams, widths, words, first)) for words in word_hashes(texts, ALPHANUMERIC)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])
    return hits(text)


def benchmark_grams(benchmark: DataFrame, *, width: int = WIDTH, slice_rows: int = 2_000_000,
                    id_column: str = "item_id", text_column: str = "text") -> tuple[int, Iterator[Grams]]:
    """The distinct windows of all items: the number of slices of about ``slice_rows``, and the slices one at a time.

    Each slice is loaded when it is asked for, which bounds what is held and broadcast. An item of fewer than
    ``width`` words is one window; items without words or id have none.
    """
    found = written(
        benchmark.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("item"), F.col(text_column).cast("string").alias("text"))
        .mapInPandas(_item_windows(width), "hash long, check long, width int, item long").distinct(), "grams")
    slices = max(1, -(-found.count() // slice_rows))

    def load(k: int) -> Grams:
        rows = found.where(F.pmod("hash", F.lit(slices)) == k).toPandas()
        hashes = rows["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        return Grams(hashes[order], rows["check"].to_numpy(np.int64).view(np.uint64)[order],
                     rows["width"].to_numpy(np.int32)[order], rows["item"].to_numpy(np.int64)[order])
    return slices, map(load, range(slices))


def _with_hits(docs: DataFrame, benchmark: DataFrame, slice_rows: int, text_column: str) -> DataFrame:
    """Every row of ``docs`` whole as ``_doc``, and as ``_hits`` its words, hit stretches and items over all slices."""
    text = F.col("_doc")[text_column].cast("string")
    slices, passes = benchmark_grams(benchmark, slice_rows=slice_rows)
    docs = docs.select(F.struct("*").alias("_doc"))
    if slices == 1:
        return docs.withColumn("_hits", benchmark_hits(text, next(passes)))
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    found = None
    for grams in passes:
        part = written(rows.select("_row", benchmark_hits(text, grams).alias("_hits")), "hits")
        # The first slice has a row for every text; the others add only their hits.
        found = part if found is None else found.unionByName(part.where(F.size("_hits.spans") > 0))
        del grams  # so that only one slice is held while the next is loaded
    joined = found.groupBy("_row").agg(F.struct(
        F.first("_hits.n_words").alias("n_words"), F.flatten(F.collect_list("_hits.spans")).alias("spans"),
        F.flatten(F.collect_list("_hits.items")).alias("items")).alias("_hits"))
    return rows.join(joined, "_row")


#: Words inside any of the stretches, which may overlap.
_N_HIT = """aggregate(array_sort(_hits.spans), struct(0L AS n, 0L AS upto),
    (a, s) -> struct(a.n + greatest(s.end - greatest(s.start, a.upto), 0L) AS n, greatest(a.upto, s.end) AS upto),
    a -> a.n)"""


def _contaminated(percent: int) -> Column:
    return (F.expr(_N_HIT) > 0) & (100 * F.expr(_N_HIT) >= percent * F.col("_hits.n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, *, percent: int = 5, slice_rows: int = 2_000_000,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (those
    that occur, as sorted strings) and ``contaminated`` (any hits, and at least ``percent`` % of the words).

    Null and empty texts have no words. A passage counts wherever and however often it occurs.
    """
    return _with_hits(docs.select(id_column, text_column), benchmark, slice_rows, text_column).select(
        F.col("_doc")[id_column].alias(id_column), "_hits.n_words", F.expr(_N_HIT).alias("n_hit"),
        F.expr("array_sort(transform(array_distinct(_hits.items), i -> string(i)))").alias("items"),
        _contaminated(percent).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, *, percent: int = 5, slice_rows: int = 2_000_000,
                         text_column: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows; all columns, and all other rows, stay as they are."""
    return _with_hits(docs, benchmark, slice_rows, text_column).where(~_contaminated(percent)).select("_doc.*")
