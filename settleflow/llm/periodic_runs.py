"""Words that repeat periodically within a text: ``the the the the``, a line pasted twenty times, a looping generator.

A run is a stretch of consecutive words with smallest period ``q`` that no
neighbouring word extends. Reported are runs of at least six words that hold
their period four times or more.

1. Every three words in such a run occur three times in it at least. So only
   stretches of a text whose word triples all occur that often can hold runs;
   each stretch is counted again by itself until nothing more falls away. This
   loses no run and leaves little of ordinary prose.
2. What is left goes into suffix trees of the words and of their reversal
   (:mod:`settleflow.llm.suffix_tree`), many short stretches to one tree.
3. The root of every run is the longest Lyndon word from some place on, for one
   of the two orders of the alphabet; it ends at the next smaller suffix. Each
   of these candidates is extended in both directions by one question to either tree.

The work grows with the number of words, whatever their periods are.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.suffix_tree import Extensions

LEAST_WORDS, LEAST_PERIODS = 6, 4
_TOGETHER = 1 << 16
_ROWS = 1024


def _stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the stretches of words that can hold runs."""
    if len(ids) < LEAST_WORDS:
        return []
    span = np.int64(ids.max() + 1)
    pairs = ids[:-1] * span + ids[1:]
    if span >= 1 << 21:  # the triple would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[:-1] * span + ids[2:]
    ordered = np.sort(triples)
    if not (ordered[2:] == ordered[:-2]).any():
        return []
    names = np.searchsorted(ordered, triples)
    at, part = np.arange(len(names)), np.zeros(len(names), dtype=np.int64)
    while True:
        _, which, count = np.unique(part * len(names) + names[at], return_inverse=True, return_counts=True)
        kept = at[count[which] >= LEAST_PERIODS - 1]
        part = np.cumsum(np.diff(kept, prepend=-2) != 1) - 1
        long = np.bincount(part)[part] >= LEAST_WORDS - 2 if len(kept) else np.zeros(0, dtype=bool)
        kept, part = kept[long], part[long]
        if len(kept) == len(at):
            break
        at = kept
    first = np.flatnonzero(np.diff(part, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return list(zip(at[first].tolist(), (at[last] + 3).tolist(), strict=True)) if len(at) else []


def _next(rank: list[int], before) -> list[int]:
    """For each suffix the next one that comes ``before`` it in the order; one past the last if there is none."""
    found, waiting = [len(rank)] * len(rank), []
    for place in range(len(rank) - 1, -1, -1):
        own = rank[place]
        while waiting and not before(rank[waiting[-1]], own):
            waiting.pop()
        if waiting:
            found[place] = waiting[-1]
        waiting.append(place)
    return found


def find_runs(symbols: list[int]) -> np.ndarray:
    """Rows of start, length and period of all runs of a sequence of positive numbers."""
    size = len(symbols)
    ahead, back = Extensions([*symbols, 0]), Extensions([*symbols[::-1], 0])
    rank = ahead.rank.tolist()
    starts = np.tile(np.arange(size), 2)
    ends = np.concatenate([_next(rank, operator.lt)[:size], _next(rank, operator.gt)[:size]])
    whole = ends <= size
    starts, ends = starts[whole], ends[whole]
    right = ahead.common(starts, ends)
    left = np.zeros(len(starts), dtype=np.int64)
    inner = np.flatnonzero(starts)
    left[inner] = back.common(size - starts[inner], size - ends[inner])
    period = ends - starts
    found = np.column_stack([starts - left, period + left + right, period])
    return np.unique(found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words; by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    symbols: list[int] = []
    begins: list[int] = []
    places: list[tuple[int, int]] = []
    used = 1

    def flush() -> None:
        if symbols:
            runs = find_runs(symbols)
            owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
            for k, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
                text, offset = places[k]
                found[text].append((start - begins[k] + offset, length, period))
        symbols.clear()
        begins.clear()
        places.clear()

    for text, words in enumerate(texts):
        if len(words) < LEAST_WORDS:
            continue
        number = {word: k for k, word in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
        for start, stop in _stretches(ids):
            if symbols and len(symbols) + stop - start > _TOGETHER:
                flush()
            if not symbols:
                used = 1
            held, own = np.unique(ids[start:stop], return_inverse=True)
            begins.append(len(symbols))
            places.append((text, start))
            symbols.extend((own + used).tolist())
            used += len(held)
            symbols.append(used)  # occurs once, so no run crosses it
            used += 1
    flush()
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period left of every run."""
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def _find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in frames:
        for first in range(0, len(whole), _ROWS):
            frame = whole.iloc[first : first + _ROWS]
            texts = [(text or b"").split() for text in frame["text"]]  # at ASCII white space
            runs = _runs_of(texts)
            yield pd.DataFrame({
                "id": frame["id"].array, "n_words": [len(words) for words in texts],
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs],
                "collapsed": [_collapse(words, found) for words, found in zip(texts, runs, strict=True)]})


def periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists start (a word's number from 0), length and period of all runs, by start, then period.
    ``collapsed`` is the text with only the first period of each run left, its words joined by one space.
    Null, empty and blank texts have no words, no runs and an empty ``collapsed``. Repeated rows and null ids are
    judged like any others; further columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").cast("binary").alias("text"))
    found = source.mapInPandas(
        _find, "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", id_column)
