"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct single words, their stems (the first bytes, which also
cover forms that training didn't see), word pairs and pairs with one word left
out, hashed into a table of fixed size. Training keeps a learning rate for each
coordinate and an L1 penalty that leaves most weights at zero, so the model is a
short list of places and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.llm.words import ALPHANUMERIC, mix, word_hashes

BITS = 20
STEM = 4


@dataclass(frozen=True)
class Model:
    """Non-zero weights by place in the feature table; at most ``2**BITS`` of them."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the places of all its features in the table, with repeats."""
    stems = word_hashes(texts, ALPHANUMERIC, STEM)
    for words, firsts in zip(word_hashes(texts, ALPHANUMERIC), stems, strict=True):
        yield _places(words, firsts)


def _places(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    found = [words, mix(stems)]
    for gap in (1, 2):
        if len(words) > gap:
            found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]))
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def train(texts: Iterable[str | None], labels: Iterable[int], *, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 5.0, l2: float = 0.1, passes: int | None = None) -> Model:
    """Fit the model on labelled texts in the given order, one text at a time.

    By default it passes over them three times, or more often if they are few.
    """
    rows = [np.unique(places).astype(np.int32) for places in features(list(texts))]
    # A feature of one text only can't tell anything about others.
    seen = np.zeros(1 << BITS, dtype=np.int32)
    for row in rows:
        seen[row] += 1
    rows = [row[seen[row] > 1] for row in rows]
    labels = np.asarray(list(labels), dtype=np.float64)
    z, n = np.zeros((2, (1 << BITS) + 1))
    last = np.int32(1 << BITS)  # the bias, which has no penalty

    def weight(places: np.ndarray) -> np.ndarray:
        total = z[places]
        held = np.where(places == last, 0.0, l1)
        return -np.sign(total) * np.maximum(np.abs(total) - held, 0) / ((beta + np.sqrt(n[places])) / alpha + l2)

    for _ in range(passes or max(3, min(30, 20_000 // max(1, len(rows))))):
        for row, label in zip(rows, labels, strict=True):
            places = np.append(row, last)
            w = weight(places)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[places])
            n[places] += slope * slope
            z[places] += slope - (np.sqrt(n[places]) - root) / alpha * w
    weights = weight(np.arange(1 << BITS))
    places = np.flatnonzero(weights)
    return Model(places, weights[places], float(weight(np.array([last]))[0]))


def score_texts(model: Model, texts: Iterable[str | None]) -> Iterator[float]:
    """For each text a score from 0 to 1; a null, empty or wordless text gets that of the bias alone."""
    table = np.zeros(1 << BITS)
    table[model.places] = model.weights
    for places in features(list(texts)):
        places = np.unique(places[table[places] != 0])
        yield float(1 / (1 + np.exp(-np.clip(table[places].sum() + model.bias, -35, 35))))


def toxicity(model: Model, text: Column | str) -> Column:
    """The score of a text column, from 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(score_texts(model, texts)), dtype="float64")
    return score(text)


def fit(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> Model:
    """Train on the documents that ``labels`` marks 0 or 1.

    Of more than ``sample`` labelled ids, those with the smallest hashes are taken, so the work in the one
    training task and what it reads are bounded at any size of the corpus. Null ids and labels are left out;
    if an id repeats, its largest label and first text count. Without labels of both kinds nothing can be
    learned: the model is empty and every score is 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id")  # at most ``sample`` rows of two numbers
    )

    def learn(_: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["order", "id"]).drop_duplicates("id")
        if frame["label"].nunique() < 2:
            return pd.DataFrame({"places": [[]], "weights": [[]], "bias": [0.0]})
        model = train(frame["text"], frame["label"])
        return pd.DataFrame({"places": [model.places], "weights": [model.weights], "bias": [model.bias]})

    model = (
        rows.withColumn("order", F.xxhash64("id")).groupBy()
        .applyInPandas(learn, "places array<long>, weights array<double>, bias double").first()
    )
    if model is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Model(np.array(model.places, np.int64), np.array(model.weights), model.bias)
