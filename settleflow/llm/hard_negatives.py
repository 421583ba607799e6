"""Hard negatives: for an anchor and a positive, the rows of other labels that are near, but not too near.

Anchors are taken in chunks of bounded size. Those of one label and a similar
direction form a cluster, and all its members walk one shared list. For each
batch of candidates the list is sorted once, by an upper bound of the inner
product that any member can have: the candidate's length times the cosine of
its angle to the cluster's centre, less the widest angle of a member. A member
leaves as soon as the bound of what follows can't change its result, so
results are exact. One walk finds the positives, a second one the negatives.

Vectors are compared as whole numbers, ``floor(scale * x)``, so that scores are
exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from settleflow.llm.work import written

_LARGEST = 1 << 27
_BATCH_ROWS = 1 << 15
_FIRST_BLOCK = 512
_MEMBERS = 64
_ROUNDS = 5


@dataclass(frozen=True)
class Cluster:
    """Anchors of one label: their ids and vectors, the unit vector of their centre and their widest angle to it."""

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    angle: float


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def clusters(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, *, seed: int = 0) -> list[Cluster]:
    """Anchors grouped by label and direction, about 64 to a cluster."""
    found, rng = [], np.random.default_rng(seed)
    for label in np.unique(labels):
        here = np.flatnonzero(labels == label)
        directions = _directions(vectors[here])
        centres = directions[rng.choice(len(here), ceil(len(here) / _MEMBERS), replace=False)]
        for _ in range(_ROUNDS):
            own = np.argmax(directions @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, directions)
            centres = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centres)
        own = np.argmax(directions @ centres.T, axis=1)
        for k in np.unique(own):
            members = here[own == k]
            widest = float(_angles(directions[own == k], centres[k]).max())
            found.append(Cluster(int(label), ids[members], vectors[members], centres[k], widest))
    return found


class Best:
    """The ``k`` best of the scores seen so far within a window of scores, ties to the smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def needed(self) -> float:
        """Scores below this change nothing."""
        return max(self.low, self.scores[-1]) if len(self.ids) == self.k else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.needed()) & (scores <= self.high))
        if len(fits) > 4 * self.k:  # only what reaches the k-th best of them
            fits = fits[scores[fits] >= np.partition(scores[fits], -self.k)[-self.k]]
        if len(fits):
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def walk(cluster: Cluster, best: list[list[Best]], ids: np.ndarray, vectors: np.ndarray) -> int:
    """Offer a batch of candidates to all members' lists; returns how many scores were computed."""
    lengths = np.linalg.norm(vectors, axis=1)
    apart = np.maximum(0, _angles(_directions(vectors), cluster.centre) - cluster.angle)
    # A little is added for rounding; whole-number scores are exact themselves.
    bounds = lengths * np.minimum(1, np.cos(apart) + 1e-7)
    order = np.argsort(-bounds)
    own = np.linalg.norm(cluster.vectors, axis=1)
    active, at, size, done = np.arange(len(best)), 0, _FIRST_BLOCK, 0
    while at < len(order):
        reach = own * bounds[order[at]]
        reach += 1e-7 * np.abs(reach) + 1e-3
        needed = np.array([min(b.needed() for b in best[k]) if best[k] else np.inf for k in active.tolist()])
        active = active[needed <= reach[active]]
        if not len(active):
            break
        block = order[at : at + size]
        scores = np.rint(cluster.vectors[active] @ vectors[block].T).astype(np.int64)
        done += scores.size
        names = ids[block]
        for k, row in zip(active.tolist(), scores, strict=True):
            others = names != cluster.ids[k]
            for b in best[k]:
                b.add(names[others], row[others])
        at, size = at + size, 2 * size
    return done


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to ``_BATCH_ROWS`` candidates at a time."""
    held, rows = [], 0
    for frame in frames:
        held.append((frame["id"].to_numpy(), frame["label"].to_numpy(),
                     np.frombuffer(b"".join(frame["v"]), dtype="<i4").reshape(len(frame), -1).astype(np.float64)))
        rows += len(frame)
        if rows >= _BATCH_ROWS:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _search(groups: list[Cluster], wanted: Callable[[int], list[tuple[int, Best]]], same_label: bool):
    """A scan of candidates that keeps, for each anchor, the lists that ``wanted`` names and returns them at its end."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = [[wanted(anchor) for anchor in group.ids.tolist()] for group in groups]
        for ids, labels, vectors in _batches(frames):
            for group, own in zip(groups, lists, strict=True):
                fits = (labels == group.label) == same_label
                if fits.any():
                    walk(group, [[b for _, b in pairs] for pairs in own], ids[fits], vectors[fits])
        for group, own in zip(groups, lists, strict=True):
            for anchor, pairs in zip(group.ids.tolist(), own, strict=True):
                for name, b in pairs:
                    if len(b.ids):
                        yield pd.DataFrame({"anchor": anchor, "positive": name, "id": b.ids, "score": b.scores})
    return search


_FOUND = "anchor long, positive long, id long, score long"


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, chunk: int = 20_000, id_column: str = "vec_id",
                   label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, best negatives first.

    ``anchors`` has the ids of the rows to serve (column ``id_column``). An anchor's positives are the nearest other
    rows of its label; the negatives of a pair are the nearest rows of other labels that score from ``low`` to ``high``
    per cent of the positive. Ties go to the smaller id; fewer are returned where there are fewer.

    Rows take no part if id, label or vector is null, a component is null or not finite, a scaled component is beyond
    2^27, or the vector has another length than most. Of rows that repeat an id the one with the smallest label and
    vector counts. A zero vector scores zero with all. Anchors are served ``chunk`` at a time, each chunk by two scans.
    """
    spark, v = vectors.sparkSession, F.col(vector_column)
    scaled = F.transform(v.cast("array<double>"), lambda x: F.floor(x * scale))
    good = F.forall(v.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float(_LARGEST)))
    rows = (
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & v.isNotNull() & (F.size(v) > 0) & good)
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_column).cast("long").alias("label"), scaled.cast("array<int>").alias("v"))).alias("r"))
        .select("id", "r.label", "r.v")
    )
    rows = written(rows, "vectors")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    dims = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return spark.createDataFrame([], result)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["v"] = [np.asarray(x, dtype="<i4").tobytes() for x in frame["v"]]
            yield frame

    rows = written(rows.where(F.size("v") == dims["dims"]).mapInPandas(pack, "id long, label long, v binary"), "packed")
    asked = written(rows.join(anchors.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi"), "anchors")
    parts = ceil(asked.count() / chunk)
    served = []
    for part in range(parts):
        mine = asked.where(F.expr(f"pmod(xxhash64(id), {parts}) = {part}")).orderBy("id").collect()
        if mine:
            served.append(written(_serve(rows, mine, positives, negatives, low, high), "negatives"))
    if not served:
        return spark.createDataFrame([], result)
    whole = served[0]
    for more in served[1:]:
        whole = whole.unionByName(more)
    return whole


def _serve(rows: DataFrame, anchors: list[Row], positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of one chunk of anchors."""
    held = np.stack([np.frombuffer(r.v, dtype="<i4") for r in anchors]).astype(np.float64)
    groups = clusters(np.array([r.id for r in anchors]), np.array([r.label for r in anchors]), held)
    near = rows.mapInPandas(_search(groups, lambda _: [(0, Best(positives))], True), _FOUND)
    chosen = written(_first(near, positives).select(
        "anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    pairs: dict[int, list[tuple[int, int]]] = {}
    for r in chosen.collect():
        pairs.setdefault(r.anchor, []).append((r.positive, r.positive_score))

    def windows(anchor: int) -> list[tuple[int, Best]]:
        # Whole-number bounds of what is at least low and at most high per cent of the positive's score.
        return [(p, Best(negatives, -(-low * s // 100), high * s // 100)) for p, s in pairs.get(anchor, []) if s >= 0]

    far = _first(rows.mapInPandas(_search(groups, windows, False), _FOUND), negatives)
    return far.join(chosen, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
