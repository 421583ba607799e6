"""Approximate nearest neighbours: a forest of random-projection trees.

The trees are built from a bounded sample of the vectors; all vectors are then
dealt to their leaf in each tree. A query walks all trees at once through one
priority queue, always on to the node whose planes are nearest, until it has
enough leaves. The vectors in those leaves are ranked by their exact inner
products. Vectors of different lengths are compared by adding a component that
makes all lengths equal, for the trees only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.work import written

TREES = 4
_TOGETHER = 256
_FOUND = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class Forest:
    """Planes and offsets of complete binary trees, in heap order; ``reach`` is the largest length of a vector."""

    planes: np.ndarray
    offsets: np.ndarray
    reach: float

    @property
    def leaves(self) -> int:
        return self.planes.shape[1] + 1


def _raised(vectors: np.ndarray, reach: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(reach * reach - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def grow(sample: np.ndarray, depth: int, reach: float, *, trees: int = TREES, seed: int = 0) -> Forest:
    """Split the sample at the median along the line between two of its vectors, ``depth`` times in each tree."""
    rng, points = np.random.default_rng(seed), _raised(sample, reach)
    planes = np.zeros((trees, (1 << depth) - 1, points.shape[1]))
    offsets = np.zeros(planes.shape[:2])
    for tree in range(trees):
        node = np.zeros(len(points), dtype=np.int64)
        for place in range(planes.shape[1]):
            here = np.flatnonzero(node == place)
            if len(here) > 1:
                a, b = points[rng.choice(here, 2, replace=False)]
                planes[tree, place] = a - b
            if not planes[tree, place].any():
                planes[tree, place] = rng.standard_normal(points.shape[1])
            planes[tree, place] /= np.linalg.norm(planes[tree, place])
            along = points[here] @ planes[tree, place]
            offsets[tree, place] = np.median(along) if len(here) else 0
            node[here] = 2 * place + 1 + (along > offsets[tree, place])
    return Forest(planes, offsets, reach)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree."""
    points, inner = _raised(vectors, forest.reach), forest.planes.shape[1]
    out = np.zeros((len(points), len(forest.planes)), dtype=np.int64)
    for tree in range(len(forest.planes)):
        node = np.zeros(len(points), dtype=np.int64)
        while inner and node[0] < inner:
            node = 2 * node + 1 + (np.einsum("ij,ij->i", points, forest.planes[tree, node]) > forest.offsets[tree, node])
        out[:, tree] = node - inner
    return out


def leaves_near(forest: Forest, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The ``visits`` leaves of all trees that one priority queue reaches first."""
    point, inner = np.append(query, 0.0), forest.planes.shape[1]
    queue = [(0.0, tree, 0) for tree in range(len(forest.planes))]
    found = []
    while queue and len(found) < visits:
        far, tree, node = heapq.heappop(queue)
        if node >= inner:
            found.append((tree, node - inner))
            continue
        side = float(point @ forest.planes[tree, node]) - forest.offsets[tree, node]
        near = 2 * node + 1 + (side > 0)
        heapq.heappush(queue, (far, tree, near))
        heapq.heappush(queue, (max(far, abs(side)), tree, 4 * node + 3 - near))
    return found


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    fresh = np.sort(np.unique(ids, return_index=True)[1])[:k]
    return ids[fresh], scores[fresh]


def _rank_leaf(k: int):
    def rank(_: tuple, members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if members.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "scores": []}, dtype=object)
        held = np.frombuffer(b"".join(members["vector"]), dtype=np.float64).reshape(len(members), -1)
        asked = np.frombuffer(b"".join(queries["vector"]), dtype=np.float64).reshape(len(queries), -1)
        names = queries["query_id"].to_numpy()
        bearers = np.concatenate(members["ids"].to_list())
        sizes = np.array([len(ids) for ids in members["ids"]])
        starts, found = np.cumsum(sizes) - sizes, []
        for first in range(0, len(asked), _TOGETHER):
            block = asked[first : first + _TOGETHER]
            scores = block @ held.T
            # A vector stands for one id at least besides the query's own, so k + 1 of them are enough.
            cut = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(held) > k + 1 else np.full(len(block), -np.inf)
            row, near = np.nonzero(scores >= (cut - 1e-9 * np.maximum(1.0, np.abs(cut)))[:, None])
            exact = (held[near] * block[row]).sum(axis=1)  # equal vectors get equal scores this way
            times = sizes[near]
            ids = bearers[np.repeat(starts[near] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            row, exact = np.repeat(row, times), np.repeat(exact, times)
            order = np.lexsort((-exact, ids, row))
            order = order[ids[order] != names[first + row[order]]]
            fresh = np.ones(len(order), dtype=bool)  # of an id that repeats, the nearest vector counts
            fresh[1:] = (row[order[1:]] != row[order[:-1]]) | (ids[order[1:]] != ids[order[:-1]])
            order = order[fresh]
            order = order[np.lexsort((ids[order], -exact[order], row[order]))]
            order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
            ends = np.searchsorted(row[order], np.arange(1, len(block)))
            found.append(pd.DataFrame({"query_id": names[first : first + _TOGETHER], "ids": np.split(ids[order], ends),
                                       "scores": np.split(exact[order], ends)}))
        return pd.concat(found)
    return rank


def _merge(k: int):
    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ids, scores = _best(np.concatenate(frame["ids"].to_list()), np.concatenate(frame["scores"].to_list()), k)
        return pd.DataFrame({"query_id": key[0], "rank": np.arange(1, len(ids) + 1), "vec_id": ids, "score": scores})
    return merge


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, leaf_rows: int = 1024, share: float = 0.4,
            sample: int = 20_000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest of ``vectors`` found.

    Nearness is the inner product in double precision; ties go to the smaller id. A query isn't its own
    neighbour. Vectors that are null, zero, of another length than most, or hold null or non-finite components
    take no part, nor do null ids; of an id that repeats, the nearest vector counts. ``share`` is the part of all
    leaves that a query visits and sets the balance between recall and work. The trees are fitted on at most
    ``sample`` vectors.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_column)
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.where(F.col(id_column).isNotNull() & v.isNotNull() & good).select(
            F.col(id_column).cast("long").alias("id"), v.cast("array<double>").alias("v"))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("v").alias("dims")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    most = sizes.orderBy(F.desc("rows"), "dims").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == most["dims"])
    # One row for each different vector, with the smallest ids that bear it; in two steps, as one vector may be very common.
    few = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, k + 1)
    different = written(
        rows.groupBy("v", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt")).agg(few(F.collect_list("id")).alias("ids"))
        .groupBy("v").agg(few(F.flatten(F.collect_list("ids"))).alias("ids")), "vectors")
    points = np.array([r.v for r in different.orderBy(F.xxhash64("ids")).limit(sample).select("v").collect()])
    depth = max(0, ceil(log2(max(1, different.count()) / leaf_rows)))
    depth = min(depth, max(0, int(log2(len(points))) - 2))
    forest = grow(points, depth, float(np.sqrt(most["square"])))
    visits = max(len(forest.planes), ceil(share * forest.leaves * len(forest.planes)))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = np.stack(frame["v"].to_list())
            leaves = leaves_of(forest, held)
            coded = [x.tobytes() for x in held]
            for tree in range(leaves.shape[1]):
                yield pd.DataFrame({"tree": tree, "leaf": leaves[:, tree], "ids": frame["ids"], "vector": coded})

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for query, vector in zip(frame["id"], frame["v"], strict=True):
                tree, leaf = zip(*leaves_near(forest, vector, visits), strict=True)
                yield pd.DataFrame({"tree": tree, "leaf": leaf, "query_id": query, "vector": vector.tobytes()})

    members = different.mapInPandas(deal, "tree int, leaf long, ids array<long>, vector binary")
    asked = usable(queries).where(F.size("v") == most["dims"]).mapInPandas(
        ask, "tree int, leaf long, query_id long, vector binary")
    found = members.groupBy("tree", "leaf").cogroup(asked.groupBy("tree", "leaf")).applyInPandas(_rank_leaf(k), _FOUND)
    return found.groupBy("query_id").applyInPandas(_merge(k), "query_id long, rank int, vec_id long, score double")
