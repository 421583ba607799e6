"""Groups of near copies by SimHash fingerprints that differ in few bits.

Documents with one fingerprint are one point from the start, however many they
are. Two vantage-point trees, grown from a bounded sample of the points, deal
all points to shards; points near a boundary visit the shards behind it
(:mod:`settleflow.llm.vantage`). Inside each shard fingerprints are compared in
full. The links that hold are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.components import components
from settleflow.llm.fingerprints import simhash
from settleflow.llm.vantage import grow, halves, linked, route
from settleflow.llm.work import written

_ROWS = 1024
_LINKS = "point long, other long"


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in frames:
        for first in range(0, len(whole), _ROWS):
            frame = whole.iloc[first : first + _ROWS]
            yield pd.DataFrame({"id": frame["id"].array, "point": simhash(frame["text"]).view(np.int64)})


def _compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the points of two blocks of a shard, or within one block."""
    _, _, i, j = key
    points, block, guest = frame["point"].to_numpy().view(np.uint64), frame["block"].to_numpy(), frame["guest"].to_numpy()
    found = []
    for one, two in {(i, j), (j, i)}:  # what is at home in one, with all of the other
        left, right = points[(block == one) & ~guest], points[block == two]
        a, b = linked(left, right)
        found.append(np.stack([left[a], right[b]]))
    pairs = np.concatenate(found, axis=1).view(np.int64)
    pairs = np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1)
    return pd.DataFrame({"point": pairs[0], "other": pairs[1]})


def _links(points: DataFrame, *, shard_points: int, block_points: int, sample: int) -> DataFrame:
    """Links between distinct fingerprints (column ``point``) that connect all pairs of at most three different bits."""
    total = points.count()
    one_in = max(1.0, total / sample)  # chosen by hash, so no task gathers more than its share
    known = points.where(F.pmod(F.xxhash64("point", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) / one_in)).collect()
    held = np.array([row.point for row in known], dtype=np.int64).view(np.uint64)
    trees = [grow(halves(held, half), shard_points * len(held) / max(1, total), seed=half) for half in (0, 1)]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["point"].to_numpy()
            for half, tree in enumerate(trees):
                rows, leaves, guests = route(tree, halves(own.view(np.uint64), half))
                yield pd.DataFrame({"tree": half, "leaf": leaves, "guest": guests, "point": own[rows]})

    dealt = written(points.mapInPandas(deal, "tree int, leaf int, guest boolean, point long"), "shards")
    sizes = written(dealt.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / block_points).cast("int").alias("blocks"),
                                                      F.count("*").alias("points")), "sizes")
    return (
        dealt.join(sizes.where("points > 1").drop("points"), ["tree", "leaf"])
        .withColumn("block", F.expr("int(pmod(xxhash64(point), blocks))"))
        .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("tree", "leaf", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                "block", "guest", "point")
        .groupBy("tree", "leaf", "i", "j").applyInPandas(_compare, _LINKS)
    )


def simhash_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shard_points: int = 4096,
                   block_points: int = 16_384, sample: int = 262_144) -> DataFrame:
    """``id_column, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. Fingerprints that differ in at most three bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own included. Texts of fewer than three words are
    one shingle; null, empty and blank texts have the fingerprint zero and are linked like any other. Repeated rows
    are judged alike; of rows that share an id but not their text each goes by its own text. A null id gets the
    component of its text. The trees are grown from about ``sample`` fingerprints at most; a shard of more than
    ``block_points`` is compared in pairs of blocks, spread over tasks.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").cast("binary").alias("text"))
    prints = written(source.mapInPandas(_describe, "id long, point long"), "fingerprints")
    points = written(prints.groupBy("point").agg(F.min("id").alias("first")), "points")
    links = _links(points.select("point"), shard_points=shard_points, block_points=block_points, sample=sample)
    groups = written(components(links, "point", "other"), "groups")
    known = points.join(groups.withColumnRenamed("node", "point"), "point", "left").select(
        "point", "first", F.coalesce("component", "point").alias("component"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(known.select("point", "component").join(smallest, "component").select("point", "component_id"), "named")
    return prints.join(named, "point").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")
