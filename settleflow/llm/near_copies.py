"""Groups of near copies among documents, by MinHash banding and exact verification.

1. Every text becomes its set of distinct five-word shingles. Texts with equal
   sets form a class at once, so exact copies cost one row each from here on.
2. Each class gets a fast similarity sketch. Classes that agree in a whole band
   of coordinates are candidates; candidate groups are the components of that graph.
3. Inside each candidate group the full shingle sets are compared, in blocks of
   bounded size spread over tasks, and only links that hold are kept. A block
   pair returns a spanning forest of its links, never the pairs themselves.
4. The components of the verified links are the groups.

With 25 bands of 5 coordinates a pair at similarity 0.85 fails to become
candidates of each other with a probability of about 4 in 10 million; at 0.8
it is about 5 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.components import components
from settleflow.llm.sketch import band_keys, similarity_sketch
from settleflow.llm.words import mix, shingle_set, word_hashes
from settleflow.llm.work import written

BAND_ROWS = 5
BLOCK = 128
_COLUMNS = 4096


def _describe(width: int):
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, keys, bands = [], [], []
            for words in word_hashes(frame["text"]):
                elements = shingle_set(words, width)
                sizes.append(len(elements))
                if len(elements):
                    keys.append(np.stack([elements.sum(dtype=np.uint64), mix(elements).sum(dtype=np.uint64)]).tobytes())
                    bands.append(band_keys(similarity_sketch(elements), BAND_ROWS).view(np.int64))
                else:
                    keys.append(None)
                    bands.append(None)
            yield pd.DataFrame({"id": frame["id"], "n_shingles": np.array(sizes, np.int64), "set_key": keys, "bands": bands})
    return describe


def _sets(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["elements"] = [shingle_set(w, width).tobytes() for w in word_hashes(frame.pop("text"))]
        yield frame


def _shared(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between sets of ``first`` and of ``second``."""
    elements = np.concatenate(first + second)
    owner = np.repeat(np.arange(len(first) + len(second)), [len(x) for x in first + second])
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    fresh = np.ones(len(elements), dtype=bool)
    fresh[1:] = elements[1:] != elements[:-1]
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1
    owner = owner[common]
    column = np.cumsum(fresh[common]) - 1
    out = np.zeros((len(first), len(second)), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(first) + len(second), _COLUMNS), dtype=np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        out += held[: len(first)] @ held[len(first):].T
    return out


def _verify(percent: int):
    def verify(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        sides = [frame[frame["block"] == b] for b in (i, j)]
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in side["elements"]] for side in sides]
        if not sets[0] or not sets[1]:
            return pd.DataFrame({"node": [], "other": []}, dtype="int64")
        both = _shared(*sets)
        sizes = [np.array([len(x) for x in side], dtype=np.float64) for side in sets]
        linked = 100 * both >= percent * (sizes[0][:, None] + sizes[1][None, :] - both)
        left, right = (side["node"].to_numpy() for side in sides)
        # The smallest node reachable inside this pair of blocks stands for all its links.
        at_left, at_right = left.copy(), right.copy()
        big = np.iinfo(np.int64).max
        while True:
            new_right = np.minimum(at_right, np.where(linked, at_left[:, None], big).min(axis=0))
            new_left = np.minimum(at_left, np.where(linked, new_right[None, :], big).min(axis=1))
            if (new_left == at_left).all() and (new_right == at_right).all():
                break
            at_left, at_right = new_left, new_right
        links = pd.DataFrame({"node": np.concatenate([left, right]), "other": np.concatenate([at_left, at_right])})
        return links[links["node"] != links["other"]].drop_duplicates()
    return verify


def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                percent: int = 85) -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their shingle sets share at least ``percent`` %
    of their union; ``component_id`` is the smallest id that links reach and
    ``kept`` marks the document that bears it. Texts of fewer than ``width``
    words are one shingle. Null, empty and blank texts have no shingles and stay
    alone. Rows that repeat an id count as one document. A null id has a null
    component and is kept.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = written(source.mapInPandas(_describe(width), "id long, n_shingles long, set_key binary, bands array<long>"),
                   "shingles")
    classes = written(sets.where("id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
                      .agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    centres = written(banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
                      .where("centre < last").drop("last"), "bands")
    groups = written(components(banded.join(centres, "band").where("node != centre"), "node", "centre"), "candidates")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(written(blocks, "blocks"), "component")
    members = written(
        source.join(placed, F.col("id") == F.col("node")).select("node", "component", "blocks", "text")
        .mapInPandas(lambda frames: _sets(frames, width), "node long, component long, blocks int, elements binary"),
        "members")
    links = (
        members.where("length(elements) > 0")
        .withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                "node", "block", "elements")
        .groupBy("component", "i", "j").applyInPandas(_verify(percent), "node long, other long")
    )
    found = written(components(links, "node", "other"), "components")
    named = written(classes.select("set_key", "node").join(found, "node", "left")
                    .select("set_key", F.coalesce("component", "node").alias("component")), "named")
    reached = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sets.drop("bands").join(named, "set_key", "left")
        .select(F.col("id").alias(id_column), "n_shingles", reached.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))
    )


def without_near_copies(docs: DataFrame, *, percent: int = 85, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, one with the smallest id.

    Rows are told apart by their place, not by their id: of repeated rows one stays, and texts that share an id but
    are no near copies of each other all stay. Rows with a null id or without words stay.
    """
    own = "_row" + "_" * sum(c.startswith("_row") for c in docs.columns)
    placed = written(docs.withColumn(own, F.monotonically_increasing_id()), "documents")
    found = near_copies(placed.where(F.col(id_column).isNotNull()), id_column=own, text_column=text_column, percent=percent)
    members = written(found.select(own, F.col("component_id").alias("group"))
                      .join(placed.select(own, F.col(id_column).alias("id")), own), "members")
    first = members.groupBy("group").agg(F.min(F.struct("id", own)).alias("stays"), F.count("*").alias("rows")).where("rows > 1")
    surplus = written(members.join(first, "group").where(F.col(own) != F.col(f"stays.{own}")).select(own), "surplus")
    return placed.join(surplus, own, "left_anti").drop(own)
