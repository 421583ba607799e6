"""Fingerprints and their groups against plain versions, on texts and fingerprints made up for the tests."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from settleflow.llm.fingerprints import simhash
from settleflow.llm.simhash_groups import _links, simhash_groups
from settleflow.llm.vantage import grow, halves, linked, route
from settleflow.llm.work import ship_package


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reached(prints, labels):
    """By spreading the smallest label over all pairs of at most three different bits."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    while True:
        spread = np.where(near, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (spread == labels).all():
            return labels
        labels = spread


def clustered(rng, centres, around, spread):
    """Random fingerprints with others a few bits away from them, so that chains and near misses occur."""
    found = rng.integers(0, 1 << 63, centres, dtype=np.uint64) * np.uint64(2)
    for centre in found[: centres // 4]:
        bits = rng.integers(0, 64, (around, spread), dtype=np.uint64)
        found = np.concatenate([found, centre ^ np.bitwise_or.reduce(np.uint64(1) << bits, axis=1)])
    return np.unique(found)


def test_fingerprints_equal_a_plain_count():
    rng = random.Random(2)
    texts = [None, "", " \n ", "A", "a b", "A b\tC", "É é ß", *(" ".join(rng.choices("abcdefgh", k=n)) for n in range(3, 700, 23))]
    assert simhash([t and t.encode() for t in texts]).tolist() == [plain_simhash(t) for t in texts]
    assert simhash([]).tolist() == []


@pytest.mark.parametrize("spread", [2, 3, 5])
def test_every_near_pair_meets_in_a_leaf(spread):
    prints = clustered(np.random.default_rng(spread), 600, 12, spread)
    near = {(a, b) for a, b in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3), strict=True) if a < b}
    met = set()
    for half in (0, 1):
        tree = grow(halves(prints, half), 40)
        rows, leaves, guests = route(tree, halves(prints, half))
        assert (np.bincount(rows[~guests], minlength=len(prints)) == 1).all()
        for leaf in np.unique(leaves):
            home, all_there = rows[(leaves == leaf) & ~guests], rows[leaves == leaf]
            met |= {(min(a, b), max(a, b)) for a in home.tolist() for b in all_there.tolist()}
        assert len(tree.kids) > 10
    assert near <= met


def test_few_links_connect_what_all_pairs_connect():
    prints = clustered(np.random.default_rng(9), 80, 40, 3)
    left, right = linked(prints, prints, together=16)
    assert (np.bitwise_count(prints[left] ^ prints[right]) <= 3).all()
    labels = np.arange(len(prints))
    for _ in range(len(prints)):
        before = labels.copy()
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        if (labels == before).all():
            break
    assert (labels == smallest_reached(prints, np.arange(len(prints)))).all()


def test_links_over_many_shards_and_blocks(spark):
    ship_package(spark)
    prints = clustered(np.random.default_rng(4), 900, 25, 3)
    points = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "point long")
    links = _links(points, shard_points=60, block_points=50, sample=1500).collect()
    place = {p: k for k, p in enumerate(prints.view(np.int64).tolist())}
    labels = np.arange(len(prints))
    ends = np.array([(place[r.point], place[r.other]) for r in links]).T
    while True:
        before = labels.copy()
        np.minimum.at(labels, ends[0], labels[ends[1]])
        np.minimum.at(labels, ends[1], labels[ends[0]])
        if (labels == before).all():
            break
    assert (labels == smallest_reached(prints, np.arange(len(prints)))).all()


def test_groups_of_documents(spark):
    ship_package(spark)
    rng = random.Random(8)
    base = [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(300)]
    texts = [None, "", "\n", "one two", "ONE  two", *(" ".join(rng.choices(base, k=40)) for _ in range(20))]
    for k in range(60):  # copies with ever more words changed
        edited = list(base)
        for at in rng.sample(range(300), k // 6):
            edited[at] = f"edit{k}x{at}"
        texts.append(" ".join(edited))
    rows = [(k + 5, t, "x", 1) for k, t in enumerate(texts)] + [(5 + 30, texts[30], None, None), (None, texts[30], None, None)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, point string, id int")).collect()
    prints = np.array([plain_simhash(t) for t in texts], dtype=np.uint64)
    labels = smallest_reached(prints, np.arange(len(texts)) + 5)
    assert len(set(labels.tolist())) < len(set(prints.tolist()))
    expected = [("%016x" % p, c) for p, c in zip(prints.tolist(), labels.tolist(), strict=True)]
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None) == sorted(
        [(k + 5, *e) for k, e in enumerate(expected)] + [(35, *expected[30])])
    assert [(r.fingerprint, r.component_id) for r in got if r.doc_id is None] == [expected[30]]
    empty = simhash_groups(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0 and empty.columns == ["doc_id", "fingerprint", "component_id"]
