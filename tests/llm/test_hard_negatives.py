"""Hard negatives against a full ranking, on vectors made up for the tests."""

import math

import numpy as np

from settleflow.llm.hard_negatives import Best, clusters, hard_negatives, walk
from settleflow.llm.work import ship_package

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int"


def full_ranking(rows, anchors, positives=5, negatives=10):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.array([[math.floor(256 * x) for x in r[1]] for r in rows])
    found = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            fits = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            found += [(ids[a], ids[p], n, ids[k], scores[p], scores[k]) for n, k in enumerate(fits[:negatives], 1)]
    return sorted(tuple(int(x) for x in row) for row in found)


def gathered(rng, rows, dims, spread):
    """Vectors around a few directions, coarse enough that scores tie."""
    centres = rng.standard_normal((6, dims))
    points = centres[rng.integers(0, 6, rows)] + spread * rng.standard_normal((rows, dims))
    return np.round(points / np.linalg.norm(points, axis=1, keepdims=True) * 12) / 12


def test_equal_to_a_full_ranking(spark):
    ship_package(spark)
    rng = np.random.default_rng(1)
    points = np.concatenate([gathered(rng, 500, 8, 0.3), np.zeros((12, 8))])
    good = [(k, p.tolist(), int(rng.integers(0, 4)), "x", 1) for k, p in enumerate(points)]
    odd = [(900, None, 1, None, None), (901, [math.nan] + [0.1] * 7, 1, None, None), (902, [None] + [0.1] * 7, 1, None, None),
           (903, [math.inf] + [0.1] * 7, 1, None, None), (904, [0.1] * 8, None, None, None), (None, [0.1] * 8, 1, None, None),
           (905, [0.1] * 3, 1, None, None), (906, [], 1, None, None), good[30]]
    vectors = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    anchors = [k for k in range(0, 1000) if k % 10 == 0 or k > 508]
    asked = spark.createDataFrame([(k,) for k in [*anchors, 10, None]], "vec_id long")
    expected = full_ranking(good, anchors)
    assert len(expected) > 500
    for chunk in (20_000, 17):
        got = hard_negatives(vectors, asked, chunk=chunk)
        assert sorted(map(tuple, got.collect())) == expected
    assert hard_negatives(vectors.limit(0), asked).count() == 0
    assert hard_negatives(vectors, asked.limit(0)).columns == got.columns


def test_members_stop_early_where_vectors_are_gathered():
    rng = np.random.default_rng(2)
    points = np.rint(256 * gathered(rng, 20_000, 16, 0.05))
    groups = clusters(np.arange(0, 20_000, 100), np.zeros(200, dtype=np.int64), points[::100])
    scored = 0
    for group in groups:
        lists = [[Best(5)] for _ in group.ids]
        scored += walk(group, lists, np.arange(20_000), points)
        for anchor, (best,) in zip(group.ids, lists, strict=True):
            scores = points @ points[anchor]
            order = [k for k in np.lexsort((np.arange(20_000), -scores)) if k != anchor]
            assert best.ids.tolist() == order[:5]
    assert scored < 0.5 * 200 * 20_000
