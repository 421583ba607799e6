"""Periodic runs against a direct search, on word sequences made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from settleflow.llm.periodic_runs import _runs_of, find_runs, periodic_runs
from settleflow.llm.work import ship_package


def direct_runs(words):
    """Every stretch that keeps a period to its very ends, period by period; the smallest period of a stretch counts."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                part = words[start : start + length]
                if not any(part[:-p] == part[p:] for p in range(1, period)):
                    found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    return [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4), st.integers(1, 9), st.integers(2, 7))
def test_runs_equal_a_direct_search(texts, period, times):
    texts = [[b"%d" % w for w in text] for text in texts]
    texts.append([b"a", *texts[0], *(texts[0][:period] or [b"b"]) * times, b"c"] if texts else [])
    assert _runs_of(texts) == [direct_runs(text) for text in texts]


def test_one_long_run_and_nested_runs():
    rng = random.Random(3)
    part = [rng.randrange(1, 50) for _ in range(1000)]
    assert find_runs(part * 30).tolist() == [[0, 30_000, 1000]]
    nested = ([1] * 8 + [2]) * 5
    assert sorted(map(tuple, find_runs(nested).tolist())) == sorted(direct_runs(nested))


def test_documents_of_every_kind(spark):
    ship_package(spark)
    loop = "so it goes \n" * 7
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", f"first {loop} last", "é é é é é é é x", "w " * 90_000,
             " ".join(f"w{k}" for k in range(40_000))]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(6, texts[6], None, None), (None, texts[5], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 90_000, 1)] if doc_id == 8 else [] if doc_id == 9 else direct_runs(words)
        kept = ["w"] if doc_id == 8 else kept_words(words, runs)
        expected.append((doc_id, len(words), runs, " ".join(kept)))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert periodic_runs(docs.limit(0)).count() == 0
