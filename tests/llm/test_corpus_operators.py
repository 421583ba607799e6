"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import gzip
import hashlib
import math
import os
import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settleflow.llm import simple8b
from settleflow.llm.components import components
from settleflow.llm.decontaminate import contamination, without_contaminated
from settleflow.llm.near_copies import near_copies, without_near_copies
from settleflow.llm.neighbours import nearest
from settleflow.llm.packing import pack_documents
from settleflow.llm.secrets import find_secrets, redact, secret_spans, without_secrets
from settleflow.llm.shards import interleaved_shards
from settleflow.llm.sketch import BINS, similarity_sketch
from settleflow.llm.token_files import read_token_files, write_token_files
from settleflow.llm.tokens import Encoder
from settleflow.llm.toxicity import fit, score_texts, toxicity, train
from settleflow.llm.url_rules import DEFAULT_RULES, Rule, judge_urls, site_rule
from settleflow.llm.warc import read_warc, scan_range, write_warc
from settleflow.llm.words import ALPHANUMERIC, shingle_set, word_hashes
from settleflow.llm.work import ship_package

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, kept int"


@pytest.fixture(scope="module", autouse=True)
def _package_on_executors(spark):
    ship_package(spark)


def words(rng, n):
    return [rng.choice("abcdefghijklmnop") + str(rng.randrange(400)) for _ in range(n)]


def odd_documents():
    """Nulls in any column, empty, blank and long texts, repeated rows, copies and edited copies."""
    rng = random.Random(5)
    base = words(rng, 200)
    texts = [None, "", " \n\t ", "one two", "one two", "One TWO", "x" * 5000, " ".join(words(rng, 30_000)), "é日本 ß é"]
    for k in range(40):  # edits from none to many, so links, chains and near misses all occur
        edited = list(base)
        for at in rng.sample(range(200), k // 4):
            edited[at] = f"edit{k}x{at}"
        texts.append(" ".join(edited))
    texts += [" ".join(words(rng, 60)) for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, texts[12], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS).repartition(3).cache()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected_groups(rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_near_copies_equal_brute_force(docs):
    expected = expected_groups(odd_documents())
    rows = near_copies(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == expected[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)


def test_one_document_of_each_group_stays(docs):
    expected = {top for _, top in expected_groups(odd_documents()).values()}
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(expected)
    assert ids.count(None) == 2


def test_pipeline_links_from_four_fifths(spark):
    import corpus_pipeline

    text = words(random.Random(9), 200)
    # Of 196 shingles each, 176 are shared by the first two texts (0.81 of their union) and 171 by the last two (0.77).
    rows = [(1, text), (2, [*text[:180], *"abcdefghijklmnopqrst"]), (3, None), (4, text[::-1]), (5, [*text[::-1][:175], *"abcdefghijklmnopqrstuvwxy"])]
    pairs = spark.createDataFrame([(i, t and " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, pairs, "").collect()) == [1, 3, 4, 5]
    assert without_near_copies(pairs).count() == 5


def test_different_texts_under_one_id_stay(spark):
    text = " ".join(words(random.Random(4), 50))
    rows = [(1, text, 5), (1, "something else altogether in few words", 5), (2, text, 5), (2, text, 5), (3, "", 5), (3, "", 5)]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, _row int"))
    assert sorted(map(tuple, left.collect())) == sorted([rows[0], rows[1], rows[4], rows[5]])


def test_pipeline_keeps_all_documents_without_usable_labels(spark, docs, tmp_path):
    import corpus_pipeline

    for labels in ([], [(1, None)], [(12, 1), (13, 1)]):
        folder = tmp_path / str(len(labels))
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
        assert corpus_pipeline.drop_toxic(spark, docs, str(folder)).count() == docs.count()


def test_near_copies_in_blocks_agree_with_one_block(docs, monkeypatch):
    from settleflow.llm import near_copies as module

    whole = {tuple(r) for r in near_copies(docs).collect()}
    monkeypatch.setattr(module, "BLOCK", 7)
    assert {tuple(r) for r in near_copies(docs).collect()} == whole


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size, shared in ((1, 1), (3, 2), (40, 30), (3000, 2500)):
        agreed = []
        for _ in range(30):
            pool = rng.integers(0, 1 << 63, 2 * size - shared, dtype=np.uint64)
            a, b = similarity_sketch(pool[:size]), similarity_sketch(pool[size - shared :])
            agreed.append((a == b).mean())
        assert len(a) == BINS
        assert abs(np.mean(agreed) - shared / (2 * size - shared)) < 0.08


def test_sketches_of_all_sizes_are_comparable():
    rng = np.random.default_rng(2)
    for size in (102, 128, 170, 256, 300):
        differ = []
        for _ in range(40):
            pool = rng.integers(0, 1 << 63, size + 1, dtype=np.uint64)
            differ.append((similarity_sketch(pool[:size]) != similarity_sketch(pool)).mean())
        assert np.mean(differ) < 0.02, size


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, k) for k in range(101, 400)] + [(7, 7), (None, 3), (500, 499)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = dict.fromkeys(range(10, 61), 10) | dict.fromkeys(range(100, 400), 100) | {7: 7, 500: 499, 499: 499}
    assert found == expected


@given(st.text(alphabet="aB éß日\n\t.,'9-sx\u00a0×", max_size=60))
@settings(max_examples=200, deadline=None)
def test_word_and_shingle_hashes_follow_the_words(text):
    for table, form in ((None, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        found = re.findall(form, lower(text))
        hashes = next(word_hashes([text], *([table] if table is not None else [])))
        assert len(hashes) == len(found)
        assert len(set(hashes.tolist())) == len(set(found))
    assert len(shingle_set(next(word_hashes([text])))) == len(shingles(text))


def test_long_texts_hash_as_in_one_piece(monkeypatch):
    from settleflow.llm import words as module

    text = " ".join(words(random.Random(2), 3000))
    whole = next(word_hashes([text]))
    monkeypatch.setattr(module, "_PIECE", 1000)
    assert (next(word_hashes([text])) == whole).all()


# Made-up insults stand in for toxic words.
def labelled(rng, n):
    for i in range(n):
        toxic = i % 5 == 0
        text = words(rng, rng.randrange(5, 80))
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["grumblehead", "Snarkface", "oafling"]))
        yield i, " ".join(text), int(toxic)


def test_toxicity_on_held_out_texts():
    rows = list(labelled(random.Random(3), 1500))
    model = train([r[1] for r in rows[:1200]], [r[2] for r in rows[:1200]])
    assert len(model.places) < 2000
    scores = list(score_texts(model, [r[1] for r in rows[1200:]]))
    assert np.mean([(s >= 0.5) == r[2] for s, r in zip(scores, rows[1200:], strict=True)]) > 0.97
    assert all(0 <= s < 0.5 for s in score_texts(model, [None, "", "..."]))


def test_toxicity_column_with_odd_labels(spark, docs):
    rows = list(labelled(random.Random(4), 400))
    texts = spark.createDataFrame(rows, "doc_id long, text string, other int")
    labels = spark.createDataFrame([*((r[0], r[2]) for r in rows), (None, 1), (1, None), (0, 1), (9999, 1)], "doc_id long, toxic int")
    scored = texts.select("other", toxicity(fit(texts, labels), "text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.other for r in scored]) > 0.97
    assert fit(texts, labels.limit(0)).bias == 0
    assert docs.select(toxicity(fit(texts, labels, sample=50), "text").alias("s")).where("s between 0 and 1").count() == docs.count()


@given(st.lists(st.text(alphabet="abZé ×÷ñ\n\t'.,%09_ßж日\u0000\u00a0s", max_size=40), max_size=5))
@settings(max_examples=300, deadline=None)
def test_ids_equal_those_of_whole_texts(texts):
    for text, ids in zip(texts, ENCODER.encode(texts), strict=True):
        assert ids.tolist() == ENCODER.tokenizer.encode(text, add_special_tokens=False).ids


ENCODER = Encoder(TOKENIZER)
PLAIN = Tokenizer.from_file(TOKENIZER)
END = "<|endoftext|>"


def test_other_tokenizers_get_whole_texts():
    other = Encoder(TOKENIZER.replace("byte_bpe_50k", "word_bpe_49k"))
    assert not other.cuts
    assert next(other.encode(["Some Text  here"])).tolist() == other.tokenizer.encode("Some Text  here", add_special_tokens=False).ids


@lru_cache
def ids_of(text, end):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([END, END[:-1], "<|", "|>", "endoftext", " ", "\n", "it's", "a1", "é", "."]), max_size=9), max_size=5))
def test_texts_that_spell_special_tokens(texts):
    texts = ["".join(parts) for parts in texts]
    assert [ids.tolist() for ids in ENCODER.encode(texts)] == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]


def test_ids_stay_right_when_no_more_pieces_are_kept(monkeypatch):
    monkeypatch.setattr("settleflow.llm.tokens._KNOWN", 50)
    few, rng = Encoder(TOKENIZER), random.Random(1)
    for _ in range(5):
        texts = [" ".join(words(rng, 30)) + "\n\n" + END for _ in range(4)]
        assert [ids.tolist() for ids in few.encode(texts)] == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(few.names) <= 50


def test_pieces_rebuild_documents_and_fill_sequences(docs):
    rows = pack_documents(docs, TOKENIZER, length=64).collect()
    sequences = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == row.length > 0
        if row.doc_id is not None:
            whole = ids_of(odd_documents()[row.doc_id][1], 1)
            assert row.doc_tokens == len(whole) and whole[row.start : row.start + row.length] == ids.tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sum(r.length for r in rows) == sum(len(ids_of(r[1], 1)) for r in odd_documents())
    for number, pieces in sequences.items():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place
            place += length
        assert place == 64 or number == len(sequences) - 1
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


@given(st.lists(st.one_of(st.just(0), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=400))
@settings(max_examples=200, deadline=None)
def test_coded_ids_round_trip(ids):
    ids = np.array(ids, dtype=np.uint64)
    assert (simple8b.decode(simple8b.encode(ids)) == ids).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), TOKENIZER)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(r[0] for r in odd_documents() if r[0] is not None)
    place = 0
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert row.start == place and row.n_tokens == len(ids)
        place += len(ids)
        if row.doc_id is not None:
            assert ids == ids_of(odd_documents()[row.doc_id][1], 2)
    write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


# All credentials here are made up for the tests.
def test_known_secrets_and_random_strings():
    key, random_key = "AKIA" + "ABCD1234EFGH5678", "q7Zk2LmX9vTb4RwYp8Nc"
    cases = {
        "password: hunter22 and more": [("assign", 0, 18)],
        "API_KEY='abc'": [],
        f"{key} é": [("access", 0, 20)],
        "0" * 23 + " " + "ab12" * 6: [("hex", 24, 48)],
        f"see {random_key}!": [("entropy", 4, 24)],
        "é password=1": [],
        "internationalization-of-the-configuration": [],
        "id 123e4567-e89b-12d3-a456-426614174000 ok": [],
        f"token = {'af09' * 10}": [("assign", 0, 48), ("hex", 8, 48)],
    }
    for text, spans in cases.items():
        assert find_secrets(text) == spans, text
    assert redact(f"é token = {'af09' * 10} b {random_key}") == "é [secret] b [secret]"
    assert redact(None) is None and redact("") == ""


def test_random_keys_of_every_alphabet_are_found():
    rng = random.Random(11)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in (lower + "0123456789", upper + "234567", upper + "0123456789", lower + upper + "0123456789"):
        for length in (20, 24, 32, 40):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
            assert sum(bool(find_secrets(f"key {k} end")) for k in keys) >= 950, (alphabet, length)
    for name in ("covid19vaccinationcentre", "windowsserver2019datacenter", "QuarterlyReport2024Final", "chapter12introduction",
                 "internationalization2", "XMLHttpRequest2Factory", "IPv6AddressResolver2Impl"):
        assert find_secrets(name) == [], name


def test_random_keys_beside_allowed_words_and_known_forms():
    key, digits = "q7Zk2LmX9vTb4RwYp8Nc", "0a1b2c3d4e" * 4
    for text in (f"https://h.org/sample/{key}", f"{digits}/{key}", f"{key}/{digits}", f"example-{key}", f"x9sample/{key}"):
        assert key not in redact(text) and digits not in redact(text), text
    for text in (f"sample{key}", "files/123e4567-e89b-12d3-a456-426614174000", "an/example/of-words-joined-to-a-path",
                 "q7Zk2LmX9vT/b4RwYp8Nc/bPxRfiEXAMPLEKEY"):
        assert find_secrets(text) == [], text


def test_window_entropy_equals_its_definition():
    from settleflow.llm.secrets import random_span

    rng = random.Random(6)
    for _ in range(300):
        text, limit = "".join(rng.choices("abcdefgh12345678XYZ", k=rng.randrange(20, 60))), rng.uniform(2.5, 4)
        over = []
        for k in range(len(text) - 19):
            shares = [text[k : k + 20].count(c) / 20 for c in set(text[k : k + 20])]
            if -sum(p * math.log2(p) for p in shares) > limit:
                over.append(k)
        assert random_span(text, limit) == ((over[0], over[-1] + 20) if over else None)


def test_long_lists_of_digests_are_searched_whole():
    # Digests and a key made up for the test; a search that looks at all spans for each string would take minutes.
    line = hashlib.sha256(b"x").hexdigest() + "  file\n"
    text = line * 60_000 + "q7Zk2LmX9vTb4RwYp8Nc"
    assert find_secrets(text) == [("hex", k * len(line), k * len(line) + 64) for k in range(60_000)] + [
        ("entropy", len(text) - 20, len(text))]


def test_secret_columns_keep_rows(docs):
    assert docs.select(secret_spans("text").alias("s")).where("s is null").count() == 0
    kept = docs.withColumn("text", without_secrets("text"))
    assert kept.where("text is null").count() == docs.where("text is null").count()


def test_contamination_equals_brute_force(spark):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate((40, 13, 12, 3, 20))] + [(5, None), (6, "..."), (None, "a b")]
    items.append((10, items[0][1]))
    texts = [None, "", "?!", items[3][1].upper(), items[1][1] + ", " + items[1][1]]
    for k in range(40):
        text = words(rng, rng.randrange(1, 400))
        for _ in range(k % 3):
            source = rng.choice(items[:5])[1].split()
            begin = rng.randrange(len(source))
            at = rng.randrange(len(text))
            text[at:at] = source[begin : begin + rng.randrange(3, 40)]
        texts.append("; ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, other in items:
            other = split(other)
            width = min(13, len(other))
            grams = {tuple(other[k : k + width]) for k in range(len(other) - width + 1)} if width and item is not None else ()
            for k in range(len(own) - width + 1 if grams else 0):
                if tuple(own[k : k + width]) in grams:
                    hit |= set(range(k, k + width))
                    found.add(str(item))
        expected[i] = (len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own))
    for rows in (2_000_000, 10):  # in one pass and in several
        got = contamination(docs, benchmark, slice_rows=rows).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected
        left = [r.doc_id for r in without_contaminated(docs, benchmark, slice_rows=rows).collect()]
        assert sorted(left) == [i for i, e in expected.items() if not e[3]]
    assert without_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_hits_of_all_benchmark_slices_add_up(spark):
    rng = random.Random(10)
    passages, text = [words(rng, 13) for _ in range(8)], words(rng, 2080 - 8 * 13)
    for k, passage in enumerate(passages):  # 5 % of the words in all, less in any slice
        text[200 * k : 200 * k] = passage
    docs = spark.createDataFrame([(1, " ".join(text)), (1, " ".join(text)), (2, "a b"), (2, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(passages)], "item_id long, text string")
    assert [r.doc_id for r in without_contaminated(docs, benchmark, slice_rows=2).collect()] == [2, 2]
    found = contamination(docs, benchmark, slice_rows=2).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found) == [(1, 2080, 104)] * 2 + [(2, 2, 0)] * 2


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:560] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10, leaf_rows=256).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    recall = []
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        recall.append(len(set(best) & {i for i, _ in near}) / 10)
        assert all(abs(s - scores[i]) < 1e-12 for i, s in near) and len(near) == 10
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert np.mean(recall) >= 0.9
    assert nearest(table.limit(0), table).count() == 0
    few = nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_default_rules_run_on_fetched_urls_only(spark):
    assert all(rule.tokens for rule in DEFAULT_RULES)
    blocked = ["http://ads.h.org/", "http://h.org/x/ads/1", "http://adserver.h.org/", "http://h.org/adserver/", "http://h.org/track.gif",
               "http://h.org/a/pixel.gif?u=1", "http://spam-farm.org/", "http://best.casino.org/"]
    clean = ["http://h.org/ads", "http://loads.org/", "http://h.org/soundtrack.gif", "http://h.org/casino/"]
    pages = spark.createDataFrame(list(enumerate(blocked + clean)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, list(DEFAULT_RULES)).collect()}
    assert got == {i: "block" if i < len(blocked) else "allow" for i in range(len(blocked + clean))}


def test_urls_and_rules(spark):
    rules = [site_rule("allow", "com/"), site_rule("block", "a.com/x/"), site_rule("allow", "w.a.com/x/"),
             Rule("farm", "block", r"^farm\.", ("farm",)), Rule("any", "block", r"/bad$", ())]
    urls = {
        "http://A.com/x/1?y": ("a.com", "/x/1", "a.com/x/", "block"), "https://w.a.com/x/": ("w.a.com", "/x/", "w.a.com/x/", "allow"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"),
        "http://farm.org/?http://a.com/x/": ("farm.org", "/", None, "block"), "x://h.org/bad#q": ("h.org", "/bad", None, "block"),
        "a.com/x/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.com/X/": ("a.com", "/X/", "com/", "allow"),
        "http://h.org/a\nb": ("h.org", "/a\nb", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)] * 2, "page_id long, url string, host int")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        assert tuple(row)[1:] == list(urls.values())[row.page_id], row
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_shards_hold_the_mixture(spark, docs):
    table = spark.range(1000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 7)) AS source", "'é' AS text")
    rows = interleaved_shards(table, 8).collect()
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert len(own) == 125 and sorted(r.slot for r in own) == list(range(125))
        assert 41 <= sum(r.source == "hot" for r in own) <= 43
    assert rows[0]["size"] == 2 and rows == interleaved_shards(table, 8).collect()
    odd = interleaved_shards(docs, 5).groupBy("shard").count().collect()
    assert sum(r["count"] for r in odd) == docs.count() and max(r["count"] for r in odd) - min(r["count"] for r in odd) <= 1
    assert interleaved_shards(docs.limit(0), 5).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up for the test, in the forms that crawlers write.
    one, two = "<urn:uuid:5a3b1c00-0000-4000-8000-000000000001>", "<urn:uuid:5a3b1c00-0000-4000-8000-000000000002>"
    http = "HTTP/1.1 200 OK\r\nServer:x\r\n\r\n"
    records = [
        (f"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: {one}\r\nContent-Type: application/warc-fields", "software: c\r\n\r\n"),
        (f"WARC/1.0\r\nwarc-type:request\r\nWARC-Target-URI: http://h/\r\n a\r\nWARC-Record-ID:{two}\r\nContent-Type: application/http",
         "GET / HTTP/1.1\r\n\r\n"),
        (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {one}\r\nContent-Type: application/http;msgtype=response", http + "é"),
        (f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: {one}\r\nContent-Type: application/http", http),
        ("WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nodd line\r\nContent-Type: application/http", http),
    ]
    data = b"".join(gzip.compress(f"{head}\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode())
                    for head, block in records)
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(str(tmp_path / "crawl.warc.gz"), len(data))], "path string, bytes long")
    got = {(r.record_type, r.payload, r.payload_bytes, r.record_id, r.refers_to_record, r.page_id, r.url)
           for r in read_warc(spark, files, range_bytes=150).collect()}
    assert got == {
        ("warcinfo", b"software: c\r\n\r\n", 15, one, None, None, None), ("request", b"", 0, two, None, None, "http://h/ a"),
        ("response", "é".encode(), 2, one, None, None, None), ("revisit", None, None, None, one, None, None),
        ("revisit", None, None, None, None, None, None)}
    assert {r.payload_digest for r in read_warc(spark, files).where("record_type = 'revisit'").collect()} == {None, "sha1:ABC"}


def test_archives_round_trip_in_ranges_of_any_size(spark, tmp_path):
    rng, same = random.Random(9), "<p>" + "same " * 40
    html = [None, "", "short", "short", same, same, same, "é" * 50, "é" * 50, "x".join(words(rng, 5000)), "\x1f\x8b\x08"]
    rows = [(i, f"http://h/{i} a\n" if i % 2 else None, h) for i, h in enumerate(html)] + [(4, None, same), (None, None, same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    files = write_warc(pages, str(tmp_path / "warc"))
    for size in (100, 1 << 24):
        got = read_warc(spark, files, range_bytes=size).collect()
        assert len(got) == len(rows)
        for r in got:
            payload = ((html[r.page_id] if r.page_id is not None else same) or "").encode()
            first = {same.encode(): 4, ("é" * 50).encode(): 7}.get(payload)
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert r.refers_to == (first if first != r.page_id else None)
            assert r.record_type == ("revisit" if r.refers_to is not None else "response")
            assert r.payload == (None if r.record_type == "revisit" else payload)
    assert read_warc(spark, write_warc(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_places_that_only_look_like_records_are_passed_over():
    import io
    import zlib

    import pyarrow as pa

    coder = lambda data: (c := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(data) + c.flush()
    data = b"junk\x1f\x8b\x08junk" + coder(b"WARC/1.1 first") + coder(b"other data") + coder(b"WARC/1.1 second") + b"\x1f\x8b"
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    assert list(scan_range(file, len(data), 0, len(data))) == [b"WARC/1.1 first", b"WARC/1.1 second"]
    for cut in range(len(data)):
        halves = [*scan_range(file, len(data), 0, cut), *scan_range(file, len(data), cut, len(data))]
        assert halves == [b"WARC/1.1 first", b"WARC/1.1 second"], cut


def test_pipeline_takes_odd_documents(spark, docs):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            got = stage(spark, rows, folder)
            assert got.columns == docs.columns and got.count() <= rows.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).agg(F.sum("length")).first()[0] > 0
