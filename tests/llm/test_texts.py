"""Operators on texts, against libraries, brute force and planted rows.  All texts here are made up for the tests."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelforge.llm.darts import signatures
from panelforge.llm.language import fit_language, predict_language
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_duplicates import _block_pairs, _links_in_full, near_duplicates
from panelforge.llm.personal_data import find_personal_data, fit_tagger, mask, pattern_spans, training_snippets
from panelforge.llm.piece_counts import CountingTrie, count_pieces
from panelforge.llm.pieces import AgendaEncoder, encode_texts, model_bytes
from panelforge.llm.quality import fit_quality, score_quality

SCHEMA = "doc_id long, text string, source string, score double, row string"  # some names clash with results
ODD = [(1, None, "a", 1.0, "x"), (2, "", None, None, None), (3, " \n\t ", "a", None, "y"), (4, "one two", "b", None, None),
       (4, "one two", "b", None, None), (None, "one two", "b", None, None), (5, "word " * 30_000, "b", None, None),
       (6, "日本語 😀 ▁ a  b", "a", None, None), (7, "x" * 20_000, "a", None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_encoding_equals_the_library():
    encoder = AgendaEncoder(model_bytes())
    rng = random.Random(1)
    texts = ["", " ", "  a  b ", "▁x", "a" * 500, "ß" * 60 + " ", "<s> <0x41>", "日本語 テスト"]
    texts += ["".join(rng.choice(" ▁abtheinrs\né日😀") for _ in range(rng.randint(0, 70))) for _ in range(3000)]
    flat, ends, corrected = encoder.encode(pa.array(texts))
    start = 0
    for text, end in zip(texts, ends.tolist(), strict=True):
        assert flat[start:end].tolist() == encoder.library.encode(text)
        start = end
    assert corrected == 0


def test_encoded_rows(odd):
    rows = encode_texts(odd, model_bytes()).collect()
    assert len(rows) == len(ODD)
    for r, (i, text, *_) in zip(rows, ODD, strict=True):
        assert r.doc_id == i and r.n_tokens == len(r.ids) and r.ids[-1] == 2
        assert r.decoded == (text or "").replace("▁", " ")
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()


def test_counting_trie_is_greedy(odd):
    pieces = {"_", "_a", "ab", "abc", "abcde", "c", "d", "_ab", "bcd", "de"}
    trie, rng = CountingTrie(pieces), random.Random(2)

    def greedy(word):
        n = i = 0
        while i < len(word):
            j = next((j for j in range(len(word), i, -1) if word[i:j] in pieces), None)
            n, i = (n + 1, j) if j else (n + len(word[i].encode()), i + 1)
        return n

    for _ in range(5000):
        word = "_" + "".join(rng.choice("abcdeé") for _ in range(rng.randint(0, 14)))
        assert trie.count(word) == greedy(word)
    rows = count_pieces(odd, model_bytes()).collect()
    assert [r.n_words for r in rows] == [len((t or "").split()) for _, t, *_ in ODD]


def test_dart_signatures_estimate_weighted_similarity():
    import numpy as np
    a, b = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    w = np.concatenate([np.full(300, 2.0), np.full(300, 1.0)])
    s = signatures(np.concatenate([a, b]), w, np.repeat([0, 1], 300), 3, 2048)
    assert abs((s[0] == s[1]).mean() - 240 / 660) < 0.05
    assert (s[2] == np.iinfo(np.uint64).max).all()


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(120)) for _ in range(8)]
    texts = []
    for t in base:
        for _ in range(12):
            words = t.split()
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 99999)}"
            texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: root(i) for i in range(len(texts))}
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)
    rows = near_duplicates(odd).collect()
    assert sum(r.kept for r in rows) == len(ODD) - 2  # "one two" three times
    assert near_duplicates(odd.limit(0)).count() == 0


def test_block_pairs_of_one_bucket_are_spread(spark):
    # Tables this small would be broadcast and their partitions merged.
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        for n in (1, 2, 11, 12):
            blocks = spark.createDataFrame([(7, n, i, [i], [[i]]) for i in range(n)],
                                           "bucket long, chunks long, chunk long, rows array<long>, sets array<array<int>>")
            got = _block_pairs(blocks).withColumn("task", F.spark_partition_id()).collect()
            assert sorted(tuple(sorted((r.rows[0], r.rows_2[0]))) for r in got) == [(i, j) for i in range(n) for j in range(i, n)]
        assert len({r.task for r in got}) > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_links_in_full_join_texts_of_different_blocks(spark):
    n = 700  # three blocks; texts i and i + 350 are alike
    sets = spark.createDataFrame([(i, [10 * (i % 350) + k for k in range(5)]) for i in range(n)], "row long, shingles array<int>")
    rest = sets.select(F.lit(1).cast("long").alias("bucket"), F.lit(n).cast("long").alias("size"), F.col("row").alias("a"))
    assert {tuple(sorted(r)) for r in _links_in_full(rest, sets, 0.8).collect()} == {(i, i + 350) for i in range(350)}


def test_mix_reaches_targets(spark, odd):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice("aaaaaaabc")) for i in range(3000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    total = sum(r.size for r in got)
    assert sum(r.taken for r in got) <= total
    for s in "abc":
        mine = [r for r in got if source[r.doc_id] == s]
        assert mine[0].target <= 3 * mine[0].source_size + 1e-6
        assert abs(sum(r.taken for r in mine) - mine[0].target) < 200
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in mine)
    assert mix_sources(odd).count() == len(ODD) and mix_sources(odd.limit(0)).count() == 0


def test_patterns_and_network(spark, odd):
    text = "Call +1 (555) 010-9999 or mail a.b@c.example.com, 10.0.0.300 10.0.0.3 and 4111 1111 1111 1111."
    found = pattern_spans(text)
    assert [(k, text[a:b]) for a, k, b in found] == [
        ("phone", "+1 (555) 010-9999"), ("email", "a.b@c.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111")]
    assert mask(text, found).startswith("Call [PHONE] or mail [EMAIL],")
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"{word()} {word()} +1 ({digits(3)}) 555-{digits(4)} {word()} {word()} " + f"{word()} " * rng.randint(0, 90))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    net = fit_tagger(docs)
    new = spark.createDataFrame([(1, "word " * 100 + "abcde (212) 555-0199 fghij " + "word " * 100)], "doc_id long, text string")
    row = find_personal_data(new, net).first()
    assert not row.patterns and [(s.start, s.kind) for s in row.spans] == [(506, "phone")]
    assert find_personal_data(odd, net).count() == len(ODD) and fit_tagger(odd.limit(0)) is None


def test_network_finds_local_numbers_though_training_texts_have_them(spark):
    rng = random.Random(7)  # all numbers here are made up for the test
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    local = ["({}) 555-{}", "{}-555-{}", "{}.555.{}", "{} 555 {}"]
    forms = ["+1 ({}) 555-{}", rng.choice, "order {}555{}"]

    def text(form):
        form = form(local) if callable(form) else form
        return f"{word()} {word()} {form.format(digits(3), digits(4))} {word()} {word()}"

    docs = spark.createDataFrame([(i, text(forms[i % 3])) for i in range(900)], "doc_id long, text string")
    new = spark.createDataFrame([(i, text((local + forms[2:])[i % 5])) for i in range(200)], "doc_id long, text string")
    found = [r.doc_id % 5 for r in find_personal_data(new, fit_tagger(docs)).collect() if [s.kind for s in r.spans] == ["phone"]]
    assert all(found.count(k) >= 36 for k in range(4)) and found.count(4) <= 4


def test_training_snippets_are_distinct_and_hold_personal_data(spark):
    # The numbers and addresses are made up for the test.
    late = ["+1 (212) 555-0{:03}", "a{:03}@b.example.com"]
    rows = [(i, f"In 1999 {i} " + "word " * 40 + (late[i % 2].format(i) if i < 100 else "")) for i in range(3000)]
    rows += [(i, "copied 7 times") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    parts = training_snippets(docs)
    assert len(parts) == len(set(parts)) == 1500
    assert sum(bool(pattern_spans(p)) for p in parts) == 100
    assert fit_tagger(docs, epochs=1) is not None


def test_quality_without_labels(spark, odd):
    rng = random.Random(6)
    sentence = lambda: " ".join("".join(rng.choice("abcdeghiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(80))
    junk = [lambda: "buy " * 80, lambda: sentence().upper().replace(" ", "!! "), lambda: sentence().replace(" ", "*** ")]
    rows = [(i, junk[i % 3]() if i % 5 == 0 else sentence()) for i in range(1500)]
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in got)
    assert score_quality(odd).count() == len(ODD) and fit_quality(odd.limit(0)) is None
    assert score_quality(odd.limit(0)).count() == 0


def test_language_on_held_out_texts(spark, odd):
    rng = random.Random(7)
    letters = {"x1": "abcdefgh", "x2": "ijklmnop"}
    row = lambda i: (i, lang := rng.choice(["x1", "x2"]), " ".join("".join(rng.choice(letters[lang]) for _ in range(4)) for _ in range(30)))
    docs = spark.createDataFrame([row(i) for i in range(600)], "doc_id long, lang string, text string")
    net = fit_language(docs.where("doc_id < 400"))
    got = predict_language(docs.where("doc_id >= 400"), net).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("lang = lang_pred").count() >= 195
    rows = predict_language(odd, net).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows)
    assert fit_language(odd.withColumn("lang", F.lit(None).cast("string"))) is None
