"""What each stage of the corpus pipeline keeps and changes.  All texts and personal data here are made up for the tests."""

import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline as pipeline
from panelforge.llm.pieces import model_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number string, kept int, masked int"
RNG = random.Random(8)


def words(n):
    return " ".join("".join(RNG.choice("abcdeghiklmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, None), (2, "")]


@pytest.fixture(scope="module")
def table(spark):
    def make(rows, source=lambda i: None):
        return spark.createDataFrame([(i, text, "en", source(i), None, "x", None, 7) for i, text in rows], SCHEMA)
    return make


def test_stages_of_an_empty_table(spark, table):
    docs = table([])
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() == 0, name
        assert name == "encode" or out.columns == pipeline.COLUMNS


def test_junk_goes(spark, table):
    rows = [(i, "buy " * 80 if i % 5 == 0 else words(80)) for i in range(1000)]
    kept = pipeline.drop_junk(spark, table(rows + ODD), "").collect()
    assert sorted(r.doc_id for r in kept) == [i for i in range(1000) if i % 5]
    assert {r.doc_id: r.text for r in kept}.items() <= dict(rows).items()


def test_one_document_of_each_group_stays(spark, table):
    rows = []
    for group in range(20):
        text = words(200)
        rows += [(group * 10 + i, f"{text} {words(2)}" if i else text) for i in range(group % 4 + 1)]
    rows.append(rows[-1])
    kept = pipeline.drop_near_duplicates(spark, table(rows + ODD), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([row for row in rows[:-1] if row[0] % 10 == 0] + ODD)


def test_personal_data_is_masked(spark, table):
    rows = [(1, "Mail a.b@c.example.com or call +1 (555) 010-9999, please."), (2, "Nothing to hide in 1999."), (2, "Nothing to hide in 1999.")]
    got = pipeline.mask_personal_data(spark, table(rows + ODD), "").collect()
    want = [(1, "Mail [EMAIL] or call [PHONE], please."), *rows[1:], *[(i, t or "") for i, t in ODD]]
    assert Counter((r.doc_id, r.text) for r in got) == Counter(want)
    assert all(r.n_chars == len(r.text) for r in got)


def test_mix_repeats_whole_documents(spark, table):
    rows = [(i, words(RNG.randint(5, 40))) for i in range(1500)]
    source = lambda i: None if i is None else "abc"[(i % 10 > 6) + (i % 10 > 8)]
    docs = table(rows + ODD, source)
    got = pipeline.mix(spark, docs, "").collect()
    size = {i: len(t.split()) for i, t in rows}
    copies, total = Counter(r.doc_id for r in got), sum(size.values())
    assert max(copies.values()) <= 3 and all(dict(rows)[r.doc_id] == r.text for r in got)
    # "a" to "c" weigh 1 to 3 and the odd rows' null source 1, but no source gives more than 3 times its size.
    own = {s: sum(n for i, n in size.items() if source(i) == s) for s in "abc"}
    c, b = 3 * own["c"], min(3 * own["b"], (total - 3 * own["c"]) * 2 / 3)
    for s, target in (("a", total - b - c), ("b", b), ("c", c)):
        assert abs(sum(n * size[i] for i, n in copies.items() if source(i) == s) - target) < 200


def test_token_ids_are_the_library_s(spark, table):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    rows = [(i, words(30)) for i in range(50)] + ODD
    got = pipeline.encode(spark, table(rows), "").collect()
    ids = lambda text: tuple([*library.encode(text or ""), library.eos_id()])
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, ids(text)) for i, text in rows)
    assert all(r.n_tokens == len(r.ids) for r in got)
