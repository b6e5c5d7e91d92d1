"""Exact duplicates, source divergence and token alignment, against brute force.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelforge.llm import source_divergence as divergence
from panelforge.llm.exact_duplicates import exact_duplicates
from panelforge.llm.pieces import model_bytes
from panelforge.llm.token_alignment import align_tokens, byte_characters, vocabulary

SPACES = {ord(c): None for c in " \t\n\x0b\x0c\r"}


@pytest.mark.parametrize("sizes", [{}, {"slice_bytes": 600, "bucket_bytes": 3000}])
def test_exact_duplicates_equal_brute_force(spark, sizes):
    rng = random.Random(3)
    texts = [None, "", " ", "a b", "ab", "a  b", "é x", "é  x", "é x", "z" * 500, " ".join("z" * 500)]
    rows = [(i, rng.choice(texts), "x", 1) for i in range(300)] + [(7, "a b", "x", 1), (None, "a b", None, 2), (None, "q", "y", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(5)  # names clash with inner ones
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(SPACES)].append((-len(text or ""), i is None, i or 0, i))
    want = [(i, min(g)[3], len(g), hashlib.sha256(c.encode()).hexdigest()) for c, g in groups.items() for *_, i in g]
    got = exact_duplicates(df, **sizes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(want)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(c.encode()).hexdigest() for c in groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def _divergence(rows):
    """The same shares and sums, term by term for every pair of sources."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= 10]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pair = [(-sum(apart(p[s][t], p[o][t]) for t in terms), o.encode()) for o in groups if o != s]
            term = [(-apart(p[s][t], q[t]), t.encode()) for t in terms if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                out += [(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["The", "the", "éa", "É", "x1y", "日本", "it's", "z_z", "q"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice([None, "", *[" ".join(rng.choices(words[:rng.randint(3, 29)], k=rng.randint(0, 40)))] * 3]),
             rng.choice(["a", "b", None]), rng.choice(["s1", "s2", "é", None, "S"])) for _ in range(600)]
    rows += [("only", "c", "p"), (None, "c", "r"), ("x", "d", "alone")]
    df = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    want = _divergence(rows)
    assert sorted(map(tuple, divergence.source_divergence(df).select(*columns).collect())) == want
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 7)  # many blocks and owners
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 9)
    assert sorted(map(tuple, divergence.source_divergence(df.repartition(7)).select(*columns).collect())) == want
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_aligned_tokens_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab 'sé  \n\t 　x1,.!日🎉Å\u0085Ġ\r\v", k=rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", " ", "  ", "a ", "<|endoftext|> </s> <0x41>", "\x00a b", "a ▁ b", "don't it's\n\n  y", "word " * 3000, "word word"]
    a = Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model_bytes())
    to_byte, rows, pairs = byte_characters(), [], Counter()
    for text in texts:
        x = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        x_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in x]
        y_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if text and not b"".join(x_bytes) == b"".join(y_bytes) == f" {text}".encode():
            x, y, x_bytes, y_bytes = [], [], [], []
        x_end, y_end = np.cumsum([0, *map(len, x_bytes)]), np.cumsum([0, *map(len, y_bytes)])
        links = [(i, j) for k, i in enumerate(x) for m, j in enumerate(y) if x_end[k] < y_end[m + 1] and y_end[m] < x_end[k + 1]] \
            if len(x) < 200 else [(i, j) for i, j in zip(x, y, strict=True)]
        ends = sorted(set(x_end.tolist()) & set(y_end.tolist()))[1:]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, upto[1:], strict=True) if s < e <= t) for ids, upto in
                           ((x, x_end), (y, y_end))) for s, t in zip([0, *ends], ends, strict=False)]
        rows.append((len(x), len(y), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if x else ""))
        pairs.update(set(links))
    best = defaultdict(int)
    for (i, _), n in pairs.items():
        best[i] = max(best[i], n)
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, pair int").repartition(3)
    for common in (100_000, 20, 0):
        got = sorted(align_tokens(df, vocabulary("byte_bpe_50k.json"), model_bytes(), common=common).collect())
        assert [tuple(r) for r in got] == [
            (k, n_a, n_b, n, len(links), sum(pairs[p] == best[p[0]] for p in links), sum(pairs[p] for p in links), digest)
            for k, (n_a, n_b, n, links, digest) in enumerate(rows)]
    assert align_tokens(df.limit(0), vocabulary("byte_bpe_50k.json"), model_bytes()).count() == 0
