"""Operators on vectors and web pages, against brute force and an exact round trip."""

import base64
import hashlib

import numpy as np

from panelforge.llm.exact_search import top_k
from panelforge.llm.near_vectors import near_vectors
from panelforge.llm.web_archives import read_archives, write_archives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows():
    rng = np.random.default_rng(1)
    rows = []
    for c in range(30):
        centre = rng.standard_normal(16)
        for _ in range(20):
            v = centre + rng.standard_normal(16) * rng.choice([0.0, 0.1, 0.25])
            rows.append((len(rows), v.astype(np.float32).tolist(), int(c % 4), "x"))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return rows, [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, None)]


def test_near_vectors_equal_brute_force(spark):
    rows, odd = _rows()
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    x, label = np.array([r[1] for r in rows], np.float64), np.array([r[2] for r in rows])
    norm = np.linalg.norm(x, axis=1)
    linked = ((x @ x.T) / np.outer(norm, norm) >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(50):
        root = np.minimum(root, np.where(linked, root, 10**6).min(1))
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum(), root[i], root[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_k_equals_brute_force(spark):
    rows, odd = _rows()
    df = spark.createDataFrame(rows + odd[:1] + odd[3:6] + rows[:5], SCHEMA)
    got = {}
    for r in sorted(top_k(df, "id % 50 = 0").collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(int)
    for q in range(0, len(x), 50):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        assert got[q] == [(i, score[i]) for i in best]
    assert len(got) == len(x) // 50
    assert top_k(spark.createDataFrame([], SCHEMA), "id % 50 = 0").count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>page {i}</p>" * (i % 7 + 1)) for i in range(300)]
    pages += [(900, None, None), (901, "http://example.com/a b\r\nX: y", ""), (902, "u", pages[3][2]), (903, "u", "\r\n\r\n é" * 9999)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    rows = {int(r.page): r for r in read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        payload, r = (html or "").encode(), rows[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if i in (3, 900):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", {3: "902", 900: "901"}[i], None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/e", "2024-01-01T00:00:00Z")
    assert read_archives(spark, f"{tmp_path}/e").count() == 0


def test_archives_of_repeated_rows_and_rows_without_ids(spark, tmp_path):
    small = [(i, "u", f"page {i}") for i in range(10_000)]  # more records than one archive takes
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (None, "u", "same"), (None, "u", "no id"), (None, "u", "no id")]
    df = spark.createDataFrame([(*r, "x") for r in small + rows], "page_id long, url string, html string, refers string").coalesce(1)
    write_archives(df, f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    assert spark.read.format("binaryFile").load(f"{tmp_path}/w").count() == 3
    back = read_archives(spark, f"{tmp_path}/w")
    assert back.count() == len(small) + len(rows)
    found = sorted((str(r.page), r.record_type, str(r.refers_to)) for r in back.collect() if r.payload_bytes in (4, 5) and int(r.page or 0) < 3
                   and (r.payload is None or not bytes(r.payload).startswith(b"page")))
    assert found == [("1", "revisit", "2"), ("2", "response", "None"), ("2", "response", "None"), ("None", "response", "None"),
                     ("None", "response", "None"), ("None", "revisit", "2")]
