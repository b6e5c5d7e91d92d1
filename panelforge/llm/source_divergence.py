"""How far the sources of each language lie apart in their use of words.

Every source of a language gives each of the language's common terms a smoothed share p, in billionths.  Two sources
differ by the sum of (p - q)^2 / (p + q) over all terms.  Most terms occur in few sources, so the sums follow
Gustavson's row-wise product of sparse matrices: a source takes its terms one by one, and the postings of each term say which
peers get a share of a dense row of sums.  No pair of postings is ever written.  Shares of absent terms are not
zero, so every row starts from what the source and the peer would add if each of their terms were absent from the other, and
shared terms correct that.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.arrow_text import distinct_words, text_slices
from panelforge.session import stored

#: Documents of its language that must hold a term.
MIN_DOCUMENTS = 10
#: A share of one, in billionths.
SCALE = 1_000_000_000
#: Added to every count.
SMOOTHING = 2
#: Postings whose sums are taken by one task.
BLOCK_POSTINGS = 1 << 17
#: Cells of the dense rows that one task keeps.
BLOCK_CELLS = 1 << 22
#: A-Z become small, all other ASCII characters but letters become spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of each term; a group's row with a null term counts all its documents.

    Terms are runs of ASCII letters and of characters beyond ASCII; only A-Z are lower-cased.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(2), 4 << 20):
                size = len(texts)
                groups = pa.table({"lang": batch.column(0).slice(first, size), "source": batch.column(1).slice(first, size)})
                data = (texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes().translate(_LETTERS)
                texts = pa.LargeStringArray.from_buffers(size, texts.buffers()[1], pa.py_buffer(data), offset=texts.offset)
                words, index, ends = distinct_words(texts)
                doc = np.repeat(np.arange(size), np.diff(ends, prepend=0))
                each = pa.table({"doc": doc, "word": index}).group_by(["doc", "word"], use_threads=False).aggregate([([], "count_all")])
                counted = groups.take(each["doc"]).append_column("term", pc.take(words, each["word"]).cast(pa.string()))
                counted = counted.append_column("n", each["count_all"])
                whole = groups.append_column("term", pa.nulls(size, pa.string())).append_column("n", pa.array(np.zeros(size, np.int64)))
                both = pa.concat_tables([counted, whole]).group_by(["lang", "source", "term"], use_threads=False)
                yield from both.aggregate([("n", "sum"), ([], "count_all")]).to_batches()

    rows = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"),
                       F.col(text_col).alias("__text"))
    return (rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), by long division so that nothing overflows."""
    base = F.greatest(F.expr(f"{total} + {SMOOTHING} * {terms}"), F.lit(1))  # without terms no share is used
    rest, whole = F.expr(f"{n} + {SMOOTHING}"), F.lit(0)
    for _ in range(3):
        whole = whole * 1000 + F.call_function("div", rest * 1000, base)
        rest = rest * 1000 % base
    return (whole + 1).cast("long")


def _apart(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _term_shares(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``groups`` (a row per source of each language) and ``postings`` (a row per group and common term that it holds)."""
    counts = stored(count_terms(docs, lang_col, source_col, text_col), "term-counts")
    found = counts.where("term is not null")
    common = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                    .where(F.col("docs") >= MIN_DOCUMENTS).select("lang", "term", "lang_n"), "common-terms")
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    found = stored(found.select("lang", "source", "term", "n").join(common, ["lang", "term"]), "postings")
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held"))
    every = Window.partitionBy("lang")
    groups = (counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "held", "terms", "lang_total"])
              .withColumn("number", F.row_number().over(every.orderBy("source")) - 1)
              .withColumn("peers", F.count(F.lit(1)).over(every)).withColumn("lang_held", F.sum("held").over(every))
              .withColumn("absent", _share("0", "total", "terms")))
    groups = stored(groups, "term-groups")
    postings = found.join(groups.drop("held", "lang_held"), ["lang", "source"]).select(
        "lang", "source", "number", "term", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    return groups, postings


def _sums(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _accumulated(key: tuple, block: pa.Table) -> pa.Table:
    """Rows of sums between the sources that this task owns and all peers, over the terms of one block.

    ``block`` holds a row without a term for every source, with the share of an absent term, and the postings.
    """
    lang, owner, _ = (k.as_py() for k in key)
    head = pc.is_null(block["term"]).to_numpy()
    number, p = block["number"].to_numpy(), block["p"].to_numpy()
    absent = np.empty(int(head.sum()), np.int64)
    absent[number[head]] = p[head]
    peers = len(absent)
    term = block["term"].combine_chunks().dictionary_encode().indices.filter(pa.array(~head)).to_numpy()
    order = np.argsort(term, kind="stable")
    term, number, p = term[order], number[~head][order], p[~head][order]  # the index by term
    size = np.bincount(term) if len(term) else np.zeros(0, np.int64)
    start = np.cumsum(size) - size
    own = np.argsort(number, kind="stable")  # the postings by source
    bounds = np.searchsorted(number[own], np.arange(peers + 1))
    owners = int(block["owners"][0].as_py())
    out = []
    for g in range(owner, peers, owners):
        mine = own[bounds[g]:bounds[g + 1]]
        row = np.zeros(peers, np.int64)
        value, times = np.unique(p[mine], return_counts=True)
        step = max(1, BLOCK_CELLS // peers)
        for a in range(0, len(value), step):  # as if no peer held any of these terms
            row += times[a:a + step] @ _sums(value[a:a + step, None], absent)
        out.append((np.full(peers, g), np.arange(peers), row.copy()))
        many = size[term[mine]]
        at = np.arange(many.sum()) + np.repeat(start[term[mine]] - (np.cumsum(many) - many), many)
        peer, theirs, ours = number[at], p[at], np.repeat(p[mine], many)
        np.add.at(row, peer, _sums(ours, theirs) - _sums(ours, absent[peer]) - _sums(absent[g], theirs) + _sums(absent[g], absent[peer]))
        out.append((np.arange(peers), np.full(peers, g), row))
    item, group, value = (np.concatenate(c) for c in zip(*out, strict=True)) if out else np.zeros((3, 0), np.int64)
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "number": group, "peer": item, "value": value})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from its peers, and by which terms.

    A language keeps the terms that at least ``MIN_DOCUMENTS`` of its documents hold.  Part ``pair`` has one row per other source of
    the language (``item``) with their divergence; part ``term`` the ``top_terms`` terms that the source uses more than the language
    does and that set it apart most.  Ranks go by value, the largest first, then by item.  A null language,
    source or text counts as an empty one; a source without common terms still has its pairs; repeated rows count each
    time; other columns are ignored; an empty table gives an empty result.
    """
    groups, postings = _term_shares(docs, lang_col, source_col, text_col)
    postings = stored(postings, "term-shares")
    cells = F.col("peers") * F.col("peers")
    plan = groups.select(
        "lang", "number", "absent", F.ceil(cells / BLOCK_CELLS).alias("owners"),
        F.greatest(F.ceil(F.col("lang_held") / F.greatest(F.lit(BLOCK_POSTINGS), F.least(cells, F.lit(BLOCK_CELLS)))), F.lit(1)).alias("blocks"))
    langs = plan.where("number = 0").select("lang", "owners", "blocks")
    owner = F.explode(F.sequence(F.lit(0), F.col("owners") - 1)).alias("owner")
    head = plan.select("lang", "owners", "blocks", owner, F.lit(None).cast("string").alias("term"), "number", F.col("absent").alias("p"))
    head = head.select("lang", "owners", "owner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "term", "number", "p")
    body = postings.join(langs, "lang").select("lang", "owners", owner, F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "number", "p")
    sums = (head.union(body).groupBy("lang", "owner", "block")
            .applyInArrow(_accumulated, "lang string, number long, peer long, value long")
            .where("number <> peer").groupBy("lang", "number", "peer").agg(F.sum("value").alias("value")))
    ours = groups.select("lang", "number", "source", "terms", "held", "absent")
    theirs = groups.select("lang", F.col("number").alias("peer"), F.col("source").alias("item"), F.col("held").alias("peer_held"),
                           F.col("absent").alias("peer_absent"))
    pairs = sums.join(ours, ["lang", "number"]).join(theirs, ["lang", "peer"]).select(  # terms that neither holds come last
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("value") + (F.col("terms") - F.col("held") - F.col("peer_held")) * _apart("absent", "peer_absent")).alias("value"))
    terms = postings.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
