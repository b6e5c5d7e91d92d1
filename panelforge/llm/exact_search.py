"""Exact top-k search by inner product, one term at a time.

Candidates are kept as postings: for every term, the rows that hold it and their weights.  A query
walks its own terms and adds weight times weight to a dense array of scores; the best ``k`` of a block
come from a partial selection, and those of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import stored

#: Rows in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 8192, 256


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` rows: ids, where each row's terms end, terms and weights of all that are not 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a in range(0, len(b), rows):
                part = b.slice(a, rows)
                sizes = part.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                term = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                some = flat != 0
                ends = np.append(0, np.cumsum(some))[np.cumsum(sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()]) for x in (part.column(0).to_numpy(), ends, term[some], flat[some])],
                    ["ids", "ends", "terms", "weights"])

    return vectors.select("id", "v").mapInArrow(run, "ids binary, ends binary, terms binary, weights binary")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, earlier places first among equals."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])


def _search(queries, candidates, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, candidate ids and scores of the best of one block, query by query."""
    ids, ends, terms, weights = candidates
    order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    ids, row = ids[order], np.repeat(place, np.diff(ends, prepend=0))
    by_term = np.lexsort((row, terms))
    terms, row, weights = terms[by_term], row[by_term], weights[by_term]
    used, start = np.unique(terms, return_index=True)
    stop = np.append(start[1:], len(terms))
    postings = {t: (slice(None) if b - a == len(ids) else row[a:b], weights[a:b])
                for t, a, b in zip(used.tolist(), start.tolist(), stop.tolist(), strict=True)}
    a = 0
    for query, b in zip(queries[0].tolist(), queries[1].tolist(), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for t, w in zip(queries[2][a:b].tolist(), queries[3][a:b].tolist(), strict=True):
            if t in postings:
                rows, weight = postings[t]
                scores[rows] += weight * w
        a = b
        found = _best(scores, k + 1)  # one more, as the query itself may be among them
        found = found[ids[found] != query]
        yield np.full(len(found), query), ids[found], scores[found]


def top_k(vectors: DataFrame, queries: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``k`` best rows for each query.

    ``queries`` is a SQL condition on ``id``, which names the rows searched for; every other row is a candidate.  Each
    component ``x`` becomes the integer ``floor(scale * x)``; a score is the inner product of those.  Ties go to the
    smaller id, and a query with fewer than ``k`` candidates gets them all.

    Vectors that are null or hold null or non-finite components, and rows without an id, take no part; an empty
    or zero vector scores 0.  A shorter vector has weight 0 in the terms that it lacks.  Of several rows with
    one id the smallest vector counts.  Other columns are ignored whatever their names; an empty table gives an
    empty result.
    """
    ints = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
                          & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .select(F.col(id_col).cast("long").alias("id"), ints.alias("v")).groupBy("id").agg(F.min("v").alias("v")))
    rows = stored(rows, "vectors")
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every query block visits every slot of candidate blocks.
    those = _packed(rows, CANDIDATES).withColumn("slot", F.pmod(F.monotonically_increasing_id(), F.lit(slots)))
    asked = (_packed(rows.where(queries), QUERIES).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "ends", "terms", "weights")])
             .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in zip(*b.columns, strict=True):
                row = [np.frombuffer(x.as_py(), np.int64) for x in row]
                found = list(_search(row[4:], row[:4], k))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 ["query_id", "id", "score"])

    found = (those.join(asked, "slot").select("ids", "ends", "terms", "weights", "q_ids", "q_ends", "q_terms", "q_weights")
             .mapInArrow(run, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
