"""Connected components of an edge table, by alternating large-star and small-star steps.

Each step points neighbours at the smallest node seen so far and needs only grouped minima
and joins, so no neighbourhood is ever gathered in one place.  The edges of every round are
written to the checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node."""
    e = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = e.union(e.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        e = stored(large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                   .union(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
    roots = e.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def matrix_components(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node of each node's component, when ``linked`` says which of ``a`` are linked to which of ``b``."""
    none = np.iinfo(np.int64).max
    while True:
        down = np.minimum(b, np.where(linked, a[:, None], none).min(0))
        up = np.minimum(a, np.where(linked, down, none).min(1))
        if np.array_equal(up, a) and np.array_equal(down, b):
            return a, b
        a, b = up, down
