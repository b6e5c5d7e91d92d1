"""Exact global ranks and running sums without a single-partition window.

A window with no ``partitionBy`` runs in one task.  Here rows are first
range-partitioned on the full sort key (Spark samples the key to pick the
boundaries, so a heavily tied score is split across ranges by the later sort
columns).  Each range is one bucket whose row count and sums are tiny
aggregates; their running offsets are computed on that small table and joined
back, and the window inside a bucket never holds more than one range.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import stored


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"__rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])


def _num_buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def ranked_running(df: DataFrame, order: list[Column], partition_cols=(), sums: dict | None = None,
                   position: str = "position", buckets: int | None = None, totals: dict | None = None) -> DataFrame:
    """Add ``position`` (1-based) and running ``sums`` in ``order`` per group.

    ``order`` must be a total order within each group (end it with a unique
    column).  ``sums`` maps an output name to a numeric column; each output is
    the sum over the group's rows up to and including the current row.
    ``totals`` maps further output names to columns summed over the whole group.

    The range-partitioned rows are written once with their bucket number, since
    a second evaluation of the range exchange may pick other boundaries.
    """
    sums, totals = sums or {}, totals or {}
    parts = list(partition_cols)
    n = _num_buckets(df, buckets)
    vals = {f"__v_{name}": col for name, col in {**sums, **totals}.items()}
    base = df.select("*", *[c.alias(v) for v, c in vals.items()])
    ranged = stored(base.repartitionByRange(n, *[F.col(p) for p in parts], *order)
                    .withColumn("__bkt", F.spark_partition_id()), "ranked")
    per_bucket = ranged.groupBy(*parts, "__bkt").agg(
        F.count(F.lit(1)).alias("__bn"), *[F.sum(v).alias(f"__bs{v}") for v in vals])
    group = Window.partitionBy(*parts)
    prior = group.orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *parts, "__bkt",
        F.coalesce(F.sum("__bn").over(prior), F.lit(0)).alias("__on"),
        *[F.coalesce(F.sum(f"__bs__v_{name}").over(prior), F.lit(0)).alias(f"__o__v_{name}") for name in sums],
        *[F.sum(f"__bs__v_{name}").over(group).alias(f"__t__v_{name}") for name in totals])
    inside = Window.partitionBy(*parts, "__bkt").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.row_number().over(inside).alias("__rn"),
                          *[F.sum(f"__v_{name}").over(running).alias(f"__r__v_{name}") for name in sums])
    out = join_null_safe(local, offsets, [*parts, "__bkt"])
    kept = [c for c in df.columns if c not in {position, *sums, *totals}]
    return out.select(
        *kept, (F.col("__on") + F.col("__rn")).cast("long").alias(position),
        *[(F.col(f"__o__v_{name}") + F.col(f"__r__v_{name}")).alias(name) for name in sums],
        *[F.col(f"__t__v_{name}").alias(name) for name in totals])


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the key, the same for any partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def round_half_even(x: float) -> int:
    return int(Decimal(str(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def sample_keys(keys: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``round(fraction * n)`` distinct keys, chosen by a seeded hash rank."""
    distinct = keys.select(key).distinct()
    n = distinct.count()
    m = round_half_even(float(Decimal(str(fraction)) * n))
    ranked = ranked_running(distinct.withColumn("__h", seeded_hash(seed, key)),
                            [F.col("__h"), F.col(key)], position="__p")
    return ranked.where(F.col("__p") <= m).select(key)


def stratified_folds(df: DataFrame, key: str, label: str, n_splits: int = 5, seed: int = 0,
                     fold: str = "fold") -> DataFrame:
    """Fold ids 0..n_splits-1 with per-class fold sizes differing by at most one.

    Within each class, rows are ranked by a seeded hash of the key and dealt
    round-robin, so the assignment depends only on the seed and the keys.
    """
    ranked = ranked_running(df.withColumn("__h", seeded_hash(seed, key)),
                            [F.col("__h"), F.col(key)], partition_cols=[label], position="__p")
    return ranked.withColumn(fold, ((F.col("__p") - 1) % n_splits).cast("int")).drop("__h", "__p")
