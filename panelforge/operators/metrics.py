"""Weighted ranking metrics of scores against binary labels.

Rows are sorted by descending score (ties by key).  A negative weighs
``neg_weight`` (20) and a positive 1.  With ``P`` positives, ``N`` negatives
and ``W = P + neg_weight * N``, ``cw`` and ``cp`` are the running weight and
running count of positives including the row:

* top capture rate: positives with ``cw <= floor(cutoff * W)`` over ``P``;
* weighted Gini: ``G = sum(weight * (cp / P - cw / W))`` over ``G`` of the
  perfect order (all positives first);
* rank score: the mean of the two.

The running sums come from :func:`ranked_running`, so no step runs on a
single partition.  Per-group class counts and Gini sums are ordinary
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ranking import ranked_running


def running_weights(df: DataFrame, group_cols, score: str, label: str, key: str,
                    neg_weight: int = 20) -> DataFrame:
    """Add ``weight``, ``position``, ``cum_weight``, ``cum_pos`` and the group's ``P``, ``N`` and ``W``."""
    w = F.when(F.col(label) == 0, F.lit(neg_weight)).otherwise(F.lit(1)).cast("long")
    base = df.withColumn("weight", w)
    pos = (F.col(label) == 1).cast("long")
    return ranked_running(base, [F.col(score).desc(), F.col(key).asc()], partition_cols=group_cols,
                          sums={"cum_weight": F.col("weight"), "cum_pos": pos},
                          totals={"P": pos, "N": 1 - pos, "W": F.col("weight")})


def rank_components(df: DataFrame, group_cols, score: str, label: str, key: str,
                    neg_weight: int = 20, cutoff: float = 0.04) -> DataFrame:
    """Per group: P, N, W, capture counts, raw Gini sum and both normalisers."""
    j = running_weights(df, group_cols, score, label, key, neg_weight)
    P, W = F.col("P").cast("double"), F.col("W").cast("double")
    contrib = F.col("weight") * (F.try_divide("cum_pos", P) - F.col("cum_weight") / W)
    agg = j.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.first("W").alias("W"),
        F.sum(F.when((F.col(label) == 1) & (F.col("cum_weight") <= F.floor(F.lit(cutoff) * F.col("W"))), 1)
              .otherwise(0)).alias("captured"),
        F.sum(F.when((F.col(label) == 1) & (F.col("cum_weight") / W <= F.lit(cutoff)), 1)
              .otherwise(0)).alias("captured_ratio"),
        F.sum(contrib).alias("G"))
    Pd, Nd, Wd = F.col("P").cast("double"), F.col("N").cast("double"), F.col("W").cast("double")
    u = float(neg_weight)
    # G of the perfect order: positives 1..P first, then the N negatives.
    best = ((Pd + 1) / 2 * (1 - Pd / Wd) + u * Nd * (1 - Pd / Wd) - u * u * Nd * (Nd + 1) / (2 * Wd))
    closed = u * Nd * (Wd - u + 1) / (2 * Wd)
    return agg.select(*group_cols, "P", "N", "W", "captured", "captured_ratio", "G",
                      best.alias("G_best"), closed.alias("G_best_closed"))


def _defined(c, *conds):
    cond = conds[0]
    for x in conds[1:]:
        cond = cond & x
    return F.when(cond, c)


def top_capture_rate(comp: DataFrame, group_cols) -> DataFrame:
    return comp.select(*group_cols, _defined(F.col("captured") / F.col("P"), F.col("P") > 0)
                       .alias("top_capture_rate"))


def weighted_gini(comp: DataFrame, group_cols) -> DataFrame:
    ok = (F.col("P") > 0, F.col("N") > 0)
    return comp.select(*group_cols, _defined(F.col("G") / F.col("G_best"), *ok).alias("weighted_gini"))


def rank_score(comp: DataFrame, group_cols, name: str = "rank_score") -> DataFrame:
    ok = (F.col("P") > 0, F.col("N") > 0)
    score = (F.col("captured") / F.col("P") + F.col("G") / F.col("G_best")) / 2
    return comp.select(*group_cols, _defined(score, *ok).alias(name))


def rank_score_closed_form(comp: DataFrame, group_cols, name: str = "rank_score") -> DataFrame:
    ok = (F.col("P") > 0, F.col("N") > 0)
    score = (F.col("captured_ratio") / F.col("P") + F.col("G") / F.col("G_best_closed")) / 2
    return comp.select(*group_cols, _defined(score, *ok).alias(name))


def roc_auc(df: DataFrame, group_cols, score: str, label: str, name: str = "roc_auc") -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered right, ties half.

    Rows are first counted per ``(group, score)``; the running count of
    negatives below each score then comes from :func:`ranked_running` over the
    distinct scores.
    """
    parts = list(group_cols)
    by_score = df.groupBy(*parts, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("__p"),
        F.sum((F.col(label) == 0).cast("long")).alias("__n"))
    r = ranked_running(by_score, [F.col(score).asc()], partition_cols=parts,
                       sums={"__neg_upto": F.col("__n")}, position="__pos")
    pairs = F.col("__p") * (F.col("__neg_upto") - F.col("__n")) + F.col("__p") * F.col("__n") * 0.5
    agg = r.groupBy(*parts).agg(F.sum(pairs).alias("__good"), F.sum("__p").alias("__P"), F.sum("__n").alias("__N"))
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__good") / (F.col("__P") * F.col("__N")))
    return agg.select(*parts, auc.cast("double").alias(name))


def binary_auc_value(df: DataFrame, score: str, label: str) -> float | None:
    """AUC of one scored table as a Python float."""
    row = roc_auc(df.withColumn("__g", F.lit(0)), ["__g"], score, label).first()
    return None if row is None else row["roc_auc"]


def rank_score_value(df: DataFrame, score: str, label: str, key: str) -> float | None:
    comp = rank_components(df.withColumn("__g", F.lit(0)), ["__g"], score, label, key)
    row = rank_score(comp, ["__g"]).first()
    return None if row is None else row["rank_score"]
