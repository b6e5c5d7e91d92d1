"""Jobs that score model runs: running weights, capture rate, Gini, rank score, AUC.

Out-of-fold scores of each run are inner-joined to the labels on the
customer id; every metric is computed per run (and per fold where stated).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import metrics
from panelforge.operators.ranking import stratified_folds as _folds
from panelforge.session import stored
from panelforge.spec import KEY, StatementTables

RUN = "run_name"
LOG = logging.getLogger(__name__)


def scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_name, fold, customer_ID, score, label)`` of every labelled out-of-fold row."""
    t = StatementTables(data_dir)
    oof = spark.read.parquet(t.path("oof_scores")).select(RUN, "fold", KEY, F.col("target").alias("score"))
    labels = spark.read.parquet(t.path("statement_labels")).select(KEY, F.col("target").alias("label"))
    return oof.join(labels, KEY, "inner")


def _components(spark, data_dir, groups=(RUN,)):
    return metrics.rank_components(scored_runs(spark, data_dir), list(groups), "score", "label", KEY)


def ranked_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, running class weight and running positives per run in score order."""
    r = metrics.running_weights(scored_runs(spark, data_dir), [RUN], "score", "label", KEY)
    return r.select(RUN, KEY, "position", F.col("cum_weight").cast("long"), F.col("cum_pos").cast("long"))


def top_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defaulters in the top 4% of weighted scores, per run."""
    return metrics.top_capture_rate(_components(spark, data_dir), [RUN])


def weighted_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised weighted Gini per run."""
    return metrics.weighted_gini(_components(spark, data_dir), [RUN])


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of top capture rate and normalised weighted Gini, per run."""
    return metrics.rank_score(_components(spark, data_dir), [RUN])


def rank_score_closed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank score with the closed-form Gini normaliser, per run."""
    return metrics.rank_score_closed_form(_components(spark, data_dir), [RUN])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run (ties count one half)."""
    return metrics.roc_auc(scored_runs(spark, data_dir), [RUN], "score", "label")


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank score per run and fold, plus one pooled row per run with a NULL fold; each is logged."""
    rows = scored_runs(spark, data_dir)
    both = rows.unionByName(rows.withColumn("fold", F.lit(None).cast("int")))
    comp = metrics.rank_components(both, [RUN, "fold"], "score", "label", KEY)
    scores = stored(metrics.rank_score(comp, [RUN, "fold"]).select(RUN, F.col("fold").cast("int"), "rank_score"), "fold-scores")
    for row in scores.orderBy(RUN, F.col("fold").asc_nulls_last()).toLocalIterator():  # a row per model run and fold
        LOG.info("%s, %s: rank score %s", row[RUN], "all folds" if row["fold"] is None else f"fold {row['fold']}", row["rank_score"])
    return scores


#: The runs whose scores are blended.
BLEND_RUNS = ("lgb_dart_seed0", "lgb_dart_seed1", "catboost_seed0")


def search_blend_weights(spark: SparkSession, data_dir: str, runs=BLEND_RUNS) -> DataFrame:
    """The rank score of every blend of three runs whose weights are whole tenths, over the customers that all runs score.

    Every blend is a weighted sum of the same three columns, so one narrow pass makes all 66 and they are ranked together.
    """
    tables = StatementTables(data_dir)
    scores = spark.read.parquet(tables.path("oof_scores")).groupBy(KEY).agg(
        *[F.max(F.when(F.col(RUN) == r, F.col("target"))).alias(f"s{i}") for i, r in enumerate(runs)])
    labels = spark.read.parquet(tables.path("statement_labels")).select(KEY, F.col("target").alias("label"))
    rows = scores.join(labels, KEY).where("s0 is not null and s1 is not null and s2 is not null")
    tenths = [(a, b, 10 - a - b) for a in range(11) for b in range(11 - a)]
    weights = ["weight_1", "weight_2", "weight_3"]
    blends = F.explode(F.array(*[F.struct(
        *[F.lit(w).alias(n) for w, n in zip(t, weights, strict=True)],
        F.round(sum((F.lit(w / 10) * F.col(f"s{i}") for i, w in enumerate(t)), F.lit(0.0)), 9).alias("score")) for t in tenths]))
    blended = rows.select(KEY, "label", blends.alias("b")).select(KEY, "label", "b.*")
    ranked = metrics.rank_score(metrics.rank_components(blended, weights, "score", "label", KEY), weights)
    every = spark.createDataFrame(tenths, ", ".join(f"{w} int" for w in weights))
    return every.join(ranked, weights, "left")


def stratified_folds(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = 0) -> DataFrame:
    """Five folds of the labelled customers with equal class shares."""
    labels = spark.read.parquet(StatementTables(data_dir).path("statement_labels")).select(KEY, "target")
    return _folds(labels, KEY, "target", n_splits, seed).select(KEY, "target", "fold")


# --- reference SQL (DuckDB) ------------------------------------------------

_JOINED = """
j AS (SELECT o.run_name, o.fold, o.customer_ID, o.target AS score, l.target AS label,
             CASE WHEN l.target = 0 THEN 20 ELSE 1 END AS weight
      FROM oof_scores o JOIN statement_labels l ON o.customer_ID = l.customer_ID)"""

RANKED_RUNNING_SUM_SQL = f"""
WITH {_JOINED}
SELECT run_name, customer_ID,
       CAST(row_number() OVER w AS BIGINT) AS position,
       CAST(sum(weight) OVER w AS BIGINT) AS cum_weight,
       CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cum_pos
FROM j
WINDOW w AS (PARTITION BY run_name ORDER BY score DESC, customer_ID ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _metric_sql(group: str, select: str, source: str = "j") -> str:
    return f"""
WITH {_JOINED},
src AS (SELECT * FROM {source}),
r AS (SELECT {group}, label, weight,
             sum(weight) OVER w AS cw,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w AS cp,
             sum(weight) OVER b AS bcw,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER b AS bcp
      FROM src
      WINDOW w AS (PARTITION BY {group} ORDER BY score DESC, customer_ID ASC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             b AS (PARTITION BY {group} ORDER BY label DESC, customer_ID ASC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT {group},
             CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS P,
             CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS N,
             CAST(sum(weight) AS DOUBLE) AS W
      FROM src GROUP BY {group}),
m AS (SELECT {", ".join(f"r.{g.strip()} AS {g.strip()}" for g in group.split(","))}, any_value(P) AS P, any_value(N) AS N, any_value(W) AS W,
             sum(CASE WHEN label = 1 AND cw <= floor(0.04 * W) THEN 1 ELSE 0 END) AS cap,
             sum(CASE WHEN label = 1 AND cw / W <= 0.04 THEN 1 ELSE 0 END) AS cap_ratio,
             sum(weight * (cp / P - cw / W)) AS G,
             sum(weight * (bcp / P - bcw / W)) AS G_best
      FROM r JOIN t ON {" AND ".join(f"r.{g.strip()} IS NOT DISTINCT FROM t.{g.strip()}" for g in group.split(","))}
      GROUP BY {", ".join(f"r.{g.strip()}" for g in group.split(","))})
SELECT {group}, {select} FROM m
"""


TOP_CAPTURE_RATE_SQL = _metric_sql("run_name", "CASE WHEN P > 0 THEN cap / P END AS top_capture_rate")
WEIGHTED_GINI_SQL = _metric_sql("run_name", "CASE WHEN P > 0 AND N > 0 THEN G / G_best END AS weighted_gini")
RANK_SCORE_SQL = _metric_sql(
    "run_name", "CASE WHEN P > 0 AND N > 0 THEN (cap / P + G / G_best) / 2 END AS rank_score")
RANK_SCORE_CLOSED_FORM_SQL = _metric_sql(
    "run_name",
    "CASE WHEN P > 0 AND N > 0 THEN (cap_ratio / P + G / (10 * N * (W - 19) / W)) / 2 END AS rank_score")

FOLD_SCORES_SQL = _metric_sql(
    "run_name, fold",
    "CAST(fold AS INTEGER) AS fold_id, CASE WHEN P > 0 AND N > 0 THEN (cap / P + G / G_best) / 2 END AS rank_score",
    source="(SELECT * FROM j UNION ALL SELECT run_name, NULL AS fold, customer_ID, score, label, weight FROM j)",
).replace("SELECT run_name, fold, CAST(fold AS INTEGER) AS fold_id,", "SELECT run_name, CAST(fold AS INTEGER) AS fold,")

ROC_AUC_SQL = f"""
WITH {_JOINED},
runs AS (SELECT DISTINCT run_name FROM j),
p AS (SELECT a.run_name,
             avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
      FROM j a JOIN j b ON a.run_name = b.run_name AND a.label = 1 AND b.label = 0
      GROUP BY a.run_name)
SELECT runs.run_name, CAST(p.auc AS DOUBLE) AS roc_auc FROM runs LEFT JOIN p ON runs.run_name = p.run_name
"""
