"""Submission files blended by weight, and calibrated to default probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import null_or_nan
from panelforge.operators.blend import blend
from panelforge.session import new_run_dir, stored
from panelforge.sources.files import write_csv
from panelforge.spec import KEY, StatementTables


def blend_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted sum of the weighted submission files over the template's customers."""
    t = StatementTables(data_dir)
    preds = spark.read.parquet(t.path("prediction_files"))
    weights = spark.read.parquet(t.path("blend_weights"))
    template = spark.read.parquet(t.path("submission_template"))
    out = blend(preds, weights, template)
    path = f"{out_dir or new_run_dir(spark, 'blend_submissions')}/submission"
    write_csv(out, path)
    return out


def calibrate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions of each run's submission file, with the default probability that each stands for.

    Per run, a never decreasing function is fitted to the labels by out-of-fold score, linear between scores and constant
    beyond them.  ``probability`` is null for runs without a labelled score.
    """
    t = StatementTables(data_dir)
    labels = spark.read.parquet(t.path("statement_labels")).select(KEY, F.col("target").cast("double").alias("label"))
    scores = spark.read.parquet(t.path("oof_scores")).select("run_name", KEY, F.col("target").cast("double").alias("prediction"))
    points = stored(scores.where(~null_or_nan("prediction")).join(labels.where("label is not null"), KEY)
                    .groupBy("run_name", "prediction").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("weight")),
                    "calibration-points")
    run = F.regexp_extract("file_path", r"\Aensembles/([^/]+)/submission\.csv\z", 1)
    given = spark.read.parquet(t.path("prediction_files")).select(run.alias("run_name"), KEY, F.col("prediction").cast("double"))
    given = given.where("run_name <> ''").distinct()
    learner = IsotonicRegression(featuresCol="prediction", labelCol="label", weightCol="weight", predictionCol="probability")
    fitted = {r[0] for r in points.select("run_name").distinct().collect()}
    parts = [given.where(~F.col("run_name").isin(list(fitted))).withColumn("probability", F.lit(None).cast("double"))]
    for name in sorted(r[0] for r in given.select("run_name").distinct().collect() if r[0] in fitted):
        of_run = F.col("run_name") == name
        parts.append(learner.fit(points.where(of_run)).transform(given.where(of_run)))
    return reduce(DataFrame.unionByName, parts)


# --- reference SQL (DuckDB) ------------------------------------------------

BLEND_SUBMISSIONS_SQL = """
WITH p AS (SELECT DISTINCT file_path, customer_ID, prediction FROM prediction_files),
s AS (SELECT p.customer_ID, sum(b.weight * p.prediction) AS s, count(DISTINCT p.file_path) AS n
      FROM p JOIN blend_weights b ON p.file_path = b.file_path GROUP BY p.customer_ID),
ids AS (SELECT DISTINCT customer_ID FROM submission_template)
SELECT ids.customer_ID,
       CAST(CASE WHEN s.n = (SELECT count(DISTINCT file_path) FROM blend_weights) THEN s.s END AS DOUBLE) AS prediction
FROM ids LEFT JOIN s ON ids.customer_ID = s.customer_ID
"""
