"""Feature importance tables: fold means, top features and name-token rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import name_token


def mean_fold_importance(df: DataFrame, group_cols=("run_name",), feature: str = "feature",
                         importance: str = "importance") -> DataFrame:
    """Mean importance of each feature over a run's folds."""
    return df.groupBy(*group_cols, feature).agg(F.avg(importance).alias("importance"))


def top_features(means: DataFrame, n: int, group_cols=("run_name",), feature: str = "feature") -> DataFrame:
    """The ``n`` most important features per group with their position.

    ``row_number() <= n`` becomes a partial window-group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("importance").desc(), F.col(feature).asc())
    return (means.withColumn("position", F.row_number().over(w))
                 .where(F.col("position") <= n)
                 .withColumn("position", F.col("position").cast("int")))


def rollup(means: DataFrame, group_expr, agg: str = "mean", contains: str | None = None,
           group_cols=("run_name",), feature: str = "feature") -> DataFrame:
    """Aggregate per-feature importances by a group derived from the name."""
    df = means if contains is None else means.where(F.col(feature).contains(contains))
    fn = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[agg]
    return (df.withColumn("feature_group", group_expr)
              .groupBy(*group_cols, "feature_group").agg(fn("importance").alias("importance")))


def token(i: int, strict: bool = False, feature: str = "feature"):
    return name_token(feature, i, strict)
