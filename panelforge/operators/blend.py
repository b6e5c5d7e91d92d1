"""Weighted blending of prediction files over a template id list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blend(predictions: DataFrame, weights: DataFrame, template: DataFrame, key: str = "customer_ID",
          source: str = "file_path", score: str = "prediction") -> DataFrame:
    """Sum of weight x prediction per template id; NULL if a weighted source lacks the id.

    Sources without a weight are ignored, ids outside the template dropped
    and exact repeated rows counted once.  Weights are used as given.
    """
    rows = predictions.select(source, key, score).distinct().join(weights.select(source, "weight"), source, "inner")
    per_id = rows.groupBy(key).agg(
        F.sum(F.col("weight") * F.col(score)).alias("__s"),
        F.count_distinct(source).alias("__n"))
    n_sources = weights.select(source).distinct().count()
    ids = template.select(key).distinct()
    return (ids.join(per_id, key, "left")
               .select(key, F.when(F.col("__n") == n_sources, F.col("__s")).cast("double").alias(score)))
