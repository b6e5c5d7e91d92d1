"""Jobs over stored per-fold feature importances of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import importance as imp
from panelforge.session import new_run_dir
from panelforge.spec import StatementTables


def _means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(StatementTables(data_dir).path("importance_files"))
    return imp.mean_fold_importance(df.select("run_name", "fold", "feature", "importance"))


def mean_fold_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each feature's importance averaged over the run's folds; the run folder keeps the table, most important first."""
    means = _means(spark, data_dir).select("run_name", "feature", "importance")
    path = f"{out_dir or new_run_dir(spark, 'mean_fold_importance')}/feature_importance"
    means.orderBy(F.desc("importance"), "run_name", "feature").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def top_features(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Per run, the ``n`` features of highest mean importance with their rank."""
    return imp.top_features(_means(spark, data_dir), n).select("run_name", "feature", "importance", "position")


def importance_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance by kind of feature (name token 1)."""
    return imp.rollup(_means(spark, data_dir), imp.token(1))


def importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum importance by source (the last two name tokens)."""
    grp = F.concat_ws("_", imp.token(-2), imp.token(-1))
    return imp.rollup(_means(spark, data_dir), grp, agg="max")


def importance_by_group_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of aggregate ('group') features by tokens 1 and 2 joined."""
    grp = F.concat(imp.token(1, strict=True), imp.token(2, strict=True))
    return imp.rollup(_means(spark, data_dir), grp, contains="group")


def importance_by_group_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of aggregate ('group') features by tokens 4 and 5."""
    grp = F.concat_ws("_", imp.token(4, strict=True), imp.token(5, strict=True))
    return imp.rollup(_means(spark, data_dir), grp, contains="group")


def importance_by_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of rolling-mean features by window length (token 3)."""
    return imp.rollup(_means(spark, data_dir), imp.token(3), contains="rollingMean")


def importance_by_diff_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of recent-difference features by interval (token 3)."""
    return imp.rollup(_means(spark, data_dir), imp.token(3), contains="recentDiff")


# --- reference SQL (DuckDB) ------------------------------------------------

_MEANS = ("m AS (SELECT run_name, feature, avg(importance) AS importance, string_split(feature, '_') AS t "
          "FROM importance_files GROUP BY run_name, feature)")

MEAN_FOLD_IMPORTANCE_SQL = (
    "SELECT run_name, feature, avg(importance) AS importance FROM importance_files GROUP BY run_name, feature")

TOP_FEATURES_SQL = f"""
WITH {_MEANS},
r AS (SELECT run_name, feature, importance,
             row_number() OVER (PARTITION BY run_name ORDER BY importance DESC, feature ASC) AS position FROM m)
SELECT run_name, feature, importance, CAST(position AS INTEGER) AS position FROM r WHERE position <= 2000
"""


def _rollup_sql(group: str, agg: str = "avg", where: str = "TRUE") -> str:
    return (f"WITH {_MEANS} SELECT run_name, {group} AS feature_group, {agg}(importance) AS importance "
            f"FROM m WHERE {where} GROUP BY run_name, {group}")


IMPORTANCE_BY_KIND_SQL = _rollup_sql("t[2]")
IMPORTANCE_BY_SOURCE_SQL = _rollup_sql("t[-2] || '_' || t[-1]", agg="max")
IMPORTANCE_BY_GROUP_STAT_SQL = _rollup_sql("t[2] || t[3]", where="contains(feature, 'group')")
IMPORTANCE_BY_GROUP_COLUMN_SQL = _rollup_sql("t[5] || '_' || t[6]", where="contains(feature, 'group')")
IMPORTANCE_BY_ROLLING_WINDOW_SQL = _rollup_sql("t[4]", where="contains(feature, 'rollingMean')")
IMPORTANCE_BY_DIFF_INTERVAL_SQL = _rollup_sql("t[4]", where="contains(feature, 'recentDiff')")
