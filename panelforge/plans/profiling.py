"""Profiling jobs over the statement panel: distributions, codes and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import null_or_nan, quantize
from panelforge.operators import profile
from panelforge.session import new_run_dir
from panelforge.sources.statements import read_statements, statement_schema
from panelforge.spec import DATE, KEY, MEASURES, StatementTables


def _raw(spark, data_dir, table):
    return spark.read.schema(statement_schema()).parquet(StatementTables(data_dir).path(table))


def _labels(spark, data_dir):
    return spark.read.parquet(StatementTables(data_dir).path("statement_labels")).select(KEY, "target")


def value_histogram(spark: SparkSession, data_dir: str, column: str = "D_39", lower: float = 0.0,
                    upper: float = 0.5, bins: int = 250) -> DataFrame:
    """Equal-width histogram of one measure in ``[lower, upper)``, split by label."""
    df = read_statements(spark, StatementTables(data_dir).path("train_statements"), columns=[column],
                         positions=False)
    rows = df.where((F.col(column) >= lower) & (F.col(column) < upper)).join(_labels(spark, data_dir), KEY, "left")
    return profile.histogram(rows, column, bins, hue="target")


def bucket_profile(spark: SparkSession, data_dir: str, column: str = "D_39", step: float = 1 / 34,
                   offset: float = 0.0, first: int = 20) -> DataFrame:
    """Raw range and non-null count of the measure per recovered code (smallest codes)."""
    df = read_statements(spark, StatementTables(data_dir).path("train_statements"), columns=[column],
                         positions=False)
    by_code = df.groupBy(quantize(column, step=step, offset=offset).alias("code")).agg(
        F.min(column).alias("min_value"), F.max(column).alias("max_value"),
        F.count(column).alias("value_count"))
    return by_code.orderBy("code").limit(first)


def null_profile(spark: SparkSession, data_dir: str, table: str = "train_statements") -> DataFrame:
    """Missing values (NULL or NaN) of every column."""
    return profile.null_profile(_raw(spark, data_dir, table))


def null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns never missing in training statements but missing in some test statements."""
    tr = null_profile(spark, data_dir, "train_statements").withColumnRenamed("null_count", "train_nulls")
    te = null_profile(spark, data_dir, "test_statements").withColumnRenamed("null_count", "test_nulls")
    return (tr.join(te, "column_name", "inner")
              .where((F.col("train_nulls") == 0) & (F.col("test_nulls") > 0))
              .select("column_name", "train_nulls", "test_nulls"))


def quartiles_by_month_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate quartiles of every measure over each range of months of both statement tables.

    The run folder keeps one summary per measure and month; all ranges are answered from these.
    """
    path = f"{out_dir or new_run_dir(spark, 'quartiles_by_month_range')}/monthly_sketches"
    panel = _raw(spark, data_dir, "train_statements").unionByName(_raw(spark, data_dir, "test_statements"))
    profile.monthly_sketches(panel, MEASURES, DATE).write.parquet(path)
    return profile.month_range_quartiles(spark.read.parquet(path))


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the distributions of each measure in training and test statements, with missing shares."""
    return profile.distribution_drift(_raw(spark, data_dir, "train_statements"), _raw(spark, data_dir, "test_statements"), MEASURES)


def nulls_by_month(spark: SparkSession, data_dir: str, column: str = "B_37") -> DataFrame:
    """Missing values of one test measure per statement month ('YYYYMM')."""
    df = _raw(spark, data_dir, "test_statements")
    return (df.groupBy(F.date_format(DATE, "yyyyMM").alias("year_month"))
              .agg(F.count_if(null_or_nan(column)).cast("long").alias("null_count"),
                   F.count(F.lit(1)).cast("long").alias("row_count")))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every measure."""
    df = read_statements(spark, StatementTables(data_dir).path("train_statements"))
    return profile.describe(df, MEASURES)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_columns with approximate quartiles from a bounded sketch."""
    return profile.describe(_raw(spark, data_dir, "train_statements"), MEASURES, exact=False)


def target_rate_by_code(spark: SparkSession, data_dir: str, column: str = "D_39", step: float = 1 / 34,
                        offset: float = 0.0) -> DataFrame:
    """Rows, customers and mean label per recovered code of a blurred measure."""
    df = read_statements(spark, StatementTables(data_dir).path("train_statements"), columns=[column],
                         positions=False)
    rows = df.join(_labels(spark, data_dir), KEY, "inner")
    return (rows.groupBy(quantize(column, step=step, offset=offset).alias("code"))
                .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(KEY).alias("customer_count"),
                     F.avg(F.col("target").cast("double")).alias("default_rate")))


# --- reference SQL (DuckDB) ------------------------------------------------

_ALL_COLUMNS = ["customer_ID", "S_2", "D_63", "D_64", *MEASURES]


def _missing(c: str) -> str:
    return f"{c} IS NULL" if c in ("customer_ID", "S_2", "D_63", "D_64") else f"({c} IS NULL OR isnan({c}))"


def _null_profile_sql(table: str) -> str:
    return ("SELECT col AS column_name, CAST(n AS BIGINT) AS null_count FROM (SELECT "
            + ", ".join(f"count(*) FILTER (WHERE {_missing(c)}) AS {c}" for c in _ALL_COLUMNS)
            + f" FROM {table}) UNPIVOT (n FOR col IN (" + ", ".join(_ALL_COLUMNS) + "))")


NULL_PROFILE_SQL = _null_profile_sql("train_statements")

NULL_DRIFT_SQL = (
    f"WITH tr AS ({_null_profile_sql('train_statements')}), te AS ({_null_profile_sql('test_statements')}) "
    "SELECT tr.column_name, tr.null_count AS train_nulls, te.null_count AS test_nulls "
    "FROM tr JOIN te ON tr.column_name = te.column_name WHERE tr.null_count = 0 AND te.null_count > 0")

NULLS_BY_MONTH_SQL = """
SELECT strftime(S_2, '%Y%m') AS year_month,
       CAST(count(*) FILTER (WHERE B_37 IS NULL OR isnan(B_37)) AS BIGINT) AS null_count,
       CAST(count(*) AS BIGINT) AS row_count
FROM test_statements GROUP BY 1
"""


def _v(c):
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


DESCRIBE_COLUMNS_SQL = (
    "SELECT col AS column_name, CAST(r AS BIGINT) AS row_count, CAST(s.value_count AS BIGINT) AS value_count, "
    "s.mean AS mean, s.std AS std, s.min_value AS min_value, s.p25 AS p25, s.p50 AS p50, s.p75 AS p75, "
    "s.max_value AS max_value FROM (SELECT count(*) AS r, "
    + ", ".join(f"{{'value_count': count({_v(c)}), 'mean': avg({_v(c)}), 'std': stddev_samp({_v(c)}), "
                f"'min_value': min({_v(c)}), 'p25': quantile_cont({_v(c)}, 0.25), "
                f"'p50': quantile_cont({_v(c)}, 0.5), 'p75': quantile_cont({_v(c)}, 0.75), "
                f"'max_value': max({_v(c)})}} AS {c}" for c in MEASURES)
    + " FROM train_statements) UNPIVOT (s FOR col IN (" + ", ".join(MEASURES) + "))")

_CODE = "coalesce(CAST(floor((D_39 + 0.0) / (1.0 / 34) + 0.000001) AS INTEGER), -1)"

BUCKET_PROFILE_SQL = f"""
WITH s AS (SELECT (CASE WHEN isnan(D_39) THEN NULL ELSE D_39 END) AS D_39 FROM train_statements)
SELECT {_CODE} AS code, min(D_39) AS min_value, max(D_39) AS max_value,
       CAST(count(D_39) AS BIGINT) AS value_count
FROM s GROUP BY 1 ORDER BY 1 LIMIT 20
"""

TARGET_RATE_BY_CODE_SQL = f"""
WITH s AS (SELECT customer_ID, (CASE WHEN isnan(D_39) THEN NULL ELSE D_39 END) AS D_39 FROM train_statements)
SELECT {_CODE} AS code, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT s.customer_ID) AS BIGINT) AS customer_count, avg(CAST(l.target AS DOUBLE)) AS default_rate
FROM s JOIN statement_labels l ON s.customer_ID = l.customer_ID GROUP BY 1
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT s.D_39 AS x, l.target AS target FROM train_statements s
           LEFT JOIN statement_labels l ON s.customer_ID = l.customer_ID
           WHERE s.D_39 >= 0.0 AND s.D_39 < 0.5 AND NOT isnan(s.D_39)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 250 AS w FROM v),
h AS (SELECT CAST(CASE WHEN b.w = 0 THEN 0 ELSE least(floor((x - lo) / w), 249) END AS INTEGER) AS bin,
             target, lo, w FROM v, b)
SELECT bin, CAST(target AS INTEGER) AS target, any_value(lo) + bin * any_value(w) AS bin_low,
       any_value(lo) + (bin + 1) * any_value(w) AS bin_high, CAST(count(*) AS BIGINT) AS row_count
FROM h GROUP BY bin, target
"""

MEASURE_DRIFT_SQL = """
WITH train_values AS (SELECT * EXCLUDE (customer_ID, S_2, D_63, D_64) FROM train_statements),
test_values AS (SELECT * EXCLUDE (customer_ID, S_2, D_63, D_64) FROM test_statements),
cells AS (
  SELECT true AS train, column_name, value
  FROM train_values UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT false, column_name, value
  FROM test_values UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
counts AS (
  SELECT column_name, count(*) FILTER (train) AS train_rows, count(*) FILTER (NOT train) AS test_rows,
         count(*) FILTER (train AND value IS NOT NULL AND NOT isnan(value)) AS train_count,
         count(*) FILTER (NOT train AND value IS NOT NULL AND NOT isnan(value)) AS test_count
  FROM cells GROUP BY column_name),
steps AS (
  SELECT column_name, value, count(*) FILTER (train) AS a, count(*) FILTER (NOT train) AS b
  FROM cells WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name, value),
shares AS (
  SELECT column_name, sum(a) OVER w / nullif(train_count, 0) AS a, sum(b) OVER w / nullif(test_count, 0) AS b
  FROM steps JOIN counts USING (column_name) WINDOW w AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, train_count, test_count, (train_rows - train_count) / train_rows AS train_missing_share,
       (test_rows - test_count) / test_rows AS test_missing_share, max(abs(a - b)) AS ks_distance
FROM counts LEFT JOIN shares USING (column_name)
GROUP BY column_name, train_count, test_count, train_rows, test_rows
"""
