"""Per-customer feature jobs over the training statements.

Each job reads ``train_statements`` from a data folder and returns one of
the recipe's feature blocks (or the whole recipe) as a DataFrame.  Customer
rows are ordered by statement date, ties by position in the source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import sequence
from panelforge.operators.quantiles import entity_quantile
from panelforge.operators.entity import (FeatureRecipe, stats_long, statement_recipe,
                                         wide_to_long)
from panelforge.session import new_run_dir
from panelforge.sources.statements import read_statements, statements_long
from panelforge.spec import (CATEGORICAL, CONTINUOUS, DATE, KEY, STATEMENT_SPEC,
                             StatementTables, TEXT_CODES, MEASURES, family_of)

SPEC = STATEMENT_SPEC


def train_statements(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_statements(spark, StatementTables(data_dir).path("train_statements"), columns=columns)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min, sample std, mean and latest non-null value per customer and measure."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    wide = FeatureRecipe(SPEC).add_stats(CONTINUOUS, ("max", "min", "std", "mean", "last")).transform(df)
    return stats_long(wide, KEY, CONTINUOUS, {
        s: f"fe_group_{s}_key_ID_{{m}}" for s in ("max", "min", "std", "mean", "last")})


def monthly_peer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and mean ratio of each measure to its mean over all statements of the same month, per customer.

    A ratio is null where the value is missing or the month's mean is 0.
    """
    df = train_statements(spark, data_dir, CONTINUOUS).withColumn("__month", F.trunc(DATE, "month"))
    peers = df.groupBy("__month").agg(*[F.avg(c).alias(f"__peer_{c}") for c in CONTINUOUS])
    ratios = df.join(peers, "__month").select(
        KEY, DATE, *SPEC.tiebreak, *[(F.col(c) / F.nullif(F.col(f"__peer_{c}"), F.lit(0.0))).alias(c) for c in CONTINUOUS])
    wide = FeatureRecipe(SPEC).add_stats(CONTINUOUS, ("last", "mean")).transform(ratios)
    return stats_long(wide, KEY, CONTINUOUS, {s: f"fe_group_{s}_key_ID_{{m}}" for s in ("last", "mean")})


def last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null value of each categorical column per customer."""
    df = train_statements(spark, data_dir, CATEGORICAL)
    return FeatureRecipe(SPEC).add_stats(CATEGORICAL, ("last",)).transform(df)


def last_minus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value minus first, mean, std, max and min, per customer and measure."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    wide = FeatureRecipe(SPEC).add_last_minus(CONTINUOUS).transform(df)
    return stats_long(wide, KEY, CONTINUOUS, {
        f"last{s}_sub": f"fe_group_key_ID_last{s}_sub_{{m}}" for s in ("first", "mean", "std", "max", "min")})


def last_over_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value over first, mean, std, max and min; NULL for a zero divisor."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    wide = FeatureRecipe(SPEC).add_last_over(CONTINUOUS).transform(df)
    return stats_long(wide, KEY, CONTINUOUS, {
        f"last{s}_div": f"fe_group_key_ID_last{s}_div_{{m}}" for s in ("first", "mean", "std", "max", "min")})


NULL_COUNT_COLUMNS = list(CONTINUOUS) + list(CATEGORICAL)


def null_counts_wide(df: DataFrame) -> DataFrame:
    return FeatureRecipe(SPEC).add_null_counts(NULL_COUNT_COLUMNS).transform(df)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per customer on which each measure is missing (NaN counts as missing)."""
    wide = null_counts_wide(train_statements(spark, data_dir, NULL_COUNT_COLUMNS))
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"fe_nullCount_{c}").cast("long").alias("null_count"))
                      for c in NULL_COUNT_COLUMNS])
    return wide.select(KEY, F.inline(items))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which null-count columns vary over training customers (kept) or are constant."""
    from panelforge.operators.selection import ConstantColumnFilter

    wide = null_counts_wide(train_statements(spark, data_dir, NULL_COUNT_COLUMNS))
    model = ConstantColumnFilter(prefix="fe_nullCount_", keep=[KEY]).fit(wide)
    return model.decisions(spark)


def statement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statement dates per customer and the full-history (13) flag."""
    df = train_statements(spark, data_dir, [])
    return FeatureRecipe(SPEC).add_statement_count(13).transform(df)


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min, mean and sample std of day gaps between consecutive statements."""
    df = train_statements(spark, data_dir, [])
    return FeatureRecipe(SPEC).add_gap_stats(("max", "min", "mean", "std")).transform(df)


def rolling_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of moving means of 2, 3 and 4 consecutive day gaps."""
    df = train_statements(spark, data_dir, [])
    r = FeatureRecipe(SPEC)
    for w in (2, 3, 4):
        r.add_rolling_gap_stats(w, ("max", "min", "mean", "std"))
    return r.transform(df)


D_CONTINUOUS = [c for c in CONTINUOUS if family_of(c) == "D"]


def filled_last_first_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest over first D measure with stand-ins (1 / 0 and 1 / 0.001) for missing operands."""
    df = train_statements(spark, data_dir, D_CONTINUOUS)
    r = FeatureRecipe(SPEC)
    for c in D_CONTINUOUS:
        r.add_filled_ratio([c], 1.0, 0.0, "a")
        r.add_filled_ratio([c], 1.0, 0.001, "b")
    return r.transform(df)


def customer_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolated upper quartile of each continuous measure per customer."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    return entity_quantile(df, KEY, CONTINUOUS, 0.75, "fe_group_q75_key_ID_{}")


def custom_entity_aggregate(spark: SparkSession, data_dir: str, funcs=None) -> DataFrame:
    """User-named aggregates per customer and measure; by default ``range`` = max - min."""
    funcs = funcs or {"range": lambda x: F.max(x) - F.min(x)}
    df = train_statements(spark, data_dir, CONTINUOUS)
    return FeatureRecipe(SPEC).add_custom(CONTINUOUS, funcs).transform(df)


def recent_diff(spark: SparkSession, data_dir: str, interval: int = 1) -> DataFrame:
    """Latest statement's value minus the value ``interval`` statements before."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    return FeatureRecipe(SPEC).add_recent_diff(CONTINUOUS, interval).transform(df)


def recent_mean(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Mean of each measure over the customer's ``window`` latest statements."""
    df = train_statements(spark, data_dir, CONTINUOUS)
    return FeatureRecipe(SPEC).add_recent_mean(CONTINUOUS, window).transform(df)


def recent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day gaps ending at the latest, second and third latest statements."""
    df = train_statements(spark, data_dir, [])
    r = FeatureRecipe(SPEC)
    for n in (1, 2, 3):
        r.add_recent_gap(n)
    return r.transform(df)


def recipe_wide(df: DataFrame) -> DataFrame:
    """The fifteen-block recipe as one wide row per customer."""
    cats = [c for c in CATEGORICAL if c in df.columns]
    conts = [c for c in CONTINUOUS if c in df.columns]
    return statement_recipe(SPEC, conts, cats).transform(df)


def recipe_long(wide: DataFrame) -> DataFrame:
    feats = [c for c in wide.columns if c != KEY]
    text = [f"fe_group_last_key_ID_{c}" for c in TEXT_CODES]
    return wide_to_long(wide, KEY, feats, text_cols=text)


def feature_recipe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every recipe feature of every customer as ``(customer_ID, feature, value, text_value)``.

    The run folder keeps the feature table, one row per customer.
    """
    path = f"{out_dir or new_run_dir(spark, 'feature_recipe')}/features"
    recipe_wide(train_statements(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return recipe_long(spark.read.parquet(path))


#: Blocks of a recipe with quarterly, half-year and year-on-year windows: the block and its interval, window or position.
LONG_WINDOWS = (*[("recent_diff", n) for n in (3, 6, 12)], *[("recent_mean", n) for n in (3, 6, 12)],
                *[("rolling_gap_stats", n) for n in (6, 12)], *[("recent_gap", n) for n in range(1, 13)])


def custom_feature_recipe(spark: SparkSession, data_dir: str, blocks=LONG_WINDOWS, columns=tuple(CONTINUOUS)) -> DataFrame:
    """Features of a user-declared list of blocks, in long form.

    ``blocks`` names a block and its length each; ``recent_diff`` and ``recent_mean`` cover all ``columns``.
    """
    recipe = FeatureRecipe(SPEC)
    add = {"recent_diff": lambda n: recipe.add_recent_diff(columns, n), "recent_mean": lambda n: recipe.add_recent_mean(columns, n),
           "rolling_gap_stats": recipe.add_rolling_gap_stats, "recent_gap": recipe.add_recent_gap}
    for block, length in blocks:
        add[block](length)
    wide = recipe.transform(train_statements(spark, data_dir, list(columns)))
    return wide_to_long(wide, KEY, recipe.feature_names()).select(KEY, "feature", "value")


def statement_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement's position from the customer's first and from its latest row."""
    df = train_statements(spark, data_dir, [])
    return sequence.with_positions(df, SPEC).select(KEY, DATE, "position", "back")


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since the customer's previous statement, on every row."""
    df = train_statements(spark, data_dir, [])
    return sequence.gap_days(df, SPEC).select(KEY, DATE, "gap_days")


def rolling_mean_rows(spark: SparkSession, data_dir: str, column: str = "D_39", window: int = 2) -> DataFrame:
    """Trailing mean of one measure over each row and the customer's previous row."""
    df = train_statements(spark, data_dir, [column])
    out = sequence.trailing_mean(df, SPEC, column, window, f"fe_rollingMean_{column}")
    return out.select(KEY, DATE, column, f"fe_rollingMean_{column}")


def latest_statement(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The customer's n-th latest statement in long form, nulls included."""
    df = train_statements(spark, data_dir)
    return statements_long(sequence.nth_latest(df, SPEC, n), MEASURES)


# --- reference SQL (DuckDB) for the jobs whose result is order-free ---------
# Each constant states, over the raw tables registered under their names, what
# the job of the same name returns.  NaN is treated as NULL throughout.

def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _nn_any(c: str) -> str:
    return c if c in TEXT_CODES else _nn(c)


NULL_COUNTS_SQL = (
    "SELECT customer_ID, col AS \"column\", CAST(n AS BIGINT) AS null_count FROM (\n"
    "  SELECT customer_ID, "
    + ", ".join(f"count(*) - count({_nn_any(c)}) AS {c}" for c in NULL_COUNT_COLUMNS)
    + "\n  FROM train_statements GROUP BY customer_ID\n) UNPIVOT (n FOR col IN ("
    + ", ".join(NULL_COUNT_COLUMNS) + "))"
)

STATEMENT_COUNT_SQL = """
SELECT customer_ID,
       CAST(count(DISTINCT S_2) AS BIGINT) AS fe_transaction_num,
       CAST(CASE WHEN count(DISTINCT S_2) = 13 THEN 1 ELSE 0 END AS INTEGER) AS fe_is_transaction_num_over_13
FROM train_statements GROUP BY customer_ID
"""

GAP_STATS_SQL = """
WITH g AS (
  SELECT customer_ID,
         CAST(S_2 - lag(S_2) OVER (PARTITION BY customer_ID ORDER BY S_2) AS DOUBLE) AS gap
  FROM train_statements)
SELECT customer_ID, max(gap) AS fe_transaction_days_max, min(gap) AS fe_transaction_days_min,
       avg(gap) AS fe_transaction_days_mean, stddev_samp(gap) AS fe_transaction_days_std
FROM g GROUP BY customer_ID
"""

_ROLL = ", ".join(
    f"CASE WHEN count(gap) OVER (PARTITION BY customer_ID ORDER BY rn ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    f" = {w} THEN avg(gap) OVER (PARTITION BY customer_ID ORDER BY rn ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    f" END AS m{w}" for w in (2, 3, 4))

ROLLING_GAP_STATS_SQL = (
    "WITH g AS (\n  SELECT customer_ID, row_number() OVER w AS rn, CAST(S_2 - lag(S_2) OVER w AS DOUBLE) AS gap\n"
    "  FROM train_statements WINDOW w AS (PARTITION BY customer_ID ORDER BY S_2)),\n"
    f"r AS (SELECT customer_ID, {_ROLL} FROM g)\n"
    "SELECT customer_ID, "
    + ", ".join(f"max(m{w}) AS fe_transaction_days_rolling_{w}_max, min(m{w}) AS fe_transaction_days_rolling_{w}_min, "
                f"avg(m{w}) AS fe_transaction_days_rolling_{w}_mean, stddev_samp(m{w}) AS fe_transaction_days_rolling_{w}_std"
                for w in (2, 3, 4))
    + "\nFROM r GROUP BY customer_ID"
)

RECENT_GAPS_SQL = """
WITH g AS (
  SELECT customer_ID, row_number() OVER w AS rn, count(*) OVER (PARTITION BY customer_ID) AS cnt,
         S_2 - lag(S_2) OVER w AS gap
  FROM train_statements WINDOW w AS (PARTITION BY customer_ID ORDER BY S_2))
SELECT customer_ID,
       CAST(max(CASE WHEN cnt - rn + 1 = 1 THEN gap END) AS INTEGER) AS fe_recentPayDiffBeforePay_recent_1,
       CAST(max(CASE WHEN cnt - rn + 1 = 2 THEN gap END) AS INTEGER) AS fe_recentPayDiffBeforePay_recent_2,
       CAST(max(CASE WHEN cnt - rn + 1 = 3 THEN gap END) AS INTEGER) AS fe_recentPayDiffBeforePay_recent_3
FROM g GROUP BY customer_ID
"""

CUSTOMER_QUANTILE_SQL = (
    "SELECT customer_ID, "
    + ", ".join(f"quantile_cont({_nn(c)}, 0.75) AS fe_group_q75_key_ID_{c}" for c in CONTINUOUS)
    + " FROM train_statements GROUP BY customer_ID"
)

CUSTOM_ENTITY_AGGREGATE_SQL = (
    "SELECT customer_ID, "
    + ", ".join(f"max({_nn(c)}) - min({_nn(c)}) AS fe_group_range_key_ID_{c}" for c in CONTINUOUS)
    + " FROM train_statements GROUP BY customer_ID"
)

_STATS5 = ("max", "min", "std", "mean")

CUSTOMER_MOMENTS_SQL = (
    "SELECT customer_ID, col AS measure, v.max AS max, v.min AS min, v.std AS std, v.mean AS mean FROM (\n"
    "  SELECT customer_ID, "
    + ", ".join(f"{{'max': max({_nn(c)}), 'min': min({_nn(c)}), 'std': stddev_samp({_nn(c)}), "
                f"'mean': avg({_nn(c)})}} AS {c}" for c in CONTINUOUS)
    + "\n  FROM train_statements GROUP BY customer_ID\n) UNPIVOT (v FOR col IN (" + ", ".join(CONTINUOUS) + "))"
)

GAP_DAYS_SQL = """
SELECT customer_ID, S_2,
       CAST(S_2 - lag(S_2) OVER (PARTITION BY customer_ID ORDER BY S_2) AS INTEGER) AS gap_days
FROM train_statements
"""

DROP_CONSTANT_COLUMNS_SQL = (
    "SELECT 'fe_nullCount_' || col AS column_name, max(n) <> min(n) AS kept FROM (\n" + NULL_COUNTS_SQL.replace(
        "SELECT customer_ID, col AS \"column\", CAST(n AS BIGINT) AS null_count FROM (",
        "SELECT customer_ID, col, n FROM (", 1)
    + "\n) GROUP BY col"
)
