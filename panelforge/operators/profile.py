"""Profiling tables: histograms, code ranges, null counts and summaries.

Every profile is one aggregation pass (plus a tiny bounds pass for the
histogram); wide profiles aggregate all columns at once and unpivot the
single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import nan_to_null, null_or_nan
from panelforge.operators.quantiles import exact_quantiles, present
from panelforge.operators.ranking import ranked_running
from panelforge.session import stored


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """``(column_name, null_count)``; NaN counts as missing."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(null_or_nan(c) if _is_float(df, c) else F.col(c).isNull()).alias(f"n{i}")
                   for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
                      for i, c in enumerate(cols)])
    return agg.select(F.inline(items))


def _is_float(df, c):
    return df.schema[c].dataType.typeName() in ("double", "float")


def histogram(df: DataFrame, value: str, bins: int, hue: str | None = None) -> DataFrame:
    """Equal-width counts between the min and max of ``value``; the max is in the last bin."""
    bounds = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        cols = "bin int, " + (f"{hue} int, " if hue else "") + "bin_low double, bin_high double, row_count bigint"
        return df.sparkSession.createDataFrame([], cols)
    width = (hi - lo) / bins
    x = F.col(value)
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    keys = ["bin"] + ([hue] if hue else [])
    counted = df.select(b.cast("int").alias("bin"), *([F.col(hue)] if hue else [])).groupBy(*keys).count()
    return counted.select(
        "bin", *([hue] if hue else []),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
        F.col("count").cast("long").alias("row_count"))


def describe(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, std, min, quartiles and max per column.

    Moments come from one aggregation.  ``exact`` quartiles come from
    :func:`panelforge.operators.quantiles.exact_quantiles`; otherwise
    ``percentile_approx`` (rank error about ``1 / accuracy``) keeps a bounded
    sketch per column in the same single aggregation pass.
    """
    cols = list(columns)

    # As SQL text, which is declared much faster for many columns than expression by expression.
    def summary(c: str) -> str:
        x = present(c)
        rough = f"percentile_approx({x}, array(0.25D, 0.5D, 0.75D), {accuracy})"
        quartiles = "" if exact else "".join(f"{rough}[{i}] AS p{p}, " for i, p in enumerate((25, 50, 75)))
        return (f"struct('{c}' AS column_name, count(1) AS row_count, count({x}) AS value_count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS std, min({x}) AS min_value, {quartiles}max({x}) AS max_value)")

    out = df.agg(F.expr(f"array({', '.join(map(summary, cols))})").alias("s")).select(F.inline("s"))
    if not exact:
        return out
    qs = exact_quantiles(df, cols, (0.25, 0.5, 0.75), prefix="p")
    return (out.join(qs, "column_name", "left")
               .select("column_name", "row_count", "value_count", "mean", "std", "min_value",
                       "p25", "p50", "p75", "max_value"))


def distribution_drift(first: DataFrame, second: DataFrame, columns, names=("train", "test")) -> DataFrame:
    """How far the distribution of each numeric column lies apart in two tables.

    ``ks_distance`` is the largest difference, over all x, between the shares of values up to x; it is NULL if a table
    has no value.  Equal values are counted before they are ranked, and both tables are ranked together, so one
    pass over the distinct values yields all running shares.  NULL and NaN are missing; their shares and the number of
    values are given per table.
    """
    def counted(df: DataFrame, side: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("value")) for c in columns]))
        n = df.select(cells.alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
        return n.select("column_name", "value", *[(F.col("n") if i == side else F.lit(0).cast("long")).alias(f"n{i}") for i in (0, 1)])

    counts = stored(counted(first, 0).union(counted(second, 1)).groupBy("column_name", "value")
                    .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "value-counts")
    ranked = ranked_running(counts.where("value is not null"), [F.col("value").asc()], partition_cols=["column_name"],
                            sums={"upto0": F.col("n0"), "upto1": F.col("n1")}, totals={"all0": F.col("n0"), "all1": F.col("n1")})
    apart = F.abs(F.try_divide("upto0", "all0") - F.try_divide("upto1", "all1"))
    distance = ranked.groupBy("column_name").agg(F.max(apart).alias("ks_distance"))
    known = F.col("value").isNotNull()
    sizes = counts.groupBy("column_name").agg(*[F.sum(f"n{i}").alias(f"rows{i}") for i in (0, 1)],
                                              *[F.sum(F.when(known, F.col(f"n{i}")).otherwise(0)).alias(f"all{i}") for i in (0, 1)])
    every = first.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    joined = every.join(sizes, "column_name", "left").join(distance, "column_name", "left")
    return joined.select(
        "column_name", *[F.coalesce(f"all{i}", F.lit(0)).cast("long").alias(f"{n}_count") for i, n in enumerate(names)],
        *[F.try_divide(F.col(f"rows{i}") - F.col(f"all{i}"), f"rows{i}").alias(f"{n}_missing_share") for i, n in enumerate(names)],
        "ks_distance")


def monthly_sketches(df: DataFrame, columns, time: str, k: int = 2048) -> DataFrame:
    """One summary per column and month: ``(column_name, month, row_count, value_count, sketch)``, months as ``YYYYMM``.

    ``sketch`` is a KLL sketch of the values that are neither null nor NaN, null if there are none.  With the default
    ``k`` the share of values below an estimated quantile is off by about 0.003, whatever the number of rows.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        x = nan_to_null(c).cast("double")
        aggs += [F.count(x).alias(f"__n{i}"), F.kll_sketch_agg_double(x, k).alias(f"__s{i}")]
    months = df.groupBy(F.date_format(time, "yyyyMM").alias("month")).agg(*aggs)
    return months.select("month", F.col("__rows").alias("row_count"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("value_count"),
                 F.when(F.col(f"__n{i}") > 0, F.col(f"__s{i}")).alias("sketch")) for i, c in enumerate(columns)])))


def month_range_quartiles(sketches: DataFrame) -> DataFrame:
    """Row and value counts and approximate quartiles of each column over every range of months in ``sketches``.

    For each first month, one running merge over the later months gives all ranges that start there.
    """
    months = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    starts = sketches.withColumn("__firsts", F.collect_list("month").over(months)).withColumn("first_month", F.explode("__firsts"))
    so_far = Window.partitionBy("column_name", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.select("column_name", "first_month", F.col("month").alias("last_month"),
                           *[F.sum(c).over(so_far).alias(c) for c in ("row_count", "value_count")],
                           F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    return merged.select("column_name", "first_month", "last_month", "row_count", "value_count", *[
        F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))).alias(f"p{p}")
        for p in (25, 50, 75)])
