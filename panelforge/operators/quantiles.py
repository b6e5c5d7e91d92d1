"""Exact quantiles without moving every value.

A sketch of each column first brackets the values that a quantile can be.  Only those are then counted one by one; all values
between two brackets count as one.  Quantiles interpolate linearly: with the values sorted as ``v_0 <= ... <= v_(n-1)`` and
``p = q (n - 1)``, they are ``v_floor(p) + (p - floor(p)) (v_ceil(p) - v_floor(p))``.  NULL and NaN are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.entity import q as quoted
from panelforge.operators.ranking import join_null_safe, ranked_running
from panelforge.session import stored

#: The sketch's rank error is at most ``1 / ACCURACY`` of the values; brackets reach five times as far to either side.
ACCURACY = 1000

#: Entities of up to this many rows are summed up in the memory of one task.
ROWS_HELD = 10_000


def present(c: str) -> str:
    """A column as a double, missing if NaN, as SQL text."""
    return f"nanvl(CAST({quoted(c)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def exact_quantiles(df: DataFrame, columns, qs, by=(), prefix: str = "q") -> DataFrame:
    """``(*by, column_name, {prefix}{100 q}...)``: quantiles of each column, per group of ``by``.

    Meant for few, large groups.  A column without values in a group has no row.
    """
    by, qs, columns = list(by), sorted(qs), list(columns)
    reach = 5 / ACCURACY
    ends = [end for q in qs for end in (max(q - reach, 0.0), min(q + reach, 1.0))]

    # As SQL text, which is declared much faster for many columns than expression by expression.
    def bracket(c: str) -> str:
        x = present(c)
        rough = f"percentile_approx({x}, array({', '.join(f'{e!r}D' for e in ends)}), {ACCURACY})"
        # The sketch's error is less than a rank only for few values, which are all counted.
        whole = f"array({', '.join([f'min({x}), max({x})'] * len(qs))})"
        return f"struct('{c}' AS column_name, count({x}) AS __n, CASE WHEN count({x}) < {4 * ACCURACY} THEN {whole} ELSE {rough} END AS __ends)"

    cells = F.expr(f"inline(array({', '.join(f"struct('{c}' AS column_name, {present(c)} AS __x)" for c in columns)}))")
    brackets = df.groupBy(*by).agg(F.expr(f"array({', '.join(map(bracket, columns))})").alias("b"))
    brackets = stored(brackets.select(*by, F.inline("b")), "brackets")
    counted = F.expr("CASE " + " ".join(
        f"WHEN __x <= __ends[{2 * i}] THEN __ends[{2 * i}] WHEN __x <= __ends[{2 * i + 1}] THEN __x" for i in range(len(qs))) + " END")
    near = join_null_safe(df.select(*by, cells).where("__x IS NOT NULL"), brackets, [*by, "column_name"])
    values = near.groupBy(*by, "column_name", "__n", counted.alias("__v")).agg(F.count(F.lit(1)).alias("__c")).where("__v IS NOT NULL")
    ranked = ranked_running(values, [F.col("__v").asc()], partition_cols=[*by, "column_name"], sums={"__upto": F.col("__c")})

    def value(q: float, side: str) -> str:
        return f"min(CASE WHEN __upto > {side}({q!r}D * (__n - 1)) THEN __v END)"

    return ranked.groupBy(*by, "column_name", "__n").agg(*[F.expr(
        f"{value(q, 'floor')} + ({q!r}D * (__n - 1) - floor({q!r}D * (__n - 1))) * ({value(q, 'ceil')} - {value(q, 'floor')})"
    ).alias(f"{prefix}{round(q * 100)}") for q in qs]).drop("__n")


def entity_quantile(df: DataFrame, key: str, columns, share: float, name: str, rows_held: int = ROWS_HELD) -> DataFrame:
    """One row per entity with a quantile of each column, named by ``name`` with the column in place of ``{}``.

    Entities of more than ``rows_held`` rows go by :func:`exact_quantiles`, so none of them has to fit into one task.
    """
    large = stored(df.groupBy(key).count().where(F.col("count") > rows_held).select(key), "large-entities")
    small = join_null_safe(df, large, [key], "left_anti").groupBy(key).agg(*[
        F.expr(f"percentile({present(c)}, {share!r}D)").alias(name.format(c)) for c in columns])
    if large.isEmpty():
        return small
    found = exact_quantiles(join_null_safe(df, large, [key], "left_semi"), columns, (share,), by=[key], prefix="__q")
    wide = found.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == c, F.col(f"__q{round(share * 100)}"))).alias(name.format(c))
                                    for c in columns])
    return small.unionByName(join_null_safe(large, wide, [key], "left"))
