"""Cleaning the raw statement panel: roles, codes, types, validation, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.columns import code_map, null_or_nan, quantize
from panelforge.spec import (CATEGORICAL, D63_CODES, D64_CODES, D64_MISSING_CODE, DATE, KEY,
                             NOISE_CODES, family_of)


def column_roles(spark: SparkSession, columns, key: str = KEY, date: str = DATE,
                 categorical=CATEGORICAL, drop=()) -> DataFrame:
    """``(column_name, family, role)`` for each column not in the drop list."""
    cat, dropped = set(categorical), set(drop)
    rows = []
    for c in columns:
        if c in dropped:
            continue
        if c == key:
            rows.append((c, None, "key"))
        elif c == date:
            rows.append((c, None, "date"))
        else:
            rows.append((c, family_of(c), "categorical" if c in cat else "continuous"))
    return spark.createDataFrame(rows, "column_name string, family string, role string")


def denoise_columns(columns, codes=NOISE_CODES) -> dict:
    """The ``{column: (d, k)}`` entries of ``codes`` present in ``columns``."""
    present = set(columns)
    return {c: v for c, v in codes.items() if c in present}


def code_expr(column: str, d: int, k: int, missing: int | None = -1):
    """``floor((x + k/d) * d + 1e-6)``; a missing value gives ``missing``."""
    return quantize(column, offset=k / d, scale=d, missing=missing)


def denoise(df: DataFrame, codes=NOISE_CODES) -> DataFrame:
    """Replace every blurred measure by its integer code (-1 when missing)."""
    spec = denoise_columns(df.columns, codes)
    return df.withColumns({c: code_expr(c, d, k) for c, (d, k) in spec.items()})


def map_text_codes(df: DataFrame, strict: bool = True) -> DataFrame:
    """D_63 and D_64 to their fixed integer codes; unmapped values fail the job."""
    out = {}
    if "D_63" in df.columns:
        out["D_63"] = code_map("D_63", D63_CODES, strict=strict, name="D_63")
    if "D_64" in df.columns:
        out["D_64"] = code_map("D_64", D64_CODES, missing_code=D64_MISSING_CODE, strict=strict, name="D_64")
    return df.withColumns(out)


_INT_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
              ("int", -2147483648, 2147483647), ("bigint", -(2 ** 63), 2 ** 63 - 1))


def storage_type(dtype: T.DataType, lo, hi) -> str:
    """Narrowest type whose range strictly contains both ``lo`` and ``hi``."""
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if lo is None or hi is None:
        return "tinyint"
    for name, mn, mx in _INT_TYPES:
        if mn < lo and hi < mx:
            return name
    return "bigint"


def narrow_types(df: DataFrame, columns=None) -> DataFrame:
    """``(column_name, min_value, max_value, storage_type)`` from one aggregation."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    row = df.agg(*[F.min(c).cast("double").alias(f"mn{i}") for i, c in enumerate(cols)],
                 *[F.max(c).cast("double").alias(f"mx{i}") for i, c in enumerate(cols)]).first()
    rows = []
    for i, c in enumerate(cols):
        lo, hi = row[f"mn{i}"], row[f"mx{i}"]
        rows.append((c, lo, hi, storage_type(df.schema[c].dataType, lo, hi)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, min_value double, max_value double, storage_type string")


def apply_storage_types(df: DataFrame, types: dict) -> DataFrame:
    """Cast columns to chosen storage types (opt-in before a sink)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


HEX64 = "^[0-9a-f]{64}$"


def validation_reason(id_col: str = KEY):
    """'bad_id', 'bad_code' or NULL for a raw statement row."""
    good_id = F.col(id_col).rlike(HEX64) & (F.length(id_col) == 64)
    d63_ok = F.col("D_63").isin(*D63_CODES.keys())
    d64_ok = F.col("D_64").isNull() | F.col("D_64").isin(*D64_CODES.keys())
    return (F.when(~F.coalesce(good_id, F.lit(False)), F.lit("bad_id"))
             .when(~F.coalesce(d63_ok & d64_ok, F.lit(False)), F.lit("bad_code")))


def split_valid(df: DataFrame):
    """``(valid_rows, quarantined_rows_with_reason)``."""
    tagged = df.withColumn("reason", validation_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def duplicate_keys(df: DataFrame, key_cols, value_cols) -> DataFrame:
    """Keys held by more than one row: ``row_count`` and ``distinct_rows``.

    Rows are compared on all ``value_cols``; grouping treats NULL as equal to
    NULL and normalises NaN, so NaN equals NaN.  The distinct count is planned
    as a two-level aggregate, so a hot key is partially aggregated.
    """
    row = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*key_cols)
              .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_rows"))
              .where(F.col("row_count") > 1))


def is_missing(c):
    return null_or_nan(c)
