"""Reading statement panels with their declared schema and file positions.

Rows of one customer that share a statement date are ordered by their
position in the source file.  Spark exposes that position for Parquet as
``_metadata.row_index``; together with the file path it becomes the panel's
tie-break, so every ordered operator is deterministic for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.columns import nan_to_null
from panelforge.spec import DATE, FILE_COL, KEY, MEASURES, ROW_COL, TEXT_CODES


def statement_schema(measures=MEASURES) -> T.StructType:
    """Declared schema of a raw statement export."""
    fields = [
        T.StructField(KEY, T.StringType(), True),
        T.StructField(DATE, T.DateType(), True),
        *[T.StructField(c, T.StringType(), True) for c in TEXT_CODES],
        *[T.StructField(m, T.DoubleType(), True) for m in measures],
    ]
    return T.StructType(fields)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the hidden ``_file``/``_row`` tie-break columns of a file scan."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def read_statements(spark: SparkSession, path: str, columns=None, limit: int | None = None,
                    clean_nan: bool = True, positions: bool = True) -> DataFrame:
    """Scan a statement export (Parquet) with the declared schema.

    ``columns`` selects measures (the key, date and text codes always come
    along); ``limit`` keeps any ``limit`` rows.  NaN in a measure becomes NULL.
    With ``positions`` the hidden tie-break columns are added.
    """
    schema = statement_schema()
    df = spark.read.schema(schema).parquet(path)
    measures = list(MEASURES) if columns is None else [c for c in columns if c in MEASURES]
    keep = [KEY, DATE, *TEXT_CODES]
    cols = [F.col(c) for c in keep]
    cols += [nan_to_null(m).alias(m) if clean_nan else F.col(m) for m in measures]
    if positions:
        cols += [F.col("_metadata.file_path").alias(FILE_COL),
                 F.col("_metadata.row_index").alias(ROW_COL)]
    out = df.select(*cols)
    if limit is not None:
        out = out.limit(int(limit))
    return out


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def statements_long(df: DataFrame, measures=None, extra=()) -> DataFrame:
    """One row per statement and measure: ``measure`` and ``value``.

    The identifying columns (key, date, text codes and ``extra``) repeat on
    each row.  This is a narrow projection (``inline`` of an array of
    structs), so it adds no shuffle.
    """
    measures = [m for m in (measures or MEASURES) if m in df.columns]
    ids = [c for c in (KEY, DATE, *TEXT_CODES, *extra) if c in df.columns]
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return df.select(*ids, F.inline(pairs))
