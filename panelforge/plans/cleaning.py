"""Jobs that scan, clean, code, validate, filter and reshape statement panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import nan_to_null, quantize
from panelforge.operators import cleaning
from panelforge.operators.ranking import sample_keys
from panelforge.session import new_run_dir, stored
from panelforge.sources import stores
from panelforge.sources.statements import read_statements, statement_schema, statements_long
from panelforge.spec import (D63_CODES, D64_CODES, DATE, FILE_COL, KEY, MEASURES, ROW_COL, TEXT_CODES,
                             StatementTables)

SPLITS = ("train", "test")


def _path(data_dir, table):
    return StatementTables(data_dir).path(table)


def _labels(spark, data_dir) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "statement_labels")).select(KEY, F.col("target").cast("int"))


def statement_scan(spark: SparkSession, data_dir: str, columns=None, limit: int | None = None) -> DataFrame:
    """A statement export read with its declared schema, in long form."""
    df = read_statements(spark, _path(data_dir, "train_statements"), columns=columns, limit=limit,
                         positions=False)
    return statements_long(df, columns or MEASURES)


def column_roles(spark: SparkSession, data_dir: str, drop=()) -> DataFrame:
    """Role (key, date, categorical, continuous) and family of every column."""
    cols = spark.read.parquet(_path(data_dir, "train_statements")).columns
    return cleaning.column_roles(spark, cols, drop=drop)


def quantize_measure(spark: SparkSession, data_dir: str, column: str = "D_39", step: float = 1 / 34,
                     offset: float = 0.0) -> DataFrame:
    """The integer code under the noise of one blurred measure, per statement."""
    df = read_statements(spark, _path(data_dir, "train_statements"), columns=[column], positions=False)
    return df.select(KEY, DATE, F.col(column).alias("value"),
                     quantize(column, step=step, offset=offset).alias("code"))


def coded_long(df: DataFrame, extra=()) -> DataFrame:
    """Prepared panel in long form: ``code`` for coded measures, ``value`` for the rest."""
    coded = cleaning.denoise_columns(df.columns)
    items = []
    for m in MEASURES:
        if m not in df.columns:
            continue
        if m in coded:
            items.append(F.struct(F.lit(m).alias("measure"), F.col(m).cast("int").alias("code"),
                                  F.lit(None).cast("double").alias("value")))
        else:
            items.append(F.struct(F.lit(m).alias("measure"), F.lit(None).cast("int").alias("code"),
                                  F.col(m).cast("double").alias("value")))
    ids = [*extra, KEY, DATE, *[c for c in TEXT_CODES if c in df.columns]]
    return df.select(*ids, F.inline(F.array(*items)))


def prepared(df: DataFrame) -> DataFrame:
    """Blurred measures to codes and text codes to numbers (unmapped values fail)."""
    return cleaning.map_text_codes(cleaning.denoise(df))


def denoise_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blurred measure replaced by its code and the text codes by numbers, long form."""
    df = read_statements(spark, _path(data_dir, "train_statements"), positions=False)
    return coded_long(prepared(df))


def map_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """D_63 and D_64 as fixed integer codes; an unknown value fails the job."""
    df = spark.read.schema(statement_schema()).parquet(_path(data_dir, "train_statements"))
    return cleaning.map_text_codes(df.select(KEY, DATE, *TEXT_CODES))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest storage type per numeric column of the coded panel."""
    df = prepared(read_statements(spark, _path(data_dir, "train_statements"), positions=False))
    return cleaning.narrow_types(df, [*MEASURES, *TEXT_CODES])


def range_filter_statements(spark: SparkSession, data_dir: str, column: str = "D_39", lower: float | None = 0.0,
                            upper: float | None = 0.5, lower_inclusive: bool = True,
                            upper_inclusive: bool = False) -> DataFrame:
    """Statements whose value of one measure lies in a range, in long form."""
    df = read_statements(spark, _path(data_dir, "train_statements"), positions=False)
    x = F.col(column)
    cond = x.isNotNull()
    if lower is not None:
        cond = cond & ((x >= lower) if lower_inclusive else (x > lower))
    if upper is not None:
        cond = cond & ((x <= upper) if upper_inclusive else (x < upper))
    return statements_long(df.where(cond))


def sample_customers(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Whole histories of a seeded sample of round(fraction * n) labelled customers."""
    drawn = sample_keys(_labels(spark, data_dir), KEY, fraction, seed)
    df = read_statements(spark, _path(data_dir, "train_statements"), positions=False)
    return statements_long(df.join(drawn, KEY, "left_semi"))


def holdout_first_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` customers in file order are 'test', all others 'train'."""
    df = read_statements(spark, _path(data_dir, "train_statements"), columns=[])
    firsts = df.groupBy(KEY).agg(F.min(F.struct(FILE_COL, ROW_COL)).alias("__first"))
    head = firsts.orderBy("__first").limit(n).select(KEY, F.lit("test").alias("__h"))
    return (firsts.join(head, KEY, "left")
                  .select(KEY, F.coalesce("__h", F.lit("train")).alias("holdout")))


def restrict_to_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of customers listed in the labels, in long form."""
    df = read_statements(spark, _path(data_dir, "train_statements"), positions=False)
    return statements_long(df.join(_labels(spark, data_dir).select(KEY), KEY, "left_semi"))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement with its customer's label (NULL when unlabelled), long form."""
    df = read_statements(spark, _path(data_dir, "train_statements"), positions=False)
    return statements_long(df.join(_labels(spark, data_dir), KEY, "left"), extra=("target",))


def union_train_test_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training statements stacked over test statements, by column name."""
    train = attach_labels(spark, data_dir)
    test = statements_long(read_statements(spark, _path(data_dir, "test_statements"), positions=False))
    return train.unionByName(test, allowMissingColumns=True)


def distinct_test_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct test customer ids, written as the id list of the scoring job."""
    ids = spark.read.schema(statement_schema()).parquet(_path(data_dir, "test_statements")).select(KEY).distinct()
    out = out_dir or new_run_dir(spark, "distinct_test_customers")
    ids.write.mode("errorifexists").parquet(f"{out}/test_ids")
    return spark.read.parquet(f"{out}/test_ids")


def _write_stores(statements: DataFrame, path: str) -> tuple[DataFrame, dict[str, str]]:
    """The prepared panel and the paths of its family stores.

    The statements are read and coded once, into a table from which each store takes its columns; a code without a
    number fails there, before any store is written.
    """
    panel = stored(prepared(statements), "prepared-panel")
    return panel, stores.write_family_stores(panel, path)


def _split(spark, data_dir, split):
    return read_statements(spark, _path(data_dir, f"{split}_statements"))


def family_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten family stores (two splits x five families) and report their shape."""
    out = out_dir or new_run_dir(spark, "family_store")
    rows = []
    for split in SPLITS:
        _, paths = _write_stores(_split(spark, data_dir, split), f"{out}/{split}")
        for fam, path in paths.items():
            written = spark.read.parquet(path)
            visible = [c for c in written.columns if c not in (FILE_COL, ROW_COL)]
            rows.append((split, fam, written.count(), len(visible)))
    return spark.createDataFrame(rows, "split string, family string, row_count bigint, column_count int")


def join_families(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejoin the five training family stores into the prepared panel, long form."""
    out = out_dir or new_run_dir(spark, "join_families")
    _, paths = _write_stores(_split(spark, data_dir, "train"), f"{out}/train")
    joined = stores.join_families(stores.read_family_stores(spark, paths))
    return coded_long(joined)


def prepare_statement_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw exports to coded family stores per split plus the test id list.

    Returns the prepared rows of both splits in long form with their split.
    An unmapped D_63 or D_64 value fails the job before anything is written.
    """
    out = out_dir or new_run_dir(spark, "prepare_statement_stores")
    return store_statements({split: _split(spark, data_dir, split) for split in SPLITS}, out)


def store_statements(statements: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the family stores of each split and the test ids under ``out``; the prepared rows in long form."""
    parts = []
    for split, rows in statements.items():
        panel, _ = _write_stores(rows, f"{out}/{split}")
        parts.append(coded_long(panel.withColumn("split", F.lit(split)), extra=("split",)))
        if split == "test":
            panel.select(KEY).distinct().write.mode("errorifexists").parquet(f"{out}/test_ids")
    return reduce(DataFrame.unionByName, parts)


def statement_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking the id format or the code lists, written to a quarantine table; the others go to the family stores."""
    out = out_dir or new_run_dir(spark, "statement_validation")
    bad = []
    for split in SPLITS:
        df = spark.read.schema(statement_schema()).parquet(_path(data_dir, f"{split}_statements"))
        _, quarantined = cleaning.split_valid(df)
        bad.append(quarantined.select(F.lit(split).alias("split"), KEY, DATE, "reason"))
    q = bad[0].unionByName(bad[1])
    q.write.mode("errorifexists").parquet(f"{out}/quarantine")
    store_statements({split: valid_statements(spark, data_dir, split) for split in SPLITS}, out)
    return spark.read.parquet(f"{out}/quarantine")


def valid_statements(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Rows of one split that pass validation, with file positions, ready to prepare."""
    df = read_statements(spark, _path(data_dir, f"{split}_statements"), clean_nan=False)
    good, _ = cleaning.split_valid(df)
    return good.select(*[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in good.columns])


def validate_statement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement keys held by more than one row, with how many distinct rows they hold."""
    parts = []
    for split in SPLITS:
        df = spark.read.schema(statement_schema()).parquet(_path(data_dir, f"{split}_statements"))
        dup = cleaning.duplicate_keys(df, [KEY, DATE], df.columns)
        parts.append(dup.select(F.lit(split).alias("split"), KEY, DATE, "row_count", "distinct_rows"))
    return parts[0].unionByName(parts[1])


# --- reference SQL (DuckDB) ------------------------------------------------

def _v(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _long(ids: str, table: str, where: str = "TRUE", measures=MEASURES) -> str:
    items = ", ".join(f"{{'measure': '{m}', 'value': {_v(m)}}}" for m in measures)
    return f"SELECT {ids}, unnest([{items}], recursive := true) FROM {table} WHERE {where}"


STATEMENT_SCAN_SQL = _long("customer_ID, S_2, D_63, D_64", "train_statements")

RANGE_FILTER_STATEMENTS_SQL = _long("customer_ID, S_2, D_63, D_64", "train_statements",
                                    "D_39 >= 0.0 AND D_39 < 0.5 AND NOT isnan(D_39)")

RESTRICT_TO_LABELLED_SQL = _long(
    "customer_ID, S_2, D_63, D_64", "train_statements",
    "customer_ID IN (SELECT customer_ID FROM statement_labels)")

ATTACH_LABELS_SQL = _long(
    "s.customer_ID, S_2, D_63, D_64, CAST(l.target AS INTEGER) AS target",
    "train_statements s LEFT JOIN statement_labels l ON s.customer_ID = l.customer_ID")

UNION_TRAIN_TEST_PANEL_SQL = (
    ATTACH_LABELS_SQL + " UNION ALL "
    + _long("customer_ID, S_2, D_63, D_64, CAST(NULL AS INTEGER) AS target", "test_statements"))

QUANTIZE_MEASURE_SQL = """
SELECT customer_ID, S_2, (CASE WHEN isnan(D_39) THEN NULL ELSE D_39 END) AS value,
       coalesce(CAST(floor(((CASE WHEN isnan(D_39) THEN NULL ELSE D_39 END) + 0.0) / (1.0 / 34) + 0.000001)
                AS INTEGER), -1) AS code
FROM train_statements
"""

_D63 = "CASE D_63 " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in D63_CODES.items()) + " END"
_D64 = ("CASE WHEN D_64 IS NULL THEN 1 " + " ".join(f"WHEN D_64 = '{k}' THEN {v}" for k, v in D64_CODES.items())
        + " END")

MAP_CATEGORY_CODES_SQL = (
    f"SELECT customer_ID, S_2, CAST({_D63} AS INTEGER) AS D_63, CAST({_D64} AS INTEGER) AS D_64 "
    "FROM train_statements")


def _coded_items():
    coded = cleaning.denoise_columns(MEASURES)
    items = []
    for m in MEASURES:
        if m in coded:
            d, k = coded[m]
            code = f"coalesce(CAST(floor(({_v(m)} + {k}.0 / {d}) * {d} + 0.000001) AS INTEGER), -1)"
            items.append(f"{{'measure': '{m}', 'code': {code}, 'value': CAST(NULL AS DOUBLE)}}")
        else:
            items.append(f"{{'measure': '{m}', 'code': CAST(NULL AS INTEGER), 'value': {_v(m)}}}")
    return ", ".join(items)


def _denoise_sql(table: str, split: str | None = None) -> str:
    head = f"'{split}' AS split, " if split else ""
    return (f"SELECT {head}customer_ID, S_2, CAST({_D63} AS INTEGER) AS D_63, CAST({_D64} AS INTEGER) AS D_64, "
            f"unnest([{_coded_items()}], recursive := true) FROM {table}")


DENOISE_STATEMENTS_SQL = _denoise_sql("train_statements")
JOIN_FAMILIES_SQL = DENOISE_STATEMENTS_SQL
PREPARE_STATEMENT_STORES_SQL = (_denoise_sql("train_statements", "train") + " UNION ALL "
                                + _denoise_sql("test_statements", "test"))

DISTINCT_TEST_CUSTOMERS_SQL = "SELECT DISTINCT customer_ID FROM test_statements"

_REASON = ("CASE WHEN customer_ID IS NULL OR NOT regexp_full_match(customer_ID, '[0-9a-f]{64}') THEN 'bad_id' "
           "WHEN D_63 IS NULL OR D_63 NOT IN ('CR', 'XZ', 'XM', 'CO', 'CL', 'XL') "
           "OR (D_64 IS NOT NULL AND D_64 NOT IN ('O', '-1', 'R', 'U')) THEN 'bad_code' END")

STATEMENT_VALIDATION_SQL = (
    f"SELECT * FROM (SELECT 'train' AS split, customer_ID, S_2, {_REASON} AS reason FROM train_statements "
    f"UNION ALL SELECT 'test' AS split, customer_ID, S_2, {_REASON} AS reason FROM test_statements) "
    "WHERE reason IS NOT NULL")


def _keys_sql(table: str, split: str) -> str:
    return (f"SELECT '{split}' AS split, a.customer_ID, a.S_2, CAST(a.n AS BIGINT) AS row_count, "
            "CAST(b.d AS BIGINT) AS distinct_rows FROM "
            f"(SELECT customer_ID, S_2, count(*) AS n FROM {table} GROUP BY ALL HAVING count(*) > 1) a JOIN "
            f"(SELECT customer_ID, S_2, count(*) AS d FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL) b "
            "ON a.customer_ID = b.customer_ID AND a.S_2 = b.S_2")


VALIDATE_STATEMENT_KEYS_SQL = (_keys_sql("train_statements", "train") + " UNION ALL "
                               + _keys_sql("test_statements", "test"))
