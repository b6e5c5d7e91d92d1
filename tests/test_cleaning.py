"""Quantiser, text codes, storage types and validation on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from panelforge.functions.columns import quantize
from panelforge.operators import cleaning


@pytest.mark.parametrize("x,offset,step,code", [
    (0.005, 0.0, 1 / 34, 0), (0.0301, 0.0, 1 / 34, 1), (0.3, 0.0, 1 / 10, 3), (-0.1, 5 / 48, 1 / 48, 0),
    (-1.0, 1.0, 1.0, 0), (None, 0.0, 1.0, -1), (-0.5, 0.0, 1.0, -1), (4.5, 0.0, 1 / 34, 153),
    (float("nan"), 0.0, 1.0, -1),
])
def test_quantize(spark, x, offset, step, code):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(quantize("x", step=step, offset=offset).alias("c")).first()["c"] == code


def test_quantize_keeps_missing_when_asked(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(quantize("x", step=1.0, missing=None).alias("c")).first()["c"] is None


def test_text_codes_and_failure(spark):
    ok = spark.createDataFrame([("CR", None), ("XL", "U"), ("CO", "-1")], "D_63 string, D_64 string")
    got = [tuple(r) for r in cleaning.map_text_codes(ok).collect()]
    assert got == [(1, 1), (6, 5), (4, 3)]
    # a code with a trailing space is unknown and must fail the job
    bad = spark.createDataFrame([("CR ", "O")], "D_63 string, D_64 string")
    with pytest.raises(Exception, match="unmapped value in D_63"):
        cleaning.map_text_codes(bad).collect()


def test_storage_types():
    from pyspark.sql import types as T
    assert cleaning.storage_type(T.IntegerType(), -1, 126) == "tinyint"
    assert cleaning.storage_type(T.IntegerType(), -1, 127) == "smallint"
    assert cleaning.storage_type(T.IntegerType(), -128, 5) == "smallint"
    assert cleaning.storage_type(T.IntegerType(), 0, 40000) == "int"
    assert cleaning.storage_type(T.DoubleType(), 0.0, 1.0) == "float"


def test_validation_reasons(spark):
    good = "a" * 64
    rows = [(good, "CR", "O"), (good.upper(), "CR", "O"), (good[:-1], "CR", None), (good, "cr", "O"),
            (good, "CO", "X"), (good, None, None)]
    df = spark.createDataFrame(rows, "customer_ID string, D_63 string, D_64 string")
    got = [r["reason"] for r in df.select(cleaning.validation_reason().alias("reason")).collect()]
    assert got == [None, "bad_id", "bad_id", "bad_code", "bad_code", "bad_code"]


def test_duplicate_keys_nan_equal(spark):
    rows = [("a", 1, float("nan")), ("a", 1, float("nan")), ("a", 1, 2.0), ("b", 1, None), ("b", 1, None), ("c", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {r["k"]: (r["row_count"], r["distinct_rows"]) for r in cleaning.duplicate_keys(df, ["k", "t"], ["k", "t", "v"]).collect()}
    assert got == {"a": (3, 2), "b": (2, 1)}


def test_denoise_uses_preset(spark):
    df = spark.createDataFrame([(0.5 / 34 + 3 / 34, -5 / 48 + 0.001, 0.2)], "D_39 double, D_59 double, P_2 double")
    row = cleaning.denoise(df).first()
    assert row["D_39"] == 3 and row["D_59"] == 0 and row["P_2"] == 0.2
