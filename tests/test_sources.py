"""Sources and sinks: declared-schema scans, CSV round trips, prediction folders, family stores."""

import os

from pyspark.sql import functions as F

from panelforge.sources import stores
from panelforge.sources.statements import read_statements, statements_long
from panelforge.spec import MEASURES


def test_scan_positions_and_nan(spark, small_dir):
    df = read_statements(spark, os.path.join(small_dir, "train_statements.parquet"))
    assert df.columns[:4] == ["customer_ID", "S_2", "D_63", "D_64"]
    assert {"_file", "_row"} <= set(df.columns)
    assert df.where(F.isnan("P_2")).count() == 0
    rows = df.count()
    assert df.select("_row").distinct().count() == rows
    long = statements_long(df, MEASURES)
    assert long.count() == rows * len(MEASURES)


def test_scan_columns_and_limit(spark, small_dir):
    df = read_statements(spark, os.path.join(small_dir, "train_statements.parquet"), columns=["P_2"], limit=5,
                         positions=False)
    assert df.columns == ["customer_ID", "S_2", "D_63", "D_64", "P_2"] and df.count() == 5


def test_family_stores_rejoin_without_multiplying(spark, tmp_path):
    # two rows share a (customer, date) key; the rejoin must keep exactly two
    rows = [("c1", "2018-01-01", 1.0, 2.0, "f", 0), ("c1", "2018-01-01", 3.0, 4.0, "f", 1),
            ("c2", "2018-02-01", 5.0, None, "f", 2)]
    df = spark.createDataFrame(rows, "customer_ID string, S_2 string, B_1 double, P_2 double, _file string, _row long")
    paths = stores.write_family_stores(df, str(tmp_path / "stores"), families=("B", "P"))
    joined = stores.join_families(stores.read_family_stores(spark, paths))
    got = sorted((r["customer_ID"], r["B_1"], r["P_2"]) for r in joined.collect())
    assert got == [("c1", 1.0, 2.0), ("c1", 3.0, 4.0), ("c2", 5.0, None)]
