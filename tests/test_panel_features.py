"""Per-customer feature blocks on a small hand-built panel with worked expectations."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from panelforge.operators.entity import FeatureRecipe
from panelforge.spec import PanelSpec

SPEC = PanelSpec(entity="id", time="d", tiebreak=("pos",))

# (id, date, x): a null in the middle, a null last, a single row, an all-null history.
ROWS = [
    ("A", "2018-01-01", 1.0), ("A", "2018-01-31", None), ("A", "2018-03-04", 4.0), ("A", "2018-04-08", 10.0),
    ("B", "2018-01-15", 0.0), ("B", "2018-02-14", 5.0), ("B", "2018-03-20", None),
    ("C", "2018-02-01", 7.0),
    ("D", "2018-01-10", None), ("D", "2018-02-10", None),
]


def panel(spark, rows=ROWS, nan=False, shuffle=False):
    data = [(i, dt.date.fromisoformat(d), (float("nan") if (x is None and nan) else x), p)
            for p, (i, d, x) in enumerate(rows)]
    if shuffle:
        random.Random(7).shuffle(data)
    df = spark.createDataFrame(data, "id string, d date, x double, pos long")
    return df.withColumn("x", F.nanvl("x", F.lit(None).cast("double"))).repartition(3)


def recipe():
    r = FeatureRecipe(SPEC)
    r.add_stats(["x"], ("first", "last", "min", "max", "mean", "std"))
    r.add_last_minus(["x"], ("mean",))
    r.add_last_over(["x"], ("first",))
    r.add_null_counts(["x"])
    r.add_statement_count(13)
    r.add_gap_stats()
    r.add_rolling_gap_stats(2)
    r.add_recent_diff(["x"], 1)
    r.add_recent_mean(["x"], 2)
    for n in (1, 2, 3):
        r.add_recent_gap(n)
    return r


EXPECTED = {
    "fe_group_first_key_ID_x": {"A": 1, "B": 0, "C": 7, "D": None},
    "fe_group_last_key_ID_x": {"A": 10, "B": 5, "C": 7, "D": None},
    "fe_group_min_key_ID_x": {"A": 1, "B": 0, "C": 7, "D": None},
    "fe_group_max_key_ID_x": {"A": 10, "B": 5, "C": 7, "D": None},
    "fe_group_mean_key_ID_x": {"A": 5, "B": 2.5, "C": 7, "D": None},
    "fe_group_std_key_ID_x": {"A": 4.582576, "B": 3.535534, "C": None, "D": None},
    "fe_group_key_ID_lastmean_sub_x": {"A": 5, "B": 2.5, "C": 0, "D": None},
    "fe_group_key_ID_lastfirst_div_x": {"A": 10, "B": None, "C": 1, "D": None},
    "fe_nullCount_x": {"A": 1, "B": 1, "C": 0, "D": 2},
    "fe_transaction_num": {"A": 4, "B": 3, "C": 1, "D": 2},
    "fe_transaction_days_min": {"A": 30, "B": 30, "C": None, "D": 31},
    "fe_transaction_days_max": {"A": 35, "B": 34, "C": None, "D": 31},
    "fe_transaction_days_mean": {"A": 32.333333, "B": 32, "C": None, "D": 31},
    "fe_transaction_days_std": {"A": 2.516611, "B": 2.828427, "C": None, "D": None},
    "fe_transaction_days_rolling_2_mean": {"A": 32.25, "B": 32, "C": None, "D": None},
    "fe_recentDiff_interval_1_x": {"A": 6, "B": None, "C": None, "D": None},
    "fe_rollingMean_window_2_x": {"A": 7, "B": None, "C": None, "D": None},
    "fe_recentPayDiffBeforePay_recent_1": {"A": 35, "B": 34, "C": None, "D": 31},
    "fe_recentPayDiffBeforePay_recent_2": {"A": 32, "B": 30, "C": None, "D": None},
    "fe_recentPayDiffBeforePay_recent_3": {"A": 30, "B": None, "C": None, "D": None},
}


def check(rows):
    got = {r["id"]: r for r in rows}
    for feat, exp in EXPECTED.items():
        for ent, v in exp.items():
            val = got[ent][feat]
            if v is None:
                assert val is None, (feat, ent, val)
            else:
                assert val is not None and math.isclose(val, v, abs_tol=1e-6), (feat, ent, val, v)


@pytest.mark.parametrize("nan,shuffle", [(False, False), (True, False), (False, True), (True, True)])
def test_recipe_blocks(spark, nan, shuffle):
    check(recipe().transform(panel(spark, nan=nan, shuffle=shuffle)).collect())


def test_blocks_alone_equal_fused(spark):
    df = panel(spark)
    fused = {r["id"]: r.asDict() for r in recipe().transform(df).collect()}
    alone = FeatureRecipe(SPEC).add_rolling_gap_stats(2).transform(df).collect()
    for r in alone:
        for k, v in r.asDict().items():
            assert fused[r["id"]][k] == v


def test_full_flag_means_equal_length(spark):
    rows = [("E", (dt.date(2017, 1, 1) + dt.timedelta(days=30 * i)).isoformat(), 1.0) for i in range(14)]
    out = FeatureRecipe(SPEC).add_statement_count(13).transform(panel(spark, rows)).first()
    assert out["fe_transaction_num"] == 14 and out["fe_is_transaction_num_over_13"] == 0


def test_repeated_dates_in_hot_entity(spark):
    # one entity with many rows on few dates: gaps are zeros plus the date steps
    rows = [("H", "2018-01-01", 1.0)] * 7 + [("H", "2018-01-11", 2.0)] * 5 + [("H", "2018-01-31", 3.0)]
    df = panel(spark, rows)
    r = FeatureRecipe(SPEC).add_gap_stats().add_rolling_gap_stats(2).add_rolling_gap_stats(4)
    for n in (1, 2, 3):
        r.add_recent_gap(n)
    out = r.transform(df).first()
    gaps = [0] * 6 + [10] + [0] * 4 + [20]
    assert out["fe_transaction_days_max"] == 20 and out["fe_transaction_days_min"] == 0
    assert math.isclose(out["fe_transaction_days_mean"], sum(gaps) / len(gaps))
    for w in (2, 4):
        means = [sum(gaps[i:i + w]) / w for i in range(len(gaps) - w + 1)]
        mu = sum(means) / len(means)
        sd = math.sqrt(sum((m - mu) ** 2 for m in means) / (len(means) - 1))
        assert math.isclose(out[f"fe_transaction_days_rolling_{w}_mean"], mu, abs_tol=1e-9)
        assert math.isclose(out[f"fe_transaction_days_rolling_{w}_std"], sd, abs_tol=1e-9)
        assert out[f"fe_transaction_days_rolling_{w}_max"] == max(means)
    assert [out[f"fe_recentPayDiffBeforePay_recent_{n}"] for n in (1, 2, 3)] == [20, 0, 0]
