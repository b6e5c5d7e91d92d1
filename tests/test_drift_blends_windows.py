"""Distribution drift, blend search and recipes with long windows, against brute force."""

import numpy as np
import pandas as pd
import pytest

from panelforge.operators.profile import distribution_drift
from panelforge.plans import features, scoring
from panelforge.spec import CONTINUOUS


def test_drift_of_small_tables(spark):
    schema = "x double, y double, z double"
    a = spark.createDataFrame([(1.0, None, 0.0), (2.0, None, float("nan")), (3.0, 1.0, 0.0)], schema)
    b = spark.createDataFrame([(2.0, None, -0.0), (3.0, None, 5.0), (4.0, None, 5.0), (None, None, 0.0)], schema)
    got = {r["column_name"]: tuple(r)[1:] for r in distribution_drift(a, b, ["x", "y", "z"]).collect()}
    assert got["x"] == (3, 3, 0.0, 0.25, pytest.approx(1 / 3))
    assert got["y"] == (1, 0, pytest.approx(2 / 3), 1.0, None)
    assert got["z"] == (2, 4, pytest.approx(1 / 3), 0.0, 0.5)
    swapped = {r["column_name"]: r["ks_distance"] for r in distribution_drift(b, a, ["x", "y", "z"]).collect()}
    assert swapped == {c: v[-1] for c, v in got.items()}
    assert [r["ks_distance"] for r in distribution_drift(a.limit(0), a, ["x"]).collect()] == [None]


def _rank_score(score, label, key):
    order = np.lexsort((key, -score))
    y = label[order]
    weight = np.where(y == 1, 1, 20)
    upto, found = np.cumsum(weight), np.cumsum(y)

    def gini(y):
        w = np.where(y == 1, 1, 20)
        return (w * (np.cumsum(y) / y.sum() - np.cumsum(w) / w.sum())).sum()

    return (y[upto <= int(0.04 * weight.sum())].sum() / found[-1] + gini(y) / gini(np.sort(y)[::-1])) / 2


def test_blends_equal_separate_scores(spark, mid_dir):
    got = {tuple(r)[:3]: r["rank_score"] for r in scoring.search_blend_weights(spark, mid_dir).collect()}
    assert len(got) == 66 and all(sum(w) == 10 for w in got)
    scores = pd.read_parquet(f"{mid_dir}/oof_scores.parquet").drop_duplicates(["customer_ID", "run_name"])
    wide = scores.pivot(index="customer_ID", columns="run_name", values="target")[list(scoring.BLEND_RUNS)].dropna()
    rows = wide.join(pd.read_parquet(f"{mid_dir}/statement_labels.parquet").set_index("customer_ID"), how="inner")
    x, y = rows[list(scoring.BLEND_RUNS)].to_numpy(), rows["target"].to_numpy()
    key = np.argsort(np.argsort(rows.index.to_numpy().astype(str)))
    for weights, score in got.items():
        assert score == pytest.approx(_rank_score(np.round(x @ np.array(weights) / 10, 9), y, key), abs=1e-9)


def test_long_windows_equal_brute_force(spark, small_dir):
    got = features.custom_feature_recipe(spark, small_dir).toPandas()
    table = got.pivot(index="customer_ID", columns="feature", values="value")
    assert len(got) == table.size and table.shape[1] == 6 * len(CONTINUOUS) + 2 * 4 + 12
    rows = pd.read_parquet(f"{small_dir}/train_statements.parquet")
    rows["S_2"] = pd.to_datetime(rows["S_2"])
    for customer, own in rows.groupby("customer_ID"):
        own = own.sort_values("S_2", kind="stable")
        x, gaps = own["P_2"].to_numpy(), own["S_2"].diff().dt.days.to_numpy()[1:]
        want = {}
        for n in (3, 6, 12):
            want[f"fe_recentDiff_interval_{n}_P_2"] = x[-1] - x[-1 - n] if len(x) > n else np.nan
            want[f"fe_rollingMean_window_{n}_P_2"] = x[-n:].mean() if len(x) >= n else np.nan
        for n in range(1, 13):
            want[f"fe_recentPayDiffBeforePay_recent_{n}"] = gaps[-n] if len(gaps) >= n else np.nan
        for w in (6, 12):
            means = pd.Series(gaps).rolling(w).mean().dropna()
            for stat in ("max", "min", "mean", "std"):
                want[f"fe_transaction_days_rolling_{w}_{stat}"] = getattr(means, stat)()
        assert table.loc[customer, list(want)].to_numpy(float) == pytest.approx(np.array(list(want.values())), abs=1e-6, nan_ok=True)
