"""Order-dependent jobs against a pandas brute force over the odd-row tables."""

import numpy as np
import pandas as pd
import pytest

from panelforge.plans import features
from panelforge.spec import CATEGORICAL, CONTINUOUS, MEASURES


@pytest.fixture(scope="module")
def raw(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/train_statements.parquet")
    df["_pos"] = np.arange(len(df))
    for m in MEASURES:
        df[m] = df[m].astype(float)
    return df.sort_values(["customer_ID", "S_2", "_pos"], kind="stable")


def test_customer_stats(spark, odd_dir, raw):
    got = features.customer_stats(spark, odd_dir).toPandas().set_index(["customer_ID", "measure"]).sort_index()
    parts = []
    g = raw.groupby("customer_ID")
    for m in CONTINUOUS:
        s = g[m]
        parts.append(pd.DataFrame({"measure": m, "max": s.max(), "min": s.min(), "std": s.std(),
                                   "mean": s.mean(), "last": s.last()}))
    exp = pd.concat(parts).reset_index().set_index(["customer_ID", "measure"]).sort_index()
    assert len(got) == len(exp)
    assert np.allclose(got[exp.columns].to_numpy(float), exp.to_numpy(float), equal_nan=True, atol=1e-9)


def test_last_values_and_recent(spark, odd_dir, raw):
    g = raw.groupby("customer_ID")
    lv = features.last_values(spark, odd_dir).toPandas().set_index("customer_ID").sort_index()
    for c in CATEGORICAL:
        assert (lv[f"fe_group_last_key_ID_{c}"].astype(str) == g[c].last().reindex(lv.index).astype(str)).all()
    rd = features.recent_diff(spark, odd_dir).toPandas().set_index("customer_ID").sort_index()
    rm = features.recent_mean(spark, odd_dir).toPandas().set_index("customer_ID").sort_index()
    for c in CONTINUOUS:
        d = g[c].apply(lambda s: s.iloc[-1] - s.iloc[-2] if len(s) > 1 else np.nan)
        m = g[c].apply(lambda s: s.iloc[-2:].mean(skipna=False) if len(s) > 1 else np.nan)
        assert np.allclose(rd[f"fe_recentDiff_interval_1_{c}"].to_numpy(float), d.to_numpy(float), equal_nan=True)
        assert np.allclose(rm[f"fe_rollingMean_window_2_{c}"].to_numpy(float), m.to_numpy(float), equal_nan=True)


def test_latest_statement(spark, odd_dir, raw):
    got = features.latest_statement(spark, odd_dir).toPandas()
    last = raw.groupby("customer_ID").tail(1).set_index("customer_ID")
    got = got.set_index(["customer_ID", "measure"])
    for m in ["P_2", "D_39", "B_37"]:
        vals = got.xs(m, level="measure")["value"].reindex(last.index)
        assert np.allclose(vals.to_numpy(float), last[m].to_numpy(float), equal_nan=True)


def test_recipe_is_order_free(spark, small_dir):
    a = features.feature_recipe(spark, small_dir)
    b = features.recipe_long(features.recipe_wide(features.train_statements(spark, small_dir).repartition(5)))
    pa = a.toPandas().set_index(["customer_ID", "feature"]).sort_index()
    pb = b.toPandas().set_index(["customer_ID", "feature"]).sort_index()
    assert pa.index.equals(pb.index)
    # sums in another order may differ in the last bits only
    assert np.allclose(pa["value"].to_numpy(float), pb["value"].to_numpy(float), equal_nan=True, rtol=1e-9, atol=1e-9)
    assert (pa["text_value"].astype(str) == pb["text_value"].astype(str)).all()
