"""Monthly peers, quartiles of month ranges and scores of stages refitted per fold, against brute force."""

import json

import numpy as np
import pandas as pd
import pytest

from panelforge.operators import learners
from panelforge.plans import features, modeling, profiling
from panelforge.spec import CONTINUOUS, MEASURES


def test_peer_ratios(spark, small_dir):
    got = features.monthly_peer_ratios(spark, small_dir).toPandas().set_index(["customer_ID", "measure"]).sort_index()
    rows = pd.read_parquet(f"{small_dir}/train_statements.parquet")
    peers = rows.groupby(pd.to_datetime(rows["S_2"]).dt.strftime("%Y%m"))[CONTINUOUS].transform("mean")
    ratios = rows[CONTINUOUS] / peers.where(peers != 0)
    ratios[["customer_ID", "S_2"]] = rows[["customer_ID", "S_2"]]
    by = ratios.sort_values("S_2", kind="stable").groupby("customer_ID")[CONTINUOUS]
    for name, want in (("last", by.last()), ("mean", by.mean())):
        want = want.rename_axis(columns="measure").stack(future_stack=True).sort_index()
        assert got.index.equals(want.index)
        np.testing.assert_allclose(got[name].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-12)


def test_quartiles_of_month_ranges(spark, mid_dir):
    got = profiling.quartiles_by_month_range(spark, mid_dir).toPandas()
    panel = pd.concat(pd.read_parquet(f"{mid_dir}/{t}_statements.parquet") for t in ("train", "test"))
    month = pd.to_datetime(panel["S_2"]).dt.strftime("%Y%m").to_numpy()
    months = len(set(month))
    assert len(got) == len(MEASURES) * months * (months + 1) // 2
    assert not got.duplicated(["column_name", "first_month", "last_month"]).any()
    values = {c: panel[c].to_numpy(float) for c in MEASURES}
    for r in got.itertuples():
        inside = (month >= r.first_month) & (month <= r.last_month)
        x = values[r.column_name][inside]
        x = np.sort(x[~np.isnan(x)])
        assert (r.row_count, r.value_count) == (inside.sum(), len(x))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not len(x):
                assert np.isnan(v)
                continue
            below, upto = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert below < upto and below / len(x) <= q + 0.01 and upto / len(x) >= q - 0.01


def test_stages_refitted_per_fold(spark, mid_dir, tmp_path):
    quick = learners.BoostedPreset(rounds=4, first_rounds=4, max_depth=3, step_size=0.1)
    got = modeling.refit_per_fold_scores(spark, mid_dir, preset=quick, n_select=300, out_dir=f"{tmp_path}/run").toPandas()
    labels = pd.read_parquet(f"{mid_dir}/statement_labels.parquet").set_index("customer_ID")["target"]
    rows = pd.read_parquet(f"{mid_dir}/train_statements.parquet").sort_values("S_2", kind="stable")
    last = rows.groupby("customer_ID")[["D_63", "D_64"]].last()  # the latest value that is present
    got = got.set_index("customer_ID").join(last).join(labels.rename("label"))
    assert set(got.index) == set(labels.index) & set(last.index) and got.index.is_unique
    assert got["target"].between(0, 1).all()
    for fold, own in got.groupby("fold"):
        others = got[got["fold"] != fold]
        for c in ("D_63", "D_64"):
            by = others.groupby(c)["label"].agg(["size", "mean"])
            weight = 1 / (1 + np.exp(-(by["size"] - 3) / 0.25))
            want = own[c].map(weight * by["mean"] + (1 - weight) * others["label"].mean())
            np.testing.assert_allclose(own[f"fe_tar_enc_smoothing_{c}"].to_numpy(float), want.to_numpy(float), rtol=1e-9)
        stages = modeling.TrainingStages.load(spark, f"{tmp_path}/run/folds/{fold}/stages")
        assert stages.embeddings.stages
    report = json.loads(spark.read.text(f"{tmp_path}/run/scores").first()[0])
    assert set(report["folds"]) == {"0", "1", "2", "3", "4", "None"} and 0.5 < report["auc"] <= 1
