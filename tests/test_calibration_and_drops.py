"""Calibrated submissions against a brute-force fit, and scores without suspect columns."""

import numpy as np
import pytest

from panelforge.operators import learners
from panelforge.plans import blending, modeling


def fitted_by_brute_force(score, label, at):
    """The least-squares non-decreasing fit: the highest mean over starts of the lowest mean over ends."""
    x = np.unique(score)
    mean = lambda a, b: label[(score >= a) & (score <= b)].mean()
    fit = [max(min(mean(a, b) for b in x[x >= v]) for a in x[x <= v]) for v in x]
    return np.interp(at, x, fit)


def test_calibration(spark, tmp_path):
    """Made-up scores with ties; one run has no labelled score, one file is no submission of a run."""
    draw = np.random.default_rng(3)
    score, label = draw.integers(0, 25, 80) / 25, draw.integers(0, 2, 80)
    example = [(f"e{i}", s) for i, s in enumerate((0.1, 0.2, 0.3, 0.4))]
    tables = {
        "statement_labels": ([(f"c{i}", int(y)) for i, y in enumerate(label)] + [(f"e{i}", i % 2) for i in range(4)],
                             "customer_ID string, target int"),
        "oof_scores": ([("many", f"c{i}", float(s)) for i, s in enumerate(score)] + [("few", *e) for e in example] +
                       [("none", "unlabelled", 0.5)], "run_name string, customer_ID string, target double"),
        "prediction_files": ([(f"ensembles/{run}/submission.csv", f"t{i}", i / 100 - 0.1) for run in ("many", "few", "none")
                              for i in range(121)] + [("ensembles/many/submission.csv", "t0", -0.1),
                                                      ("ensembles/old/many/submission.csv", "t0", 0.5)],
                             "file_path string, customer_ID string, prediction double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = blending.calibrate_submissions(spark, str(tmp_path)).toPandas()
    assert got.groupby("run_name").size().to_dict() == {"many": 121, "few": 121, "none": 121}
    by = {run: rows.sort_values("prediction") for run, rows in got.groupby("run_name")}
    assert by["none"]["probability"].isna().all()
    at = by["many"]["prediction"].to_numpy()
    np.testing.assert_allclose(by["many"]["probability"], fitted_by_brute_force(score, label, at), atol=1e-9)
    few = np.interp(at, [0.1, 0.2, 0.3, 0.4], [0, 0.5, 0.5, 1])
    np.testing.assert_allclose(by["few"]["probability"], few, atol=1e-9)


def test_dropped_columns(spark, mid_dir):
    quick = learners.BoostedPreset(rounds=4, first_rounds=4, max_depth=3, step_size=0.1)
    got = {r["drop_set"]: r for r in modeling.compare_dropped_columns(spark, mid_dir, preset=quick).collect()}
    assert {name: r["feature_count"] for name, r in got.items()} == {"none": 925, "first": 915, "second": 897}
    for r in got.values():
        assert 0.5 < r["auc"] <= 1 and r["gain"] == pytest.approx(r["rank_score"] - got["none"]["rank_score"])
    assert got["none"]["gain"] == 0
