"""Encoders, scaling, blending and ranking metrics against worked values."""

import math

import pytest
from pyspark.sql import functions as F

from panelforge.operators import metrics
from panelforge.operators.blend import blend
from panelforge.operators.ranking import ranked_running, sample_keys, stratified_folds

ENC_ROWS = [("a", 1), ("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0), ("b", 1), ("c", 1), (None, 0), (None, 0)]


def test_blend(spark):
    preds = spark.createDataFrame(
        [("f1", "u", 0.1), ("f2", "u", 0.5), ("f3", "u", 0.9), ("f3", "u", 0.9), ("f1", "v", 0.2), ("f2", "v", 0.2),
         ("f4", "u", 0.7), ("f1", "x", 0.3)], "file_path string, customer_ID string, prediction double")
    weights = spark.createDataFrame([("f1", 0.3), ("f2", 0.3), ("f3", 0.4)], "file_path string, weight double")
    template = spark.createDataFrame([("u", 0.0), ("v", 0.0), ("w", 0.0)], "customer_ID string, prediction double")
    got = {r["customer_ID"]: r["prediction"] for r in blend(preds, weights, template).collect()}
    assert math.isclose(got["u"], 0.54) and got["v"] is None and got["w"] is None and "x" not in got


ORDERS = {
    "perfect": ([1, 1, 1, 1, 0, 0, 0, 0, 0, 0], 1.0, 50.806452, 1.0, 1.0, 1.0),
    "mixed": ([1, 1, 0, 1, 0, 0, 1, 0, 0, 0], 0.5, 30.806452, 0.606349, 0.553175, 0.833333),
    "reversed": ([0, 0, 0, 0, 0, 0, 1, 1, 1, 1], 0.0, -69.193548, -1.361905, -0.680952, 0.0),
}


@pytest.mark.parametrize("name", list(ORDERS))
@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_rank_metrics(spark, name, buckets):
    labels, v1, g, v2, v3, v5 = ORDERS[name]
    rows = [("r", i, lab, 1.0 - i / 10) for i, lab in enumerate(labels)]
    df = spark.createDataFrame(rows, "run string, id int, label int, score double").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", str(buckets))
    try:
        comp = metrics.rank_components(df, ["run"], "score", "label", "id").collect()[0]
        assert math.isclose(comp["G"], g, abs_tol=1e-5)
        assert math.isclose(comp["captured"] / comp["P"], v1)
        assert math.isclose(comp["G"] / comp["G_best"], v2, abs_tol=1e-6)
        assert math.isclose(comp["G_best"], comp["G_best_closed"], abs_tol=1e-9)
        c = metrics.rank_components(df, ["run"], "score", "label", "id")
        a = metrics.rank_score(c, ["run"]).first()["rank_score"]
        b = metrics.rank_score_closed_form(c, ["run"]).first()["rank_score"]
        assert math.isclose(a, v3, abs_tol=1e-6) and math.isclose(a, b, abs_tol=1e-9)
        auc = metrics.roc_auc(df, ["run"], "score", "label").first()["roc_auc"]
        assert math.isclose(auc, v5, abs_tol=1e-6)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_single_class_is_null(spark):
    df = spark.createDataFrame([("r", i, 1, float(i)) for i in range(4)], "run string, id int, label int, score double")
    c = metrics.rank_components(df, ["run"], "score", "label", "id")
    assert metrics.rank_score(c, ["run"]).first()["rank_score"] is None
    assert metrics.roc_auc(df, ["run"], "score", "label").first()["roc_auc"] is None


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("r", 1, 1, 0.5), ("r", 2, 0, 0.5)], "run string, id int, label int, score double")
    assert metrics.roc_auc(df, ["run"], "score", "label").first()["roc_auc"] == 0.5


def test_ranked_running_matches_brute_force(spark):
    # a third of the rows share one score: ties must still be ordered by key
    rows = [(i, 0.5 if i % 3 == 0 else (i * 37 % 101) / 101.0, i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, score double, w int")
    got = ranked_running(df, [F.col("score").desc(), F.col("id")], sums={"cw": F.col("w")}, buckets=5).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    exp, run = {}, 0
    for pos, r in enumerate(order, 1):
        run += r[2]
        exp[r[0]] = (pos, run)
    assert {r["id"]: (r["position"], r["cw"]) for r in got} == exp


def test_folds_and_sample(spark):
    rows = [(f"c{i:03d}", int(i % 10 < 3)) for i in range(103)]
    df = spark.createDataFrame(rows, "customer_ID string, target int")
    folds = stratified_folds(df, "customer_ID", "target", 5, 0).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["target"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = stratified_folds(df.repartition(7).orderBy(F.rand(3)), "customer_ID", "target", 5, 0).collect()
    assert {r["customer_ID"]: r["fold"] for r in folds} == {r["customer_ID"]: r["fold"] for r in again}
    drawn = sample_keys(df, "customer_ID", 0.3, 0).collect()
    assert len(drawn) == round(0.3 * 103)
    drawn2 = sample_keys(df.repartition(5), "customer_ID", 0.3, 0).collect()
    assert sorted(r[0] for r in drawn) == sorted(r[0] for r in drawn2)


def test_null_group_keeps_its_rows(spark):
    rows = [(None, i, float(i)) for i in range(5)] + [("g", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "grp string, id int, score double")
    got = ranked_running(df, [F.col("score").desc(), F.col("id")], partition_cols=["grp"]).collect()
    assert len(got) == 8
    assert sorted(r["position"] for r in got if r["grp"] is None) == [1, 2, 3, 4, 5]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from panelforge.operators.quantiles import entity_quantile, exact_quantiles
    rng = np.random.default_rng(1)
    # groups "hot" and "vast" hold most rows and a heavily repeated value; "one" has a single value
    hot = [("hot", i, float(v)) for i, v in enumerate(np.where(rng.random(400) < 0.4, 1.0, rng.normal(size=400)))]
    vast = [("vast", i, float(v)) for i, v in enumerate(np.where(rng.random(30_000) < 0.3, 0.7, rng.exponential(size=30_000)))]
    rows = hot + vast + [("vast", 1, None), ("vast", 2, float("nan")), ("none", 3, None), (None, 4, 2.0), ("one", 1000, 3.0), ("few", 1001, 1.0), ("few", 1002, 4.0), ("few", 1003, None)]
    df = spark.createDataFrame(rows, "g string, pos long, x double")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = {r["g"]: (r["q25"], r["q50"], r["q75"])
               for r in exact_quantiles(df, ["x", "pos"], (0.25, 0.5, 0.75), by=["g"]).where("column_name = 'x'").collect()}
        upper = dict(entity_quantile(df, "g", ["x"], 0.75, "q_{}", rows_held=300).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(got) == {"hot", "vast", "one", "few", None} and set(upper) == {*got, "none"} and upper["none"] is None
    for g in got:
        vals = np.array([r[2] for r in rows if r[0] == g and r[2] is not None and r[2] == r[2]])
        exp = np.quantile(vals, [0.25, 0.5, 0.75])
        assert np.allclose(got[g], exp, atol=1e-12), (g, got[g], exp)
        assert np.isclose(upper[g], exp[2], atol=1e-12)


def test_fold_table_covers_labelled_customers_once(spark, small_dir):
    from panelforge.plans import modeling
    from panelforge.session import new_run_dir

    table = modeling._fold_training_rows(spark, small_dir, new_run_dir(spark, "fold-table-test"))
    assert table.columns[-2:] == ["target", "fold"]
    labels = spark.read.parquet(f"{small_dir}/statement_labels.parquet").select("customer_ID")
    keys = spark.read.parquet(f"{small_dir}/train_statements.parquet").select("customer_ID").distinct()
    expected = sorted(r[0] for r in keys.join(labels, "customer_ID").collect())
    rows = table.select("customer_ID", "target", "fold").collect()
    assert sorted(r["customer_ID"] for r in rows) == expected
    for label in (0, 1):
        sizes = [sum(1 for r in rows if r["target"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
