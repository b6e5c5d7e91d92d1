"""Reasons, histories and ensembles of default scores, against brute force and the scores they stand for."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelforge.operators import learners
from panelforge.operators.reasons import contributions, model_leaves, reasons
from panelforge.plans import features, modeling

QUICK = learners.BoostedPreset(rounds=4, first_rounds=4, max_depth=3, step_size=0.1)


def brute_force(nodes, counts, x, known, node=0):
    """A tree's value with only the features ``known``: both branches of any other split, by training rows."""
    n = nodes[node]
    if n["leftChild"] < 0:
        return n["prediction"]
    left, right = n["leftChild"], n["rightChild"]
    f = n["split"]["featureIndex"]
    if f in known:
        return brute_force(nodes, counts, x, known, left if x[f] <= n["split"]["leftCategoriesOrThreshold"][0] else right)
    share = counts[left] / counts[node]
    return share * brute_force(nodes, counts, x, known, left) + (1 - share) * brute_force(nodes, counts, x, known, right)


def rows_per_node(nodes, rows):
    counts = dict.fromkeys(nodes, 0)
    for x in rows:
        node = 0
        while True:
            counts[node] += 1
            n = nodes[node]
            if n["leftChild"] < 0:
                break
            below = x[n["split"]["featureIndex"]] <= n["split"]["leftCategoriesOrThreshold"][0]
            node = n["leftChild"] if below else n["rightChild"]
    return counts


def test_contributions_equal_shapley_values_by_definition(spark, tmp_path):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 6, (200, 5)).astype(float)
    y = ((x[:, 0] > 2) ^ (x[:, 1] > 3) | (x[:, 2] * x[:, 0] > 12)).astype(int)
    table = spark.createDataFrame(pd.DataFrame(x, columns=list("edcba")).assign(id=range(200), target=y))
    data = learners.assemble(table, list("edcba"), keep=["id", "target"]).withColumn("weight", F.lit(1.0)).cache()
    model = replace(QUICK, max_depth=4).estimator(3, 200, "target").fit(data)
    model.write().save(f"{tmp_path}/model")
    trees = model_leaves(model, f"{tmp_path}/model", data)
    got, log_odds = contributions(trees, x)
    few, _ = contributions(trees, x[:7])  # takes the way for small batches
    np.testing.assert_array_equal(few, got[:7])

    nodes = [{r["id"]: r for r in tree} for tree in (
        learners.tree_nodes(spark, f"{tmp_path}/model").where(F.col("tree") == t).collect() for t in range(3))]
    counts = [rows_per_node(tree, x) for tree in nodes]

    def value(row, known):
        return sum(2 * w * brute_force(t, c, row, known) for w, t, c in zip(model.treeWeights, nodes, counts))

    for i in range(0, 200, 20):
        for f in range(5):
            others = [g for g in range(5) if g != f]
            want = sum(math.factorial(n) * math.factorial(4 - n) / math.factorial(5) * (value(x[i], {*s, f}) - value(x[i], set(s)))
                       for n in range(5) for s in itertools.combinations(others, n))
            assert got[i, f] == pytest.approx(want, abs=1e-9)
    assert sum(t.expected() for t in trees) == pytest.approx(value(x[0], set()))

    out = reasons(data, "id", trees, list("edcba"), top=2).toPandas()
    assert len(out) == 600 and out["base_value"].nunique() == 1
    sums = out.groupby("id")["contribution"].sum() + out["base_value"].iloc[0]
    np.testing.assert_allclose(sums.sort_index(), log_odds, atol=1e-9)
    chance = model.transform(data).select("id", vector_to_array("probability")[1].alias("p")).toPandas().set_index("id")["p"]
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), chance.sort_index(), atol=1e-9)
    for i, own in out[out["id"] % 20 == 0].groupby("id"):
        want = sorted(zip(-np.abs(got[i]), "edcba"))[:2]
        assert list(own.sort_values("position")["feature"]) == [name for _, name in want] + [None]


@pytest.fixture(scope="module")
def models_dir(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "run")
    modeling.store_fold_models(spark, small_dir, path, QUICK)
    return path


@pytest.fixture(scope="module")
def batch_scores(spark, small_dir, models_dir):
    rows = features.read_statements(spark, f"{small_dir}/test_statements.parquet")
    scores = modeling.score_recipe(*modeling.load_fold_models(spark, models_dir), features.recipe_wide(rows))
    return scores.toPandas().set_index("customer_ID")["prediction"].sort_index()
