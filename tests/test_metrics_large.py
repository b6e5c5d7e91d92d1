"""Ranking metrics on inputs too large for one sampled range partition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators import metrics


def _expected(score, key, label, cutoff=0.04):
    order = np.lexsort((key, -score))
    y = label[order]
    w = np.where(y == 0, 20, 1)
    cw, cp = np.cumsum(w), np.cumsum(y)
    total, pos = w.sum(), y.sum()
    best = np.sort(y)[::-1]
    bw = np.where(best == 0, 20, 1)
    gini = lambda w, cw, cp: float((w * (cp / pos - cw / total)).sum())
    g = gini(w, cw, cp) / gini(bw, np.cumsum(bw), np.cumsum(best))
    capture = y[cw <= int(cutoff * total)].sum() / pos
    n = len(y) - pos
    ranks = np.empty(len(score))
    uniq, inv, cnt = np.unique(score, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(cnt) - (cnt - 1) / 2)[inv]
    auc = (ranks[label == 1].sum() - pos * (pos + 1) / 2) / (pos * n)
    return capture, g, auc


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_metrics_match_numpy_on_many_partitions(spark, reuse):
    rng = np.random.default_rng(3)
    n = 120_000
    score = np.round(rng.random(n), 4)
    label = (rng.random(n) < score).astype(int)
    key = np.arange(n)
    import pandas as pd
    df = spark.createDataFrame(pd.DataFrame({"k": key, "s": score, "y": label})).repartition(13).withColumn("grp", F.lit("a"))
    want = _expected(score, key, label)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for _ in range(2):
            comp = metrics.rank_components(df, ["grp"], "s", "y", "k")
            row = metrics.rank_score(comp, ["grp"]).first()
            assert metrics.top_capture_rate(comp, ["grp"]).first()[1] == pytest.approx(want[0], abs=1e-12)
            assert metrics.weighted_gini(comp, ["grp"]).first()[1] == pytest.approx(want[1], abs=1e-9)
            assert row[1] == pytest.approx((want[0] + want[1]) / 2, abs=1e-9)
            assert metrics.roc_auc(df, ["grp"], "s", "y").first()[1] == pytest.approx(want[2], abs=1e-12)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
