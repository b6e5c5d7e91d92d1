"""Boosted-tree classifiers, cross-validated out-of-fold scores and fold averages.

Fitted models are those of ``pyspark.ml``; the design matrix is a
``VectorAssembler`` over the feature columns with missing values set to a
sentinel below every observed value (trees then route them to one side).
Fold models are fitted concurrently from driver threads, each a distributed
Spark job, and every out-of-fold score keeps its customer id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import metrics
from panelforge.operators.boosting import Boosting
from panelforge.operators.ranking import ranked_running

MISSING_SENTINEL = -1.0e9

#: Training rows that one partition of a boosted fit may hold before more partitions than cores are used.
PARTITION_ROWS = 10_000


def numeric_features(df: DataFrame, prefix: str = "fe_", exclude=()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name.startswith(prefix) and f.name not in skip and isinstance(f.dataType, T.NumericType)]


def assemble(df: DataFrame, features, keep=(), out: str = "features") -> DataFrame:
    """``keep`` columns plus a dense vector of ``features`` (missing -> sentinel)."""
    def q(c):
        return "`" + c.replace("`", "``") + "`"
    fill = f"CAST({MISSING_SENTINEL!r} AS DOUBLE)"
    filled = df.selectExpr(*[q(k) for k in keep],
                           *[f"coalesce(nanvl(CAST({q(c)} AS DOUBLE), CAST(NULL AS DOUBLE)), {fill}) AS {q(c)}"
                             for c in features])
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(filled).select(*keep, out)


def balance_weights(df: DataFrame, label: str, out: str = "weight") -> tuple[DataFrame, int]:
    """Class weights that balance the classes (positives weigh N / P), and the number of rows."""
    by = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    p, n = by.get(1, 0), by.get(0, 0)
    wpos = (n / p) if p else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(wpos))).otherwise(F.lit(1.0))), p + n


def for_boosting(df: DataFrame, rows: int, fits: int = 1) -> DataFrame:
    """The ``rows`` training rows of ``df`` in as many partitions as each of ``fits`` simultaneous fits has cores.

    Rows are binned and summed up together, partition by partition, which takes longer for many small ones.  None holds
    much more than ``PARTITION_ROWS`` rows.
    """
    return df.coalesce(max(cores_each(df, fits), -(-rows // PARTITION_ROWS)))


def cores_each(df: DataFrame, fits: int) -> int:
    """The cores that each of ``fits`` simultaneous fits can use."""
    return -(-df.sparkSession.sparkContext.defaultParallelism // fits)


@dataclass(frozen=True)
class BoostedPreset:
    """Boosted-tree settings of the statement model, mapped to ``GBTClassifier``.

    learning rate -> stepSize, feature fraction -> featureSubsetStrategy, bagging fraction ->
    subsamplingRate, about 100 leaves -> maxDepth 7, class balance -> weightCol.  ``rounds`` is the
    most that is ever fitted; the validation rows decide how many are kept (:func:`fit_boosted`).
    At least ``first_rounds`` are: the first tree weighs 1 and each later one ``step_size``, so fewer would
    leave the score to the first tree.  A leaf holds ``rows_per_leaf`` rows, or one row in ``rows_per_leaf_share`` of a tree's sample
    where that is less, so that small tables can be split at all.
    """

    step_size: float = 0.02
    rounds: int = 6000
    first_rounds: int = 64
    max_depth: int = 7
    feature_fraction: float = 0.5
    bagging_fraction: float = 0.5
    rows_per_leaf: int = 40
    rows_per_leaf_share: int = 8
    max_bins: int = 32
    seed: int = 0

    def estimator(self, rounds: int, rows: int, label: str) -> GBTClassifier:
        """An estimator of ``rounds`` trees for ``rows`` weighted training rows."""
        share = int(rows * self.bagging_fraction) // self.rows_per_leaf_share
        return GBTClassifier(featuresCol="features", labelCol=label, weightCol="weight", lossType="logistic",
                             stepSize=self.step_size, maxIter=rounds, maxDepth=self.max_depth,
                             featureSubsetStrategy=str(self.feature_fraction), subsamplingRate=self.bagging_fraction,
                             minInstancesPerNode=max(1, min(self.rows_per_leaf, share)), maxBins=self.max_bins,
                             seed=self.seed)


# Depth-wise trees that see every row and column.
DEPTHWISE = BoostedPreset(step_size=0.03, rounds=500_000, max_depth=6, feature_fraction=1.0, bagging_fraction=1.0,
                          rows_per_leaf=1)


def positive_probability(scored: DataFrame, out: str) -> DataFrame:
    return scored.withColumn(out, vector_to_array("probability")[1])


def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of a tree ensemble saved at ``path``, one row each, with their ``tree``."""
    return spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*")


def round_scores(model, path: str, valid: DataFrame, key: str, label: str) -> DataFrame:
    """``(round, rank_score, log_loss, positives)`` of the rows of ``valid`` after each boosting round of a saved model.

    Spark names the leaf that each row reaches in each tree; the running sums of the leaves' values are
    the row's scores after one round, two rounds and so on.
    """
    leaves = (tree_nodes(valid.sparkSession, path).where("leftChild < 0").select("tree", "id", "prediction")
              .toPandas().sort_values(["tree", "id"]))
    values = leaves["prediction"].to_numpy() * np.asarray(model.treeWeights)[leaves["tree"].to_numpy()]
    first = np.searchsorted(leaves["tree"].to_numpy(), np.arange(model.getNumTrees))

    @F.pandas_udf("array<double>")
    def running_scores(reached: pd.Series) -> pd.Series:
        return reached.map(lambda leaf: np.cumsum(values[first + leaf.astype(np.int64)]))

    # Ties are broken by key; its place says the same in fewer bytes, and is repeated for every round.
    scored = model.transform(valid, {model.leafCol: "leaves"}).select(key, label, vector_to_array("leaves").alias("leaves"))
    placed = ranked_running(scored, [F.col(key)], position="place")
    rows = placed.select("place", label, F.posexplode(running_scores("leaves")).alias("round", "score"))
    rows = rows.withColumn("round", F.col("round") + 1)
    sign = F.when(F.col(label) == 1, -2.0).otherwise(2.0)
    loss = rows.groupBy("round").agg(F.avg(F.log1p(F.exp(sign * F.col("score")))).alias("log_loss"),
                                    F.count_if(F.col(label) == 1).alias("positives"))
    ranked = metrics.rank_score(metrics.rank_components(rows, ["round"], "score", label, "place"), ["round"])
    return ranked.join(loss, "round")


def losses_without(model, path: str, data: DataFrame, label: str) -> DataFrame:
    """``(index, loss)``: mean log loss of the rows of ``data`` when the feature at ``index`` is missing; of the whole model for -1.

    Only features that the trees of the saved model split on are listed.  A missing value always goes left, so each tree
    is walked again only for its own features, and no copies of the rows are made.
    """
    nodes = tree_nodes(data.sparkSession, path).select(
        "tree", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["tree", "id"])
    used = np.unique(nodes["feature"][nodes["leftChild"] >= 0]).astype(int)
    trees = []
    for (_, own), weight in zip(nodes.groupby("tree"), model.treeWeights):
        leaf, here = own["leftChild"].to_numpy() < 0, np.arange(len(own))
        left, right = (np.where(leaf, here, own[c].to_numpy()) for c in ("leftChild", "rightChild"))
        feature = np.where(leaf, -1, own["feature"].to_numpy())
        trees.append((left, right, feature, own["threshold"].to_numpy(), own["prediction"].to_numpy() * weight))

    def leaves(x, tree, missing):
        """The value of each row of ``x`` in ``tree``, one line for each feature of ``missing``."""
        left, right, feature, threshold, value = tree
        rows, at = np.arange(len(x)), np.zeros((len(missing), len(x)), dtype=int)
        while (feature[at] >= 0).any():
            split = feature[at]
            at = np.where((x[rows, split] <= threshold[at]) | (split == missing[:, None]), left[at], right[at])
        return value[at]

    def summed(batches):
        total, count = np.zeros(len(used) + 1), 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                x, sign = np.stack(part["x"].to_numpy()), np.where(part["y"] == 1, 1.0, -1.0)
                whole, change = np.zeros(len(x)), np.zeros((len(used) + 1, len(x)))
                for tree in trees:
                    own = np.unique(tree[2][tree[2] >= 0])
                    reached = leaves(x, tree, np.append(own, -2))
                    whole += reached[-1]
                    change[np.searchsorted(used, own)] += reached[:-1] - reached[-1]
                p = 1 / (1 + np.exp(-2 * sign * (whole + change)))
                total -= np.log(np.clip(p, 1e-15, 1 - 1e-15)).sum(axis=1)
                count += len(x)
        yield pd.DataFrame({"index": np.append(used, -1), "total": total, "count": count})

    rows = data.select(vector_to_array("features").alias("x"), F.col(label).alias("y"))
    return (rows.mapInPandas(summed, "index int, total double, count long").groupBy("index")
            .agg((F.sum("total") / F.sum("count")).alias("loss")))


def fit_boosted(train: DataFrame, valid: DataFrame, preset: BoostedPreset, key: str, label: str, path: str, fits: int = 1):
    """Boosted trees with as many rounds as still improve the ranking of the rows of ``valid``.

    That is the smallest number whose rank score lies within one standard error (at most half the inverse
    root of the positives) of the best, and never less than the preset's first rounds.  The rounds tried
    double until it lies in their first half, or the preset's limit is reached.  ``path`` keeps each
    attempt with its scores per round, and the chosen ``model``.  Where ``valid`` lacks a class, nothing
    can be ranked and the first attempt stays.  ``fits`` models are fitted at the same time and share the cores.
    """
    spark = train.sparkSession
    boosting = start_boosting(train, preset, label, fits)
    rounds = first = min(preset.first_rounds, preset.rounds)
    while True:
        attempt = f"{path}/rounds={rounds}"
        boosting.grow(rounds)
        model = boosting.save(rounds, f"{attempt}/model")
        round_scores(model, f"{attempt}/model", valid, key, label).write.parquet(f"{attempt}/scores")
        scores = spark.read.parquet(f"{attempt}/scores")
        near_best = scores.agg(F.max(F.col("rank_score") - 0.5 / F.sqrt("positives"))).first()[0]
        enough = scores.where(F.col("rank_score") >= near_best).agg(F.min("round")).first()[0] if near_best is not None else 0
        if 2 * enough <= rounds or rounds == preset.rounds:
            break
        rounds = min(2 * rounds, preset.rounds)
    boosting.close()
    if (kept := max(enough, first)) != rounds:
        return boosting.save(kept, f"{path}/model")
    boosting.write(kept, f"{path}/model")
    return model  # the last attempt has the same trees


def start_boosting(train: DataFrame, preset: BoostedPreset, label: str, fits: int = 1) -> Boosting:
    """Boosted trees, none grown yet, for the rows of ``train`` with balanced classes."""
    train, count = balance_weights(train, label)
    return Boosting(preset.estimator(preset.rounds, count, label), for_boosting(train, count, fits), count, cores_each(train, fits))


def cross_validate(data: DataFrame, key: str, label: str, fold_col: str, n_folds: int, fit,
                   score_col: str = "score", parallel: int = 5):
    """One model per fold and one out-of-fold score per row.

    ``data`` holds ``key``, ``label``, ``fold_col`` and ``features``;
    ``fit(train, valid, fold)`` returns a fitted ``pyspark.ml`` model with a
    ``probability`` output (any learner plugs in).
    """
    def one(i):
        valid = data.where(F.col(fold_col) == i)
        model = fit(data.where(F.col(fold_col) != i), valid, i)
        return model, positive_probability(model.transform(valid), score_col).select(key, fold_col, label, score_col)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(one, range(n_folds)))
    oof = results[0][1]
    for _, part in results[1:]:
        oof = oof.unionByName(part)
    return [m for m, _ in results], oof


def fold_average(models, data: DataFrame, key: str, out: str = "prediction") -> DataFrame:
    """Mean positive-class probability of the fold models for each row."""
    cols = []
    scored = data
    for i, m in enumerate(models):
        scored = m.transform(scored).withColumn(f"__p{i}", vector_to_array("probability")[1])
        scored = scored.drop("rawPrediction", "probability", "prediction")
        cols.append(F.col(f"__p{i}"))
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return scored.select(key, (total / F.lit(float(len(cols)))).alias(out))


def split_totals(spark: SparkSession, path: str, features) -> DataFrame:
    """``(feature, importance, splits)``: total loss reduction and number of each feature's splits in a model saved at ``path``."""
    gains = (tree_nodes(spark, path).where("leftChild >= 0").groupBy(F.col("split.featureIndex").alias("index"))
             .agg(F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("gain"), F.count(F.lit(1)).alias("splits")))
    names = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    return names.join(gains, "index", "left").select("feature", F.coalesce("gain", F.lit(0.0)).alias("importance"),
                                                     F.coalesce("splits", F.lit(0)).alias("splits"))


def split_gains(spark: SparkSession, path: str, features) -> DataFrame:
    """``(feature, importance)``: the total loss reduction of each feature's splits in a model saved at ``path``."""
    return split_totals(spark, path, features).drop("splits")
