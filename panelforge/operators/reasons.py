"""Reasons for the scores of boosted trees: how far each feature moves a row's log-odds.

The contributions are Shapley values.  A tree without one of its features follows both branches of every split on it,
each in proportion to the training rows that took it.  A leaf then counts by a product with one factor per
feature on its path: 1 or 0 for a known feature that leads there or not, the share of training rows for one left
out.  The Shapley values of such a product are an integral over a polynomial, which a few points give exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.learners import tree_nodes

ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class Leaves:
    """The leaves of one tree: their values and, per leaf and feature on its path, what leads there.

    A row follows a feature to the leaf if its value lies in ``(low, high]``; ``share`` of the training rows did so at the
    splits on that feature.  Shorter paths are filled up with conditions that every row meets.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def expected(self) -> float:
        """The tree's value with all features left out."""
        return float((self.value * self.share.prod(axis=1)).sum())


def _leaves(nodes: pd.DataFrame, rows: dict[int, int], weight: float) -> Leaves:
    """The leaves of the tree ``nodes``; ``rows`` counts the training rows of each leaf, numbered from the left."""
    nodes = nodes.sort_values("id").set_index("id")
    left, right = nodes["leftChild"].to_dict(), nodes["rightChild"].to_dict()
    count = {node: rows.get(place, 0) for place, node in enumerate(n for n in nodes.index if left[n] < 0)}
    for node in reversed(nodes.index):  # children have higher numbers
        if left[node] >= 0:
            count[node] = count[left[node]] + count[right[node]]
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if left[node] < 0:
            found.append((weight * nodes.at[node, "prediction"], path))
            continue
        split = nodes.at[node, "split"]
        feature, threshold = split["featureIndex"], split["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((left[node], (low, min(high, threshold))), (right[node], (max(low, threshold), high))):
            open_nodes.append((child, {**path, feature: (*bounds, share * count[child] / max(count[node], 1))}))
    width = max(1, *(len(path) for _, path in found))
    cells = np.array([[(f, *c) for f, c in path.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(path)) for _, path in found])
    return Leaves(np.array([v for v, _ in found]), cells[..., 0].astype(int), cells[..., 1], cells[..., 2], cells[..., 3])


def model_leaves(model, path: str, trained: DataFrame, weight: float = 1.0) -> list[Leaves]:
    """The trees of a boosted classifier saved at ``path``, their values as log-odds times ``weight``.

    ``trained`` are the rows that the model was fitted on, with their ``features``.
    """
    reached = model.transform(trained, {model.leafCol: "leaves"}).select(F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    rows: dict[int, dict[int, int]] = {}
    for tree, leaf, n in reached.groupBy("tree", "leaf").count().collect():
        rows.setdefault(tree, {})[int(leaf)] = n
    nodes = tree_nodes(trained.sparkSession, path).select("tree", "id", "prediction", "leftChild", "rightChild", "split").toPandas()
    # The classifier's probability has twice the sum of its trees as log-odds.
    return [_leaves(of_tree, rows.get(tree, {}), 2 * weight * model.treeWeights[tree]) for tree, of_tree in nodes.groupby("tree")]


def product_contributions(met: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Shapley values of the factors, on the last axis, of a product: ``met`` where known and ``share`` where left out."""
    width = share.shape[-1]
    points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
    total = 0.0
    for t, w in zip((points + 1) / 2, weights / 2):
        factor = share * (1 - t) + met * t
        total = total + w * np.stack([np.delete(factor, i, axis=-1).prod(axis=-1) for i in range(width)], axis=-1)
    return (met - share) * total


def contributions(trees: list[Leaves], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(contributions, log_odds)`` of the rows ``x``, one contribution per row and feature."""
    out, log_odds = np.zeros(x.shape), np.zeros(len(x))
    for tree in trees:
        met = (x[:, tree.feature] > tree.low) & (x[:, tree.feature] <= tree.high)
        log_odds += np.where(met.all(axis=2), tree.value, 0.0).sum(axis=1)
        width = tree.share.shape[1]
        if 2 ** width < len(x):  # fewer ways to meet a leaf's conditions than rows: work each out once
            bits = 1 << np.arange(width)
            ways = (np.arange(2 ** width)[:, None, None] & bits) > 0
            each = product_contributions(ways, tree.share)[(met * bits).sum(axis=2), np.arange(len(tree.value))]
        else:
            each = product_contributions(met, tree.share)
        used, place = np.unique(tree.feature, return_inverse=True)
        cells = np.arange(len(x))[:, None, None] * len(used) + place.reshape(tree.feature.shape)
        sums = np.bincount(cells.ravel(), (each * tree.value[:, None]).ravel(), len(x) * len(used))
        out[:, used] += sums.reshape(len(x), len(used))
    return out, log_odds


def reasons(data: DataFrame, key: str, trees: list[Leaves], features: list[str], top: int = 10) -> DataFrame:
    """``(key, position, feature, contribution, base_value, log_odds)``: what moved the score of each row of ``data`` most.

    Positions 1 to ``top`` hold the largest contributions by size, ties by name, and the next one the sum of all others, with a
    null feature.  With ``base_value``, the log-odds of no features at all, they add up to ``log_odds``.
    """
    by_name = np.argsort(np.array(features, dtype=object), kind="stable")
    names = np.array(features, dtype=object)[by_name]
    base = sum(tree.expected() for tree in trees)
    top = min(top, len(features))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                each, log_odds = contributions(trees, np.stack(rows["x"].to_list()))
                each = each[:, by_name]
                order = np.argsort(-np.abs(each), axis=1, kind="stable")
                ranked = np.take_along_axis(each, order, axis=1)
                shown = np.column_stack([ranked[:, :top], ranked[:, top:].sum(axis=1)])
                label = np.column_stack([names[order[:, :top]], np.full(len(rows), None)])
                yield pd.DataFrame({
                    key: np.repeat(rows[key].to_numpy(), top + 1), "position": np.tile(np.arange(1, top + 2), len(rows)),
                    "feature": label.ravel(), "contribution": shown.ravel(), "base_value": base,
                    "log_odds": np.repeat(log_odds, top + 1)})

    kind = data.schema[key].dataType.simpleString()
    return data.select(key, vector_to_array("features").alias("x")).mapInPandas(
        explain, f"`{key}` {kind}, position int, feature string, contribution double, base_value double, log_odds double")
