"""Boosted trees for rows with many features, grown level by level from histograms and kept as ``GBTClassificationModel``.

Rows are binned once and held as blocks of one byte per value.  Up to ``ROWS_PER_TASK`` rows fit into one ordinary partition,
and one job grows all trees from it.  Of more rows, every partition sums up its own per node, feature and bin for each level
of a tree; the sums of a node meet in one task, which finds its best split.  Trees are
added to those already grown, so more rounds never start over.  Settings, losses, tree weights and leaf values are those
of ``GBTClassifier``, except that the features to choose from are drawn per tree and not per node.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Points that describe the values of a feature in one batch of rows; the least and the largest value are among them.
POINTS = 256
#: Features whose points are merged in one task.
FEATURES_AT_ONCE = 64
#: Rows that are worth a task of their own for each level of a tree; fewer are summed up sooner than the sums of another task are shuffled.
ROWS_PER_TASK = 100_000
#: Cells of binned rows that are summed up at once; more would not fit into a core's cache.
CELLS_AT_ONCE = 32_768
#: Rows from which on two features are summed up together, which takes more cells but half as many steps.
ROWS_FOR_PAIRS = 2_000
#: Trees that are walked again for each level, before the scores of all rows are brought up to date.
TREES_AT_ONCE = 8

NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
         "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
         "leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass
class Tree:
    """Nodes in the order in which they were made; ``left`` is followed by its right sibling, and a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sums: np.ndarray  # per node: weighted target, weight and number of its rows

    @classmethod
    def of(cls, nodes: list[list]) -> Tree:
        return cls(*(np.array([node[i] for node in nodes]) for i in range(5)))

    @property
    def value(self) -> np.ndarray:
        total, weight, _ = self.sums.T
        return np.divide(total, weight, out=np.zeros(len(total)), where=weight > 0)

    def reached(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The node at which each of ``rows`` ends."""
        at = np.zeros(len(rows), dtype=np.int64)
        while (inner := self.feature[at] >= 0).any():
            right = bins[self.feature[at], rows] > self.cut[at]
            at = np.where(inner, self.left[at] + right, at)
        return at


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def thresholds(points: np.ndarray, weight: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` values that split weighted ``points`` evenly, or between all distinct ones if those are few."""
    values, place = np.unique(points, return_inverse=True)
    between = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return between
    share = np.cumsum(np.bincount(place, weight)) / weight.sum()
    return between[np.unique(np.searchsorted(share[:-1], np.arange(1, bins) / bins).clip(max=len(between) - 1))]


def feature_thresholds(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """The thresholds of each feature of ``x``, from all rows."""
    def described(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.sort(_matrix(batch.column(0)), axis=0)
                x = x[np.linspace(0, len(x) - 1, min(len(x), POINTS)).round().astype(int)]
                parts = [x[:, i:i + FEATURES_AT_ONCE] for i in range(0, x.shape[1], FEATURES_AT_ONCE)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(len(parts)), pa.int32()), "points": [p.tobytes() for p in parts],
                    "width": pa.array([p.shape[1] for p in parts], pa.int32()),
                    "rows": pa.array([batch.num_rows] * len(parts), pa.int64())})

    def merged(batches):
        points = [np.frombuffer(r["points"]).reshape(-1, r["width"]) for r in batches]
        weight = np.concatenate([np.full(len(p), r["rows"] / len(p)) for p, r in zip(points, batches)])
        return [thresholds(column, weight, bins) for column in np.concatenate(points).T]

    parts = rows.select("x").mapInArrow(described, "part int, points binary, width int, rows long").rdd
    found = parts.map(lambda r: (r["part"], r)).groupByKey().mapValues(lambda own: merged(list(own))).collect()
    return [column for _, own in sorted(found, key=lambda f: f[0]) for column in own]


def best_split(sums: np.ndarray, least: int):
    """``(gain, feature, bin, left, total)`` of the split that lowers a node's variance most; both sides keep ``least`` rows.

    ``sums`` holds weighted target, weight and number of the rows per feature and bin.
    """
    upto = sums.cumsum(axis=2, dtype=np.float64)
    total, left = upto[:, 0, -1], upto[:, :, :-1]
    right = upto[:, :, -1:] - left
    allowed = (left[2] >= max(1, least)) & (right[2] >= max(1, least)) & (left[1] > 0) & (right[1] > 0)
    if not allowed.any():
        return 0.0, -1, 0, total, total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, left[0] ** 2 / left[1] + right[0] ** 2 / right[1], -np.inf)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    before = total[0] ** 2 / total[1]
    gained = gain[feature, cut] - before
    # The sums are rounded to single precision; what lies below that is no gain.
    return (gained / total[1] if gained > 1e-6 * before else 0.0), int(feature), int(cut), left[:, feature, cut], total


@dataclass(frozen=True)
class Growth:
    """How trees grow: the settings that tasks need, under their names in ``GBTClassifier``."""

    step_size: float
    depth: int
    least: int
    bins: int
    sample: float
    feature_share: float
    seed: int

    @classmethod
    def of(cls, e: GBTClassifier) -> Growth:
        return cls(e.getStepSize(), e.getMaxDepth(), e.getMinInstancesPerNode(), e.getMaxBins(), e.getSubsamplingRate(),
                   float(e.getFeatureSubsetStrategy()), e.getSeed() % 2 ** 32)

    def weighted(self, trees: list[Tree]) -> list[tuple[float, Tree]]:
        return [(self.step_size if i else 1.0, tree) for i, tree in enumerate(trees)]

    def drawn(self, number: int, place: tuple[int, int], rows: int) -> np.ndarray:
        """The rows of the block at ``place`` from which tree ``number`` grows."""
        return np.flatnonzero(np.random.default_rng([self.seed, number, *place]).random(rows) < self.sample)

    def tree(self, number: int, width: int, best_splits) -> Tree:
        """Tree ``number`` on ``width`` features; ``best_splits(tree, nodes, features)`` finds the best split of each of ``nodes``."""
        features = np.sort(np.random.default_rng([self.seed, number]).choice(width, int(np.ceil(self.feature_share * width)), replace=False))
        nodes, open_nodes = [[-1, 0, -1, -1.0, np.zeros(3)]], [0]
        for _ in range(self.depth):
            splits, open_nodes = best_splits(Tree.of(nodes), open_nodes, features), []
            for node, (gain, feature, cut, left, total) in sorted(splits.items()):
                if node == 0:
                    nodes[0][4] = total
                if gain > 0:
                    nodes[node][:4] = features[feature], cut, len(nodes), gain
                    for sums in (left, total - left):
                        if sums[2] >= 2 * self.least:
                            open_nodes.append(len(nodes))
                        nodes.append([-1, 0, -1, -1.0, sums])
            if not open_nodes:
                break
        return Tree.of(nodes)


def pulls(sign: np.ndarray, score: np.ndarray) -> np.ndarray:
    """What the next tree is fitted to: the negative gradient of the logistic loss."""
    return 4 * sign / (1 + np.exp(2 * sign * score))


class Sample:
    """The rows drawn for one tree, all in one task.

    Of two siblings only the smaller one is summed up; the other holds what is left of their parent.  A small sample has many
    splits of equal gain, which such differences would tell apart by their rounding, so there both siblings are summed up.
    """

    def __init__(self, bins: np.ndarray, target: np.ndarray, weight: np.ndarray, growth: Growth):
        self.bins, self.stats, self.growth = bins, (weight * target, weight), growth
        self.rows, self.sums = {0: np.arange(len(weight))}, {}
        # Two features share a cell, so that many rows are summed up for both in one pass; an odd last one is paired with itself.
        self.pairs = bins[::2].astype(np.uint16) * growth.bins
        self.pairs += np.concatenate([bins[1::2], bins[-1:]])[:len(self.pairs)]

    def _summed(self, rows: np.ndarray) -> np.ndarray:
        """Weighted target, weight and number of ``rows`` per feature and bin."""
        width, size = len(self.bins), self.growth.bins
        stats = [*(s[rows] for s in self.stats), None]
        if len(rows) > ROWS_FOR_PAIRS:
            sums = np.empty((3, len(self.pairs), 2, size))
            for i, pair in enumerate(self.pairs):
                cells = pair.take(rows).astype(np.int64)
                for out, stat in zip(sums, stats):
                    both = np.bincount(cells, stat, size * size).reshape(size, size)
                    out[i] = both.sum(axis=1), both.sum(axis=0)
            return sums.reshape(3, -1, size)[:, :width]
        sums, at_once = np.empty((3, width, size)), max(1, CELLS_AT_ONCE // max(1, len(rows)))
        for i in range(0, width, at_once):
            part = self.bins[i:i + at_once].take(rows, axis=1)
            cells = (part + np.arange(0, len(part) * size, size)[:, None]).ravel()
            for out, stat in zip(sums, stats):
                out[i:i + at_once] = np.bincount(cells, None if stat is None else np.tile(stat, len(part)), len(part) * size).reshape(-1, size)
        return sums

    def best_splits(self, tree: Tree, open_nodes: list[int], features: np.ndarray) -> dict:
        if open_nodes == [0]:
            self.sums = {0: self._summed(self.rows[0])}
        else:
            rows, sums = {}, {}
            for parent in np.flatnonzero(np.isin(tree.left, open_nodes) | np.isin(tree.left + 1, open_nodes)):
                left, own = int(tree.left[parent]), self.rows[parent]
                right = self.bins[np.searchsorted(features, tree.feature[parent])].take(own) > tree.cut[parent]
                rows[left], rows[left + 1] = own[~right], own[right]
                small, large = sorted((left, left + 1), key=lambda node: len(rows[node]))
                sums[small] = self._summed(rows[small])
                sums[large] = self._summed(rows[large]) if len(self.stats[0]) <= ROWS_FOR_PAIRS else self.sums[parent] - sums[small]
            self.rows, self.sums = rows, sums
        return {node: best_split(self.sums[node].astype(np.float32), self.growth.least) for node in open_nodes}


def grown_in_one_task(blocks, trees: list[Tree], rounds: int, growth: Growth):
    """The trees that follow ``trees`` until there are ``rounds``, from all rows of a table that fits into one partition."""
    places, bins, sign, weight, _ = zip(*blocks)
    starts = np.cumsum([0, *map(len, sign)])
    bins, sign, weight = np.concatenate(bins, axis=1), np.concatenate(sign), np.concatenate(weight)
    every = np.arange(len(sign))
    score = sum((w * tree.value[tree.reached(bins, every)] for w, tree in growth.weighted(trees)), np.zeros(len(sign)))
    for number in range(len(trees), rounds):
        rows = np.concatenate([start + growth.drawn(number, place, end - start) for place, start, end in zip(places, starts, starts[1:])])
        target, sample = pulls(sign[rows], score[rows]) if number else sign[rows], None

        def best_splits(tree, open_nodes, features):
            nonlocal sample
            sample = sample or Sample(bins[features].take(rows, axis=1), target, weight[rows], growth)
            return sample.best_splits(tree, open_nodes, features)

        tree = growth.tree(number, len(bins), best_splits)
        score += (growth.step_size if number else 1.0) * tree.value[tree.reached(bins, every)]
        yield tree


class Boosting:
    """Trees grown on the ``count`` rows of ``train`` with the settings of ``estimator``; :meth:`grow` adds more of them.

    Rows are binned in the partitions of ``train``.  If they don't fit into one, each level of a tree is summed up by at most
    ``tasks`` tasks, however many rows there are: every task sends the sums of all nodes, features and bins, so their number sets how much is shuffled.
    """

    def __init__(self, estimator: GBTClassifier, train: DataFrame, count: int, tasks: int):
        self.estimator, self.spark, self.trees, self.growth = estimator, train.sparkSession, [], Growth.of(estimator)
        self.tasks = max(1, min(tasks, -(-count // ROWS_PER_TASK)))
        rows = train.select(vector_to_array("features").alias("x"),
                            F.when(F.col(estimator.getLabelCol()) == 1, 1.0).otherwise(-1.0).alias("sign"),
                            F.col(estimator.getWeightCol()).cast("double").alias("weight"))
        self.cuts = cuts = feature_thresholds(rows, estimator.getMaxBins())

        def binned(batches):
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column(0)).T
                    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x)]).astype(np.uint8)
                    yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], **{
                        name: [batch.column(i).to_numpy(zero_copy_only=False).tobytes()] for i, name in ((1, "sign"), (2, "weight"))}})

        def blocks(partition, found):
            for i, row in enumerate(found):
                sign, weight = np.frombuffer(row["sign"]), np.frombuffer(row["weight"])
                yield (partition, i), np.frombuffer(row["bins"], np.uint8).reshape(-1, len(sign)), sign, weight, np.zeros(len(sign))

        self.blocks = (rows.mapInArrow(binned, "bins binary, sign binary, weight binary").rdd
                       .mapPartitionsWithIndex(blocks).persist(StorageLevel.MEMORY_AND_DISK))
        self.blocks.count()  # binned by all partitions at once, before few tasks read them
        self.scored, self.counted = self.blocks, 0

    def close(self) -> None:
        """Free the binned rows; the trees stay."""
        self.scored.unpersist()
        self.blocks.unpersist()

    def _weighted(self, start: int) -> list[tuple[float, Tree]]:
        return self.growth.weighted(self.trees)[start:]

    def _bring_up_to_date(self) -> None:
        """Keep the score of each row by all trees so far."""
        trees, old = self._weighted(0), self.scored

        def score(block):
            place, bins, sign, weight, _ = block
            rows = np.arange(len(sign))
            return place, bins, sign, weight, sum(w * tree.value[tree.reached(bins, rows)] for w, tree in trees)

        self.scored, self.counted = self.blocks.map(score).persist(StorageLevel.MEMORY_AND_DISK), len(trees)
        self.scored.count()
        if old is not self.blocks:
            old.unpersist()

    def _best_splits(self, tree: Tree, open_nodes: list[int], features: np.ndarray) -> dict:
        """The best split of each open node of ``tree`` by the rows drawn for it."""
        number, growth, bins_each = len(self.trees), self.growth, self.growth.bins
        later, size = self._weighted(self.counted), len(open_nodes) * bins_each
        slot = np.full(len(tree.feature), -1)
        slot[open_nodes] = np.arange(len(open_nodes))

        def summed(blocks):
            sums = np.zeros((3, len(features), size))
            for place, bins, sign, weight, score in blocks:
                rows = growth.drawn(number, place, len(sign))
                at = slot[tree.reached(bins, rows)]
                rows, at = rows[at >= 0], at[at >= 0]
                target = sign[rows]
                if number:
                    target = pulls(target, score[rows] + sum(w * t.value[t.reached(bins, rows)] for w, t in later))
                heavy, cells = weight[rows], at * bins_each
                pull = heavy * target
                for i, feature in enumerate(features):
                    cell = cells + bins[feature].take(rows)
                    sums[0, i] += np.bincount(cell, pull, size)
                    sums[1, i] += np.bincount(cell, heavy, size)
                    sums[2, i] += np.bincount(cell, minlength=size)
            for i, node in enumerate(open_nodes):
                yield node, sums[:, :, i * bins_each:(i + 1) * bins_each].astype(np.float32)

        sums = self.scored.coalesce(self.tasks).mapPartitions(summed).reduceByKey(np.add, self.tasks)
        return dict(sums.mapValues(lambda s: best_split(s, growth.least)).collect())

    def grow(self, rounds: int) -> None:
        """Add trees until there are ``rounds``."""
        if self.tasks == 1 and len(self.trees) < rounds:
            trees, growth = list(self.trees), self.growth
            self.trees += self.blocks.coalesce(1).mapPartitions(lambda blocks: grown_in_one_task(blocks, trees, rounds, growth)).collect()
        while len(self.trees) < rounds:
            if len(self.trees) - self.counted >= TREES_AT_ONCE:
                self._bring_up_to_date()
            self.trees.append(self.growth.tree(len(self.trees), len(self.cuts), self._best_splits))

    def _nodes(self, number: int) -> list[tuple]:
        """The nodes of a tree as saved models list them: each followed by its left and then its right branch."""
        tree, out = self.trees[number], []
        value = tree.value

        def add(node: int) -> int:
            place, feature = len(out), int(tree.feature[node])
            out.append(None)
            left, right = (add(int(tree.left[node])), add(int(tree.left[node]) + 1)) if feature >= 0 else (-1, -1)
            split = (feature, [float(self.cuts[feature][tree.cut[node]])] if feature >= 0 else [], -1)
            total, weight, rows = map(float, tree.sums[node])
            # Squares are not summed, so the impurity is left open, as Spark leaves it for some leaves.
            out[place] = (number, (place, float(value[node]), -1.0, [weight, total, 0.0], int(rows), float(tree.gain[node]), left, right, split))
            return place

        add(0)
        return out

    def save(self, rounds: int, path: str) -> GBTClassificationModel:
        """The model of the first ``rounds`` trees, written to ``path``."""
        self.write(rounds, path)
        return GBTClassificationModel.load(path)

    def write(self, rounds: int, path: str) -> None:
        settings = {p.name: v for p, v in self.estimator.extractParamMap().items()} | {"maxIter": rounds}
        tree_settings = {k: settings[k] for k in ("featuresCol", "labelCol", "maxBins", "maxDepth", "minInstancesPerNode", "seed", "weightCol")}
        one = self.spark.range(1).coalesce(1)
        about = _metadata(self.spark, "classification.GBTClassificationModel", settings, numFeatures=len(self.cuts), numTrees=rounds)
        one.select(F.lit(about)).write.text(f"{path}/metadata")
        about = _metadata(self.spark, "regression.DecisionTreeRegressionModel", tree_settings)
        trees = [(i, about, w) for i, (w, _) in enumerate(self._weighted(0)[:rounds])]
        self.spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        nodes = [node for i in range(rounds) for node in self._nodes(i)]
        self.spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")


def _metadata(spark: SparkSession, name: str, settings: dict, **more) -> str:
    return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                       "uid": f"boosted_{uuid.uuid4().hex[:12]}", "paramMap": settings, "defaultParamMap": {}, **more})
