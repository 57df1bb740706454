"""Random forests for tables of many rows: all trees grow level by level, in one pass over the rows each.

Features are binned once.  A pass adds up, per open node and bin, the weights and labels of the rows
that reach it; the sums of all tasks meet in a shuffle, where each node's best split is chosen.  Only
splits come to the Spark driver.  The result is an ordinary Spark ML forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.sources.storage import new_run_dir

BLOCK_ROWS = 1 << 20
ROWS_AT_ONCE = 1 << 15  # what one step reads then stays in the processor's cache
ROWS_PER_TASK = (200_000, 4_000_000)
NODES_PER_GROUP = 32
# Gains below this share of a node's squared labels are rounding errors of the sums.
LEAST_GAIN = 1e-7
BLOCKS = "part int, number int, bins binary, labels binary"
SUMS = "tree int, first int, task int, nodes binary, bins binary"
SPLITS = "tree int, node int, weight double, total double, squares double, feature int, gain double, right binary"
NODES = pa.schema([("treeID", pa.int32()), ("nodeData", pa.struct([
    ("id", pa.int32()), ("prediction", pa.float64()), ("impurity", pa.float64()), ("impurityStats", pa.list_(pa.float64())),
    ("rawCount", pa.int64()), ("gain", pa.float64()), ("leftChild", pa.int32()), ("rightChild", pa.int32()),
    ("split", pa.struct([("featureIndex", pa.int32()), ("leftCategoriesOrThreshold", pa.list_(pa.float64())), ("numCategories", pa.int32())])),
]))])
# How often a bootstrap sample takes a row, by a random number below 65,536.
_DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Binning:
    """Thresholds of each numeric feature, number of categories of each other one."""

    thresholds: list[np.ndarray | None]
    sizes: np.ndarray


class Tree:
    """A growing tree.  Nodes are numbered level by level; those from ``first`` on are open."""

    def __init__(self, size: int):
        self.size, self.first, self.chosen = size, 0, np.zeros((1, 0), np.int64)
        self.feature, self.child = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.right = np.zeros((1, ceil(size / 8)), np.uint8)  # one bit per bin
        self.offset = np.zeros(1)  # mean label of the parent: sums of differences from it keep their precision

    def split(self, feature: np.ndarray, right: np.ndarray, mean: np.ndarray) -> None:
        """Splits the open nodes whose ``feature`` is not negative, and opens their children."""
        divided, total = np.flatnonzero(feature >= 0), len(self.child)
        self.feature[self.first + divided] = feature[divided]
        self.right[self.first + divided] = right[divided]
        self.child[self.first + divided] = total + 2 * np.arange(len(divided))
        new = 2 * len(divided)
        self.feature = np.append(self.feature, np.zeros(new, np.int64))
        self.right = np.append(self.right, np.zeros((new, self.right.shape[1]), np.uint8), axis=0)
        self.offset = np.append(self.offset, np.repeat((self.offset[self.first :] + mean)[divided], 2))
        self.child, self.first = np.append(self.child, total + np.arange(new)), total


def categories(rows: DataFrame) -> dict[int, int]:
    """Number of categories of each nominal slot of the feature vector."""
    attributes = rows.schema["features"].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    return {a["idx"]: len(a["vals"]) if "vals" in a else a["num_vals"] for a in attributes}


def fit_binning(rows: DataFrame, max_bins: int) -> Binning:
    """One bin per value, or bins between quantiles of all rows where a feature has more values than bins.

    Each category is its own bin.  ``rows`` has the columns that ``VectorAssembler`` describes.
    """
    values = rows.select(vector_to_array("features").alias("x"))
    nominal, size = categories(rows), len(values.first()[0])
    numeric = [i for i in range(size) if i not in nominal]
    shares = [i / max_bins for i in range(1, max_bins)]
    thresholds: list[np.ndarray | None] = [None] * size
    for i in numeric:
        value = values.select(F.col("x")[i].alias("value"))
        few = [r.value for r in value.distinct().limit(max_bins + 1).collect()]
        if len(few) <= max_bins:
            distinct = np.unique(few)
            thresholds[i] = distinct[:-1] + (distinct[1:] - distinct[:-1]) / 2
        else:
            thresholds[i] = np.unique(value.agg(F.percentile_approx("value", shares, 10_000)).first()[0])
    return Binning(thresholds, np.array([nominal[i] if t is None else len(t) + 1 for i, t in enumerate(thresholds)]))


def binned_blocks(rows: DataFrame, binning: Binning, mean: float) -> DataFrame:
    """Rows as packed blocks of bin numbers and of labels, less their mean."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def packed() -> pa.RecordBatch:
            bins, labels = (b"".join(c) for c in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([bins]), pa.array([labels])],
                                              ["part", "number", "bins", "labels"])

        size = 0
        for batch in batches:
            values = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            bins = np.empty(values.shape, np.uint16)
            for i, thresholds in enumerate(binning.thresholds):
                bins[:, i] = values[:, i] if thresholds is None else np.searchsorted(thresholds, values[:, i])
            held.append((bins.tobytes(), (batch["label"].to_numpy(zero_copy_only=False) - mean).tobytes()))
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield packed()
                number, size = number + 1, 0
                held.clear()
        if size:
            yield packed()

    return rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double")).mapInArrow(blocks, BLOCKS)


def _reached(tree: Tree, level: int, bins: np.ndarray, width: int, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the bootstrap sample that reach an open node, and that node's number among the open ones."""
    right = np.unpackbits(tree.right, axis=1).reshape(-1)
    stride, found = tree.right.shape[1] * 8, []
    for at in range(0, len(drawn), ROWS_AT_ONCE):
        rows = np.flatnonzero(drawn[at : at + ROWS_AT_ONCE]) + at
        node, start = np.zeros(len(rows), np.int64), rows * width
        for _ in range(level):
            value = bins.take(start + tree.feature.take(node))
            node = tree.child.take(node) + right.take(node * stride + value)
        node -= tree.first
        if tree.first:
            is_open = node >= 0
            rows, node = rows[is_open], node[is_open]
        found.append((rows, node))
    rows, nodes = zip(*found)
    return np.concatenate(rows), np.concatenate(nodes)


def level_sums(blocks: DataFrame, trees: list[Tree], level: int, sizes: np.ndarray, seed: int) -> DataFrame:
    """Weight and label sums of all open nodes, per task, and of each bin of the features chosen for them."""
    width = len(sizes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: (r["part"], r["number"]))
        if not held:
            return
        bins = np.frombuffer(b"".join(r["bins"] for r in held), np.uint16)
        labels = np.frombuffer(b"".join(r["labels"] for r in held), np.float64)
        places = [(r["part"], r["number"], len(r["labels"]) // 8) for r in held]
        held.clear()
        task = TaskContext.get().partitionId()
        for number, tree in enumerate(trees):
            n = len(tree.child) - tree.first
            if not n:
                continue
            drawn = np.concatenate([
                _DRAWS.take(np.random.Generator(np.random.SFC64([seed, number, part, block])).integers(0, 1 << 16, count, np.uint16))
                for part, block, count in places
            ])
            rows, nodes = _reached(tree, level, bins, width, drawn)
            weight, label = drawn.take(rows).astype(np.float64), labels.take(rows) - tree.offset[tree.first :].take(nodes)
            weighted, start = weight * label, rows * width
            totals = np.stack([np.bincount(nodes, w, n) for w in (weight, weighted, weighted * label)])
            slots = []
            for chosen in tree.chosen.T.copy():
                ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
                place = ends.take(nodes) + bins.take(start + chosen.take(nodes))
                slots.append((ends, [np.bincount(place, w, ends[-1]).astype(np.float32) for w in (weight, weighted)]))
            groups = range(0, n, NODES_PER_GROUP)
            packed = [
                b"".join(s[ends[a] : ends[min(a + NODES_PER_GROUP, n)]].tobytes() for ends, both in slots for s in both) for a in groups
            ]
            yield pa.RecordBatch.from_arrays([
                pa.array([number] * len(groups), pa.int32()), pa.array(groups, pa.int32()), pa.array([task] * len(groups), pa.int32()),
                pa.array([totals[:, a : a + NODES_PER_GROUP].tobytes() for a in groups], pa.binary()), pa.array(packed, pa.binary()),
            ], ["tree", "first", "task", "nodes", "bins"])

    return blocks.mapInArrow(sums, SUMS)


def best_split(weight: np.ndarray, total: np.ndarray, nominal: bool) -> tuple[float, np.ndarray]:
    """The largest drop of the squared error by one split of the bins, and which bins go right.

    Categories are ordered by their mean label first; those without rows go right.
    """
    order = np.flatnonzero(weight) if nominal else np.arange(len(weight))
    if nominal:
        order = order[np.argsort(total[order] / weight[order], kind="stable")]
    w, t = np.cumsum(weight[order]), np.cumsum(total[order])
    if not len(w):
        return 0.0, np.ones(len(weight), bool)
    left, rest = w[:-1], w[-1] - w[:-1]
    gains = np.where((left > 0) & (rest > 0), t[:-1] ** 2 / np.maximum(left, 1) + (t[-1] - t[:-1]) ** 2 / np.maximum(rest, 1) - t[-1] ** 2 / w[-1], 0)
    right = np.ones(len(weight), bool)
    if not len(gains):
        return 0.0, right
    best = int(np.argmax(gains))
    right[order[: best + 1]] = False
    return float(gains[best]), right


def level_splits(sums: DataFrame, trees: list[Tree], binning: Binning) -> DataFrame:
    """Totals and best split of every open node; ``feature`` is -1 where no split helps."""
    sizes, nominal, chosen = binning.sizes, [t is None for t in binning.thresholds], [t.chosen for t in trees]
    size = trees[0].size

    def splits(table: pa.Table) -> pa.Table:
        number, first = table["tree"][0].as_py(), table["first"][0].as_py()
        order = np.argsort(table["task"].to_numpy())
        added = lambda name, kind: sum(np.frombuffer(table[name][int(i)].as_buffer(), kind).astype(np.float64) for i in order)
        totals, bins = added("nodes", np.float64).reshape(3, -1), added("bins", np.float32)
        features = chosen[number][first : first + NODES_PER_GROUP]
        best = [(LEAST_GAIN * squares, -1, np.zeros(size, bool)) for squares in totals[2]]
        at = 0
        for slot in features.T:
            ends = np.concatenate([[0], np.cumsum(sizes[slot])])
            weight, total = bins[at : at + ends[-1]], bins[at + ends[-1] : at + 2 * ends[-1]]
            at += 2 * ends[-1]
            for i, feature in enumerate(slot.tolist()):
                gain, right = best_split(weight[ends[i] : ends[i + 1]], total[ends[i] : ends[i + 1]], nominal[feature])
                if gain > best[i][0]:
                    best[i] = (gain, feature, np.pad(right, (0, size - len(right)), constant_values=True))
        n = totals.shape[1]
        return pa.table([
            pa.array([number] * n, pa.int32()), pa.array(range(first, first + n), pa.int32()), *map(pa.array, totals),
            pa.array([b[1] for b in best], pa.int32()), pa.array([b[0] for b in best], pa.float64()),
            pa.array([np.packbits(b[2]).tobytes() for b in best], pa.binary()),
        ], names=["tree", "node", "weight", "total", "squares", "feature", "gain", "right"])

    return sums.groupBy("tree", "first").applyInArrow(splits, SPLITS)


def spark_forest(estimator: RandomForestRegressor, rows: DataFrame, trees: list[Tree], found: list[list], binning: Binning, mean: float) -> RandomForestRegressionModel:
    """The grown trees as a Spark ML model, by way of its storage format."""
    spark, path, nodes = rows.sparkSession, new_run_dir(rows.sparkSession, "forest"), []
    for number, (tree, rows_of_tree) in enumerate(zip(trees, found)):
        for i, r in enumerate(rows_of_tree):
            offset = mean + tree.offset[i]
            total, squares = r.total + r.weight * offset, r.squares + 2 * offset * r.total + r.weight * offset**2
            split, child = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}, int(tree.child[i])
            if child != i:
                left, thresholds = np.flatnonzero(np.unpackbits(tree.right[i]) == 0), binning.thresholds[r.feature]
                left = left[left < binning.sizes[r.feature]]
                split = {
                    "featureIndex": r.feature, "numCategories": int(binning.sizes[r.feature]) if thresholds is None else -1,
                    "leftCategoriesOrThreshold": left.astype(float).tolist() if thresholds is None else [float(thresholds[left[-1]])],
                }
            nodes.append({"treeID": number, "nodeData": {
                "id": i, "prediction": total / r.weight, "impurity": max(0.0, r.squares / r.weight - (r.total / r.weight) ** 2),
                "impurityStats": [r.weight, total, squares], "rawCount": int(r.weight), "gain": r.gain / r.weight if child != i else -1.0,
                "leftChild": child if child != i else -1, "rightChild": child + 1 if child != i else -1, "split": split,
            }})
    # A forest of single leaves brings the settings; its nodes are replaced.
    estimator.copy({estimator.maxDepth: 0}).fit(rows.limit(estimator.getMaxBins())).write().save(path)
    spark.createDataFrame(pa.Table.from_pylist(nodes, NODES)).write.mode("overwrite").parquet(f"{path}/data")
    model = estimator._copyValues(RandomForestRegressionModel.load(path))
    model._transfer_params_to_java()
    return model


def grow_forest(estimator: RandomForestRegressor, rows: DataFrame) -> RandomForestRegressionModel:
    """Fits a forest with the estimator's trees, depth, bins and seed on all of ``rows`` (features, label).

    Every tree has its own bootstrap sample, and every node a third of the features to choose from.
    """
    seed, count = estimator.getSeed() % (1 << 63), estimator.getNumTrees()
    n, mean = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    binning = fit_binning(rows, estimator.getMaxBins())
    width, size = len(binning.sizes), int(binning.sizes.max())
    least, most = ROWS_PER_TASK
    tasks = max(ceil(n / most), min(ceil(n / least), rows.rdd.getNumPartitions()))
    shares = binned_blocks(rows, binning, mean).withColumn("share", F.pmod(F.col("part") + F.col("number"), F.lit(tasks)))
    blocks = shares.repartitionById(tasks, "share").drop("share").persist(StorageLevel.DISK_ONLY)
    trees, found = [Tree(size) for _ in range(count)], [[] for _ in range(count)]
    try:
        for level in range(estimator.getMaxDepth() + 1):
            choices = 0 if level == estimator.getMaxDepth() else width if count == 1 else ceil(width / 3)
            for number, tree in enumerate(trees):
                random = np.random.default_rng([seed, number, level]).random((len(tree.child) - tree.first, width))
                tree.chosen = np.argsort(random, axis=1)[:, :choices]
            splits = [[] for _ in trees]
            for row in level_splits(level_sums(blocks, trees, level, binning.sizes, seed), trees, binning).collect():
                splits[row.tree].append(row)
            for tree, new, known in zip(trees, splits, found):
                new.sort(key=lambda r: r.node)
                known += new
                right = np.frombuffer(b"".join(r.right for r in new), np.uint8).reshape(len(new), -1)
                if new:
                    tree.split(np.array([r.feature for r in new]), right, np.array([r.total / r.weight for r in new]))
            if not any(map(any, splits)):
                break
    finally:
        blocks.unpersist()
    return spark_forest(estimator, rows, trees, found, binning, mean)
