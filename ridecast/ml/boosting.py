"""Boosted regression trees for absolute error, fitted on Spark one tree level at a time.

Every feature value is replaced once by the number of its bin. The rows then
stay in the executors as a few compact arrays. For each level of a tree, one
job counts rows and adds up targets per node, feature and bin; the best splits
follow from these sums, whose size depends on the depth of the trees and not on
the number of rows.

The first tree learns the label, and each later one the sign of what the trees
before it leave over, which is the gradient of the absolute error. Signs are
counted, not added up as fractions, so the way in which rows are dealt out
changes nothing.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.session import checkpoint_root, remove_written

# Rows from which the bins' limits are taken; all rows are learned from.
LIMIT_ROWS = 50_000
BLOCK_ROWS, LEAST_ROWS = 250_000, 20_000
CHECKPOINT_ROUNDS = 50
# A node that isn't split sends all rows to the left.
ALL_LEFT = math.inf


@dataclass
class Tree:
    """A full binary tree: ``feature`` and ``limit`` of each inner node, level by level, and the ``value`` of each leaf.

    Rows with at most ``limit`` in ``feature`` go left.
    """

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    weight: float

    def apply(self, columns: np.ndarray) -> np.ndarray:
        """What the tree adds to the prediction of each row; ``columns`` holds one line per feature."""
        return self.weight * self.value[_places(columns, self.feature, self.limit)]


@dataclass
class Block:
    """Rows of one partition: bin numbers by feature, labels and the prediction so far."""

    bins: np.ndarray
    label: np.ndarray
    predicted: np.ndarray

    def after(self, tree: Tree) -> Block:
        return Block(self.bins, self.label, self.predicted + tree.apply(self.bins))


def _places(columns: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The position of each row among the nodes below the given levels."""
    n = columns.shape[1]
    flat, rows, place = columns.reshape(-1), np.arange(n), np.zeros(n, dtype=np.int64)
    start = 0
    while start < len(feature):
        node = start + place
        place = 2 * place + (flat[feature[node] * n + rows] > limit[node])
        start = 2 * start + 1
    return place


def bin_limits(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Ascending limits between at most ``max_bins`` bins with about as many ``values`` each."""
    found, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    middles = found[:-1] + np.diff(found) / 2
    if len(found) <= max_bins:
        return middles
    stride = counts.sum() / max_bins
    limits, target = [], stride
    reached = np.cumsum(counts)
    for middle, before, after in zip(middles, reached[:-1].tolist(), reached[1:].tolist(), strict=True):
        if abs(before - target) < abs(after - target):
            limits.append(middle)
            target += stride
    return np.array(limits[: max_bins - 1])


def _blocks(rows: DataFrame, features: Sequence[str], label: str, limits: list[np.ndarray], n_rows: int) -> RDD:
    """The rows as one ``Block`` per partition, spread evenly over the cores."""

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, labels = [], []
        for batch in batches:
            bins.append(np.stack([np.searchsorted(at, batch[c].to_numpy()) for c, at in zip(features, limits, strict=True)]).astype(np.uint8))
            labels.append(batch[label].to_numpy(dtype=float))
        if labels:
            yield pd.DataFrame({"bins": [np.concatenate(bins, axis=1).tobytes()], "label": [np.concatenate(labels).tobytes()]})

    def block(row) -> Block:
        labels = np.frombuffer(row.label)
        return Block(np.frombuffer(row.bins, dtype=np.uint8).reshape(len(features), -1), labels, np.zeros(len(labels)))

    cores = rows.sparkSession.sparkContext.defaultParallelism
    # Starting a task takes as long as counting the rows of a small block.
    n_blocks = min(cores * math.ceil(n_rows / (cores * BLOCK_ROWS)), math.ceil(n_rows / LEAST_ROWS))
    return rows.select(*features, label).repartition(n_blocks).mapInPandas(binned, "bins binary, label binary").rdd.map(block)


def _level_sums(block: Block, feature: np.ndarray, limit: np.ndarray, n_bins: int, first: bool) -> np.ndarray:
    """Number of rows and sum of targets per node of the next level, feature and bin."""
    if not gc.get_freeze_count():
        # A worker collects garbage after every task, which takes longer than the task unless imported modules are left out.
        gc.freeze()
    n_nodes = len(feature) + 1
    shape = (n_nodes, n_bins)
    place = _places(block.bins, feature, limit)
    if first:
        at = place * n_bins
        pairs = [(np.bincount(at + b, minlength=n_nodes * n_bins), np.bincount(at + b, block.label, n_nodes * n_bins)) for b in block.bins]
        return np.array([[count.reshape(shape), total.reshape(shape)] for count, total in pairs])
    at = (place + n_nodes * (block.label >= block.predicted)) * n_bins
    signs = np.array([np.bincount(at + b, minlength=2 * n_nodes * n_bins).reshape(2, *shape) for b in block.bins])
    down, up = signs[:, 0], signs[:, 1]
    return np.stack([up + down, up - down], axis=1).astype(np.int32)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of each node's best split, and the mean targets of its two sides.

    The best split lowers the squared error most. A node without any is not
    split, and its sides share its mean.
    """
    count, total = np.cumsum(sums.transpose(1, 2, 0, 3).astype(float), axis=3)
    all_count, all_total = count[:, :1, -1:], total[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        left, right, whole = total / count, (all_total - total) / (all_count - count), all_total / all_count
        gain = total * left + (all_total - total) * right - all_total * whole
    gain = np.where((count > 0) & (count < all_count), gain, 0.0).reshape(len(count), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(count))
    split = gain[nodes, best] > 0
    feature, last = np.divmod(best, sums.shape[3])
    sides = np.stack([left[nodes, feature, last], right[nodes, feature, last]], axis=1)
    mean = np.nan_to_num(whole[:, 0])
    return np.where(split, feature, 0), np.where(split, last, ALL_LEFT), np.where(split[:, None], sides, mean)


def _grow(blocks: RDD, depth: int, n_bins: int, first: bool, weight: float) -> Tree:
    """The next tree, with bin numbers as limits."""
    feature, limit, value = np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(1)
    for _ in range(depth):
        sums = blocks.map(lambda block, f=feature, at=limit: _level_sums(block, f, at, n_bins, first)).collect()
        features, limits, sides = _best_splits(np.sum(sums, axis=0, dtype=float))
        # Rows never reach the right side of a node that isn't split, nor what lies below it.
        feature, limit, value = np.append(feature, features), np.append(limit, limits), sides.reshape(-1)
    return Tree(feature, limit, value, weight)


@dataclass
class TreeEnsemble:
    """Fitted trees whose sum is the prediction; ``features`` names the columns that they read."""

    features: list[str]
    trees: list[Tree]

    def predicted(self) -> Column:
        """The prediction for a row that has the feature columns, as doubles."""
        trees = self.trees

        @F.pandas_udf("double")
        def total(*columns: pd.Series) -> pd.Series:
            values = _lines(columns)
            return pd.Series(sum(tree.apply(values) for tree in trees))

        return total(*self.features)

    def errors(self, rows: DataFrame, label: str) -> list[float]:
        """Mean absolute error on ``rows`` of the first tree, of the first two, and so on."""
        features, trees = self.features, self.trees

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals, n = np.zeros(len(trees)), 0
            for batch in batches:
                values, left = _lines([batch[c] for c in features]), batch[label].to_numpy(dtype=float)
                for i, tree in enumerate(trees):
                    left = left - tree.apply(values)
                    totals[i] += np.abs(left).sum()
                n += len(batch)
            if n:
                yield pd.DataFrame({"tree": range(len(trees)), "total": totals, "n": n})

        found = rows.select(*features, label).mapInPandas(sums, "tree int, total double, n bigint")
        means = found.groupBy("tree").agg((F.sum("total") / F.sum("n")).alias("error"))
        return [row.error for row in means.orderBy("tree").collect()]

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree."""
        rows = [(i, t.weight, [self.features[f] for f in t.feature], t.limit.tolist(), t.value.tolist()) for i, t in enumerate(self.trees)]
        schema = "tree int, weight double, feature array<string>, limit array<double>, value array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        features = sorted({name for row in rows for name in row.feature})
        number = {name: i for i, name in enumerate(features)}
        return cls(features, [Tree(np.array([number[f] for f in r.feature]), np.array(r.limit), np.array(r.value), r.weight) for r in rows])


def _lines(columns: Sequence[pd.Series]) -> np.ndarray:
    # NaN counts as larger than any limit, as it does among the bins.
    return np.nan_to_num(np.stack([c.to_numpy(dtype=float) for c in columns]), nan=math.inf, posinf=math.inf, neginf=-math.inf)


def fit_trees(
    rows: DataFrame, features: Sequence[str], label: str, n_trees: int, step_size: float, max_depth: int, max_bins: int, seed: int
) -> TreeEnsemble:
    """Boost ``n_trees`` trees on all ``rows``; features are doubles without nulls, ``max_bins`` is at most 256."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("no rows to learn from")
    seen = rows.select(*features)
    seen = (seen if n_rows <= LIMIT_ROWS else seen.sample(LIMIT_ROWS / n_rows, seed)).toPandas()
    limits = [bin_limits(seen[c].to_numpy(), max_bins) for c in features]

    blocks = _blocks(rows, features, label, limits, n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    trees, before, saved = [], None, None
    for i in range(n_trees):
        tree = _grow(blocks, max_depth, max_bins, first=not i, weight=step_size if i else 1.0)
        trees.append(tree)
        if before is not None:
            before.unpersist()
        if blocks.isCheckpointed():
            # Only the newest copy is needed to go on after the loss of an executor.
            if saved:
                remove_written(spark, saved)
            saved = blocks.getCheckpointFile()
        if i + 1 < n_trees:
            before, blocks = blocks, blocks.map(lambda block, tree=tree: block.after(tree)).persist(StorageLevel.MEMORY_AND_DISK)
            if (i + 1) % CHECKPOINT_ROUNDS == 0:
                blocks.checkpoint()
    blocks.unpersist()
    if saved:
        remove_written(spark, saved)
    return TreeEnsemble(list(features), [replace(t, limit=_values(t, limits)) for t in trees])


def _values(tree: Tree, limits: list[np.ndarray]) -> np.ndarray:
    """The tree's limits as feature values instead of bin numbers."""
    return np.array([limits[f][int(at)] if at < ALL_LEFT else ALL_LEFT for f, at in zip(tree.feature, tree.limit, strict=True)])
