"""Regression trees of squared error that are deep and learn from many rows.

MLlib passes over all rows for every few thousand nodes, so a deep tree over
millions of rows takes hundreds of passes. Here it grows only the top of such a
tree, down to leaves of some ten thousand rows. The rows of each leaf are then
brought together, and the branch below it is grown in one task. All levels
choose among the same cut points, quantiles of each feature. A set that is no
larger than one branch is left to MLlib alone.

The branches are a table with one row for each leaf of the top. They are never
gathered in one place: rows to be valued go to the branch that they belong to.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.models.boosting import bin_edges, with_bins
from casaflow.session import fresh_path

BRANCH_ROWS = 1 << 15       # rows of an average branch
NODES_AT_ONCE = 1024        # bounds the memory for sums
BRANCH_SCHEMA = "leaf double, feature array<int>, cut array<int>, child array<int>, value array<double>"


def grow_branch(bins: np.ndarray, y: np.ndarray, max_depth: int) -> tuple[np.ndarray, ...]:
    """``feature, cut, child, value`` of each node; ``bins`` is a row x feature matrix.

    Rows whose bin is above the cut go to node ``child + 1``, the others to ``child``. Leaves have feature -1.
    """
    most, width, n_feat = 2 * len(y), int(bins.max()) + 1, bins.shape[1]
    feature, cut, child = np.full(most, -1), np.zeros(most, int), np.zeros(most, int)
    value, used, mean = np.zeros(most), 1, y.mean()
    y = y - mean            # keeps rounding errors small
    todo = [(np.arange(len(y)), np.zeros(len(y), int), np.zeros(1, int), 0)]
    while todo:
        rows, place, nodes, depth = todo.pop()
        k = len(nodes)
        if k > NODES_AT_ONCE:
            low = place < k // 2
            todo += [(rows[low], place[low], nodes[:k // 2], depth),
                     (rows[~low], place[~low] - k // 2, nodes[k // 2:], depth)]
            continue
        own = y[rows]
        size, total = np.bincount(place, minlength=k), np.bincount(place, own, k)
        value[nodes] = total / size
        if depth == max_depth:
            continue
        left_n, left_y = np.zeros((k, n_feat, width)), np.zeros((k, n_feat, width))
        for f in range(n_feat):
            cell = place * width + bins[rows, f]
            left_n[:, f] = np.bincount(cell, minlength=k * width).reshape(k, width).cumsum(axis=1)
            left_y[:, f] = np.bincount(cell, own, k * width).reshape(k, width).cumsum(axis=1)
        right_n, right_y = size[:, None, None] - left_n, total[:, None, None] - left_y
        gain = np.where((left_n > 0) & (right_n > 0), left_y ** 2 / np.maximum(left_n, 1)
                        + right_y ** 2 / np.maximum(right_n, 1), -np.inf).reshape(k, -1)
        best = gain.argmax(axis=1)
        pays = gain[np.arange(k), best] - total ** 2 / size > 1e-12 * np.bincount(place, own ** 2, k)
        grown = nodes[pays]
        feature[grown], cut[grown] = best[pays] // width, best[pays] % width
        child[grown] = used + 2 * np.arange(len(grown))
        used += 2 * len(grown)
        if len(grown):
            rows, place = rows[pays[place]], (pays.cumsum() - 1)[place[pays[place]]]
            right = bins[rows, feature[grown][place]] > cut[grown][place]
            todo.append((rows, 2 * place + right, np.arange(used - 2 * len(grown), used), depth + 1))
    return feature[:used], cut[:used], child[:used], value[:used] + mean


def branch_values(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray,
                  value: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    node = np.zeros(len(bins), int)
    rows = np.flatnonzero(feature[node] >= 0)
    while len(rows):
        at = node[rows]
        node[rows] = child[at] + (bins[rows, feature[at]] > cut[at])
        rows = rows[feature[node[rows]] >= 0]
    return value[node]


class DeepTreeModel:
    """The top of a tree and the table of its branches."""

    def __init__(self, top, edges: list[list[float]], branches: DataFrame):
        self.top, self.edges, self.branches = top, edges, branches

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``; the ``features`` vector is dropped."""
        kept = [c for c in rows.columns if c != "features"]
        placed = self.top.transform(binned(rows, self.edges)).select(*kept, "bins", "leaf")

        def values(part: pd.DataFrame, branch: pd.DataFrame) -> pd.DataFrame:
            if part.empty:
                return part[kept].assign(prediction=0.0)
            tree = [np.asarray(branch[c].iloc[0]) for c in ("feature", "cut", "child", "value")]
            return part[kept].assign(prediction=branch_values(np.vstack(part["bins"]), *tree))

        schema = placed.select(*kept, F.lit(0.0).alias("prediction")).schema
        return placed.groupBy("leaf").cogroup(self.branches.groupBy("leaf")).applyInPandas(values, schema)


def binned(rows: DataFrame, edges: list[list[float]]) -> DataFrame:
    """Add ``bins``, the bin of each feature, and the same as a vector ``cells``."""
    names = [f"_x{i}" for i in range(len(edges))]
    split = rows.withColumns({c: vector_to_array("features")[i] for i, c in enumerate(names)})
    return with_bins(split, names, edges).drop(*names).withColumn(
        "cells", array_to_vector(F.col("bins").cast("array<double>")))


def fit_deep_tree(train: DataFrame, max_depth: int = 30, bins: int = 64, seed: int = 42,
                  branch_rows: int = BRANCH_ROWS):
    """Fit a tree to ``label`` on the vector ``features``; the model's ``transform`` adds ``prediction``."""
    n = train.count()
    if n <= branch_rows:
        return DecisionTreeRegressor(maxDepth=max_depth, maxBins=bins, minInstancesPerNode=1, seed=seed).fit(train)
    n_feat = train.first()["features"].size
    names = [f"_x{i}" for i in range(n_feat)]
    edges = bin_edges(train.select(*[vector_to_array("features")[i].alias(c) for i, c in enumerate(names)]), names, bins)
    rows = binned(train, edges).select("cells", "bins", "label")
    depth = min(max_depth, math.ceil(math.log2(n / branch_rows)))
    top = DecisionTreeRegressor(featuresCol="cells", leafCol="leaf", maxDepth=depth, maxBins=bins + 1,
                                minInstancesPerNode=1, seed=seed).fit(rows)

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        tree = grow_branch(np.vstack(part["bins"]), part["label"].to_numpy(dtype=float), max_depth - depth)
        return pd.DataFrame([[part["leaf"].iloc[0], *tree]], columns=["leaf", "feature", "cut", "child", "value"])

    path = fresh_path(train.sparkSession, "tree-branches")
    top.transform(rows).select("leaf", "bins", "label").groupBy("leaf").applyInPandas(grow, BRANCH_SCHEMA).write.parquet(path)
    return DeepTreeModel(top, edges, train.sparkSession.read.parquet(path))
