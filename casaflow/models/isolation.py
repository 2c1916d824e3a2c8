"""Isolation forest (Liu, Ting and Zhou, 2008) as a Spark ML estimator.

Fitting: every tree draws ``sample_size`` rows by a seeded hash of (tree,
row id). Rows are offered to a tree with a probability that oversamples the
target threefold, then the smallest hashes are kept, so each tree's group
is bounded (about ``3 * sample_size`` rows) however large the table is. The
trees are grown in ``groupBy(tree).applyInPandas``; the forest (at most
``trees * (2^(depth+1) - 1)`` nodes) is collected and broadcast.

Scoring: ``mapInPandas`` walks all trees over each Arrow batch with numpy.
A row's score is ``2^(-mean path / c(sample_size))``; above 0.5 it is an
outlier (the usual automatic threshold).
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER = 0.5772156649
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def uniform_hash(seed: int, *cols: F.Column) -> F.Column:
    """A seeded draw in [0, 1) from the hash of ``cols``; the same on every rerun."""
    h = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return h / F.lit(float(2 ** 63))


def uniform_draws(seed: int, keys: np.ndarray) -> np.ndarray:
    """The draws of :func:`uniform_hash` for one column of 64-bit integers, with numpy."""
    first, second, third, fourth, fifth = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def rotate(h, bits):
        return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))

    def finish(h):
        h = (h ^ (h >> np.uint64(33))) * second
        h = (h ^ (h >> np.uint64(29))) * third
        return h ^ (h >> np.uint64(32))

    start = np.array([seed & 0xFFFFFFFF], np.uint64) * first ^ (fifth + np.uint64(42 + 4))
    start = finish(rotate(start, 23) * second + third)
    h = (start + fifth + np.uint64(8)) ^ rotate(keys.view(np.uint64) * second, 31) * first
    h = finish(rotate(h, 27) * first + fourth)
    return (h & np.uint64(0x7FFFFFFFFFFFFFFF)) / float(2 ** 63)


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes ``(node, feature, threshold, left, right, size, depth)``; leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node_id][1], nodes[node_id][2] = f, t
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean path length over the forest for each row of ``x``."""
    total = np.zeros(len(x))
    for tree in forest["trees"]:
        feature, threshold = tree["feature"], tree["threshold"]
        left, right, extra = tree["left"], tree["right"], tree["leaf_extra"]
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        active = feature[node] >= 0
        while active.any():
            f = feature[node[active]]
            go_left = x[active, f] < threshold[node[active]]
            node[active] = np.where(go_left, left[node[active]], right[node[active]])
            depth[active] += 1
            active = feature[node] >= 0
        total += depth + extra[node]
    return total / len(forest["trees"])


class IsolationForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    forestJson = Param(Params._dummy(), "forestJson", "the fitted trees", TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows per tree", TypeConverters.toInt)
    threshold = Param(Params._dummy(), "threshold", "outlier score cut", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, forestJson=None, inputCols=None, sampleSize=256, threshold=0.5):
        super().__init__()
        self._setDefault(sampleSize=256, threshold=0.5)
        self._set(**self._input_kwargs)

    def forest(self) -> dict:
        raw = json.loads(self.getOrDefault(self.forestJson))
        trees = []
        for t in raw["trees"]:
            arr = {k: np.asarray(v) for k, v in t.items()}
            arr["leaf_extra"] = np.array([average_path(s) for s in arr["size"]])
            trees.append(arr)
        return {"trees": trees}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        norm = average_path(self.getOrDefault(self.sampleSize))
        cut = self.getOrDefault(self.threshold)
        forest = dataset.sparkSession.sparkContext.broadcast(self.forest())
        schema = dataset.schema.simpleString()[len("struct<"):-1]
        out_schema = f"{schema},anomaly_score double,outlier boolean"

        def score(batches):
            model = forest.value
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                s = np.power(2.0, -path_lengths(x, model) / norm) if len(x) else np.zeros(0)
                yield pdf.assign(anomaly_score=s, outlier=s > cut)

        return dataset.mapInPandas(score, out_schema)


class IsolationForest(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    idCols = Param(Params._dummy(), "idCols", "columns identifying a row", TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "trees", TypeConverters.toInt)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows per tree", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth limit (default ceil(log2(sampleSize)))",
                     TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, idCols=None, numTrees=100, sampleSize=256, maxDepth=-1,
                 seed=42):
        super().__init__()
        self._setDefault(numTrees=100, sampleSize=256, maxDepth=-1, seed=42,
                         idCols=["property_id", "landed_at"])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        cols = self.getOrDefault(self.inputCols)
        ids = self.getOrDefault(self.idCols)
        trees, size, seed = (self.getOrDefault(self.numTrees), self.getOrDefault(self.sampleSize),
                             self.getOrDefault(self.seed))
        depth = self.getOrDefault(self.maxDepth)
        depth = depth if depth > 0 else max(int(math.ceil(math.log2(max(size, 2)))), 1)
        n = dataset.count()
        take = min(size, n)
        p = min(1.0, 3.0 * take / max(n, 1) + 1e-12)
        def u(t: F.Column) -> F.Column:
            return uniform_hash(seed, t, *[F.col(c) for c in ids])

        offered = dataset.select(*cols, F.explode(F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                        lambda t: F.struct(t.alias("tree"), u(t).alias("u"))),
            lambda s: s["u"] < F.lit(p))).alias("s")).select(*cols, "s.tree", "s.u")
        ranked = offered.withColumn("rk", F.row_number().over(
            Window.partitionBy("tree").orderBy("u")))
        sample = ranked.filter(F.col("rk") <= take).drop("rk", "u")

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            t = int(pdf["tree"].iloc[0])
            rng = np.random.default_rng([seed, t])
            nodes = grow_tree(pdf[cols].to_numpy(dtype=float), rng, depth)
            out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right",
                                               "size", "depth"])
            out.insert(0, "tree", t)
            return out

        nodes = sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
        forest = {"trees": []}
        for _, part in nodes.sort_values(["tree", "node"]).groupby("tree"):
            forest["trees"].append({k: part[k].tolist() for k in
                                    ("feature", "threshold", "left", "right", "size")})
        return IsolationForestModel(forestJson=json.dumps(forest), inputCols=cols, sampleSize=take)
