"""Exact nearest vectors by inner product, selected with histograms.

Queries are taken in blocks of bounded size. For each block, every vector is
scored against every query in the tasks that read the vectors. What a pass
returns is one histogram of scores per query, over an interval known to hold
the k-th best score. The interval shrinks to the bar in which the k-th score
falls, until the score is known exactly. A last pass returns the vectors that
reach it. No list of candidates is kept meanwhile, and the passes cost the
same for any k.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.tables import written
from casaflow.sources.tables import read_table

BARS = 512
BLOCK_BYTES = 1 << 19       # of one block's queries: 1,024 of 64 components


def _scores(batches: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray):
    """Ids of some vectors and their scores for all queries; a query's own vector scores minus infinity."""
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.iloc[at:at + 1024]
            own = part["vec_id"].to_numpy(np.int64)
            scores = queries @ np.stack(part["vector"].to_numpy()).T
            scores[ids[:, None] == own] = -np.inf
            yield own, scores


def _histograms(ids, queries, low, high, width):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(ids), BARS), np.int64)
        row = np.arange(len(ids))[:, None] * BARS
        for _, scores in _scores(batches, ids, queries):
            bar = np.floor((scores - low[:, None]) / width)
            inside = (bar >= 0) & (bar < BARS) & (scores < high[:, None])
            total += np.bincount((row + np.where(inside, bar, 0).astype(np.int64))[inside],
                                 minlength=total.size).reshape(total.shape)
        for first in range(0, len(ids), 64):
            yield pd.DataFrame({"first": [first], "counts": [total[first:first + 64].tobytes()]})
    return run


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"first": rows["first"].iloc[:1], "counts": [total.tobytes()]})


def _reaching(ids, queries, least, k):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, scores in _scores(batches, ids, queries):
            query, vector = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            found = pd.DataFrame({"query_id": ids[query], "number": query, "vec_id": own[vector],
                                  "score": scores[query, vector].astype(np.int64)})
            found = found.sort_values(["number", "score", "vec_id"], ascending=[True, False, True])
            yield found[found.groupby("number").cumcount() < k]
    return run


def _kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> np.ndarray:
    """The k-th best score of every query; minus infinity where there are fewer vectors."""
    reach = np.ceil(np.sqrt((queries ** 2).sum(1)) * longest) + 1
    low, wanted = -reach, np.full(len(ids), k)
    width = float(max(1, ceil(2 * reach.max() / BARS)))
    high, short = low + BARS * width, np.zeros(len(ids), bool)
    while True:
        parts = vectors.mapInPandas(_histograms(ids, queries, low, high, width), "first int, counts binary").groupBy(
            "first").applyInPandas(_add, "first int, counts binary").collect()
        counts = np.zeros((len(ids), BARS), np.int64)
        for part in parts:
            own = np.frombuffer(part["counts"], np.int64).reshape(-1, BARS)
            counts[part["first"]:part["first"] + len(own)] = own
        above = np.cumsum(counts[:, ::-1], 1)[:, ::-1]       # at or above each bar
        short |= above[:, 0] < wanted
        bar = np.maximum((above >= wanted[:, None]).sum(1) - 1, 0)
        higher = np.append(above, np.zeros((len(ids), 1), np.int64), 1)[np.arange(len(ids)), bar + 1]
        low, wanted = low + bar * width, np.where(short, 0, wanted - higher)
        high = low + width
        if width == 1:
            return np.where(short, -np.inf, low)
        width = float(ceil(width / BARS))


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` best vectors for every row that fulfils the SQL condition ``is_query``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; scores are exact below 2**53. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller id. Rows with a null id, a
    null or empty vector, or null or non-finite components take no part.
    Vectors of other lengths than the query's aren't compared with it, nor are
    rows with its own id. A repeated row counts as often as it occurs; a
    repeated query gives its rows once for each time.
    """
    spark = vectors.sparkSession
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = written(vectors.select("vec_id", "vector").where("vec_id is not null and size(vector) > 0").where(fit)
                   .withColumn("width", F.size("vector")).withColumn("length", length), "vectors")
    found = spark.createDataFrame([], "query_id long, number long, vec_id long, score long")
    sizes = rows.groupBy("width").agg(
        F.max("length").alias("longest"), F.count_if(F.expr(is_query)).alias("queries")).where("queries > 0").collect()
    for kind in sizes:
        own = rows.where(F.col("width") == kind["width"])
        blocks = ceil(kind["queries"] * kind["width"] * 8 / BLOCK_BYTES)
        for block in range(blocks):
            asked = own.where(is_query).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select(
                "vec_id", "vector").toPandas()
            if len(asked):
                ids, queries = asked["vec_id"].to_numpy(np.int64), np.stack(asked["vector"].to_numpy())
                least = _kth_scores(own.select("vec_id", "vector"), ids, queries, kind["longest"], k)
                found = found.union(written(own.select("vec_id", "vector").mapInPandas(
                    _reaching(ids, queries, least, k), "query_id long, number long, vec_id long, score long"), "found"))
    rank = F.row_number().over(Window.partitionBy("query_id", "number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding, with components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, folder, "embeddings").where(plain).select("vec_id", steps.alias("vector"))
    return exact_top_k(rows, "vec_id % 50 = 0")
