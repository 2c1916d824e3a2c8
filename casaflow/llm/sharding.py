"""Shards from a weighted hash tree of regions, racks and shards.

A document goes down the tree from the top. At each node every child draws a
number from the document's id and the child's name, divided by the child's
weight, and the smallest draw wins. A child's share of the documents is its
share of the weight. A changed weight only moves documents into or out of the
subtree below it.

The standard tree fills regions of three racks with four shards each. The
shard after a full region opens a region of its own, so the others keep their
weights and documents move to the new shard only.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.places import with_places
from casaflow.llm.tables import written
from casaflow.sources.tables import read_table

SHARDS, RACK_SHARDS, REGION_RACKS = 24, 4, 3


def standard_tree(shards: int) -> dict[str, float]:
    """Weight of each shard by its path ``region/rack/shard``."""
    per_region = RACK_SHARDS * REGION_RACKS
    return {f"{s // per_region}/{s // RACK_SHARDS}/{s}": 1.0 for s in range(shards)}


def shard_of(key: Column, tree: dict[str, float]) -> Column:
    """Number of the shard that a key belongs to; a null key has one shard too."""
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for path, weight in tree.items():
        parts = path.split("/")
        for depth in range(len(parts)):
            children["/".join(parts[:depth])]["/".join(parts[:depth + 1])] += weight
    depth = max(path.count("/") for path in tree) + 1

    def draw(name: str, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) * 2.0 ** -53
        return F.struct((-F.log(unit) / weight).alias("draw"), F.lit(name).alias("name"))

    def below(node: str, level: int) -> Column:
        options = children[node]
        if level == depth:
            return F.lit(int(node.rpartition("/")[2]))
        if len(options) == 1:
            return below(next(iter(options)), level + 1)
        winner = F.array_min(F.array(*[draw(n, w) for n, w in options.items()]))["name"]
        if level == depth - 1:
            return F.substring_index(winner, "/", -1).cast("int")
        # one-element array, so that the winner is drawn once for all branches
        branches = lambda w: F.coalesce(*[F.when(w == n, below(n, level + 1)) for n in options])
        return F.transform(F.array(winner), branches)[0]

    return below("", 0)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row, by its ``doc_id`` and the number of shards alone.

    Columns: ``doc_id``, ``size`` (bytes of the text and eight more),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (from 0 without gaps in each
    shard) and ``grown_shard``, the shard if there were one more. Null texts
    have no bytes. Rows with equal ids share a shard, null ids too.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(docs.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), standard_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), standard_tree(shards + 1)).alias("grown_shard")), "shards")
    parts = ceil(sqrt(max(1, rows.count())))
    spread = rows.withColumn("part", F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(parts)))
    placed = with_places(spread, "shard", "part", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("place").alias("slot"), "grown_shard")


def run_assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards, and its shard if there were 25."""
    return assign_shards(read_table(spark, folder, "documents"))
