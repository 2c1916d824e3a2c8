"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.tables import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: columns ``node`` and ``root``, its smallest node.

    Alternates two steps until nothing changes. First every node links its
    larger neighbours to its smallest one, then its smaller neighbours. Each
    step keeps components connected and shortens the way to the smallest
    node, so the number of steps grows with the logarithm of a component's
    width. A node's minimum is a combined aggregate, written before it is
    joined, so a node with very many neighbours is split over tasks.
    """
    edges = written(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = written(larger.distinct(), "links")
        least = written(larger.groupBy("u").agg(F.min("v").alias("m")), "least")
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(_downward(smaller.union(least)), "links")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
