"""Near-duplicate documents by circulant MinHash and exact verification.

Two documents are linked if the sets of their ``shingle`` consecutive words
overlap by at least ``threshold`` percent of their union. Groups are the
connected components of these links.

1. A first fixed permutation places every shingle on a circle of 2**32
   positions. A second one orders the circle. Coordinate ``k`` of a signature
   is the smallest rank after the circle is turned by ``k``, so two
   permutations serve all coordinates.
2. Four coordinates make a band. Texts that share a band are candidates. With
   32 bands, a pair at 75 % is missed in 1 of 200,000 cases.
3. Each candidate is compared on the full shingle sets. Within a band, texts
   are first compared with the band's smallest and largest member only. What
   these links join needs no further comparison, so a group of thousands of
   copies costs a few comparisons per copy.
4. Bands whose members are still apart may hide more links. Two sets that
   overlap enough share one of their rarest shingles (a quarter of the set is
   always enough to look at), so only texts that do are compared. Thousands of
   different texts around one common passage have rare shingles of their own
   and are never paired.

Equal texts are one node from the start, known by a 64-bit hash.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.graph import connected_components
from casaflow.llm.tables import written
from casaflow.llm.words import as_bytes, mix, runs, word_hashes
from casaflow.sources.tables import read_table

BANDS, ROWS = 32, 4
_U32, _U64 = np.uint32, np.uint64
_PIECE = 1 << 15  # shingles handled at once, so that they stay in the processor's cache


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, a text without words has none."""
    words, _ = word_hashes(as_bytes(text, lower=True))
    if not len(words):
        return words
    return np.unique(runs(words, min(shingle, len(words))))


def turned_minima(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Signatures of non-empty sets: one row per set, one column per turn of the circle."""
    out = np.full((len(sets), coordinates), 0xFFFFFFFF, _U32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate(sets) >> _U64(32)).astype(_U32) if sets else np.empty(0, _U32)
    for at in range(0, len(place), _PIECE):
        own, here = owner[at:at + _PIECE], place[at:at + _PIECE]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        rank, shifted = np.empty_like(here), np.empty_like(here)
        for k in range(coordinates):
            np.add(here, _U32(k), out=rank)
            for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
                np.right_shift(rank, _U32(shift), out=shifted)
                np.bitwise_xor(rank, shifted, out=rank)
                np.multiply(rank, _U32(factor), out=rank)
            np.right_shift(rank, _U32(16), out=shifted)
            np.bitwise_xor(rank, shifted, out=rank)
            column = out[own[first], k]
            out[own[first], k] = np.minimum(column, np.minimum.reduceat(rank, first))
    return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per signature and band; keys of different bands don't meet."""
    parts = signatures.reshape(len(signatures), bands, rows).astype(_U64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=_U64), parts.shape[:2])
    for r in range(rows):
        keys = mix(keys ^ parts[:, :, r])
    return keys


def _describe(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = [shingle_set(t, shingle) for t in part["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = np.zeros((len(sets), bands), np.int64)
                if sizes.any():
                    keys[sizes > 0] = band_keys(turned_minima([s for s in sets if len(s)], bands * rows),
                                                bands, rows).view(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"], "node": part["node"],
                                    "n_shingles": sizes, "bands": list(keys)})
    return run


def _similar(shingle: int, threshold: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = OrderedDict()

        def known(node: int, text: str) -> np.ndarray:
            if node not in seen:
                if len(seen) >= 64:
                    seen.popitem(last=False)
                seen[node] = shingle_set(text, shingle)
            return seen[node]

        for batch in batches:
            keep = []
            for a, b, left, right in zip(batch["a"], batch["b"], batch["left"], batch["right"]):
                x, y = shingle_set(left, shingle), known(b, right)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _rare_partners(texts: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Pairs with different ``root`` that share one of the rarest shingles of both.

    The first shared shingle, counted from the rarest, also bounds the overlap:
    whatever is rarer isn't shared.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                sets = [shingle_set(text, shingle) for text in part["text"]]
                sizes = np.array([len(s) for s in sets])
                yield pd.DataFrame({"node": np.repeat(part["node"].to_numpy(), sizes),
                                    "root": np.repeat(part["root"].to_numpy(), sizes),
                                    "n": np.repeat(sizes, sizes), "shingle": np.concatenate(sets).view(np.int64)})

    found = written(texts.mapInPandas(run, "node long, root long, n long, shingle long"), "shingles")
    counts = found.groupBy("shingle").agg(F.count("*").alias("texts"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("texts", "shingle"))
    rare = found.join(counts, "shingle").withColumn("rank", rank).where(
        f"texts > 1 and rank <= n - ceil({threshold} * n / 100) + 1")
    rare = written(rare.select("shingle", "node", "root", "n", "rank"), "rare")
    other = rare.select("shingle", F.col("node").alias("b"), F.col("root").alias("other"), F.col("n").alias("m"),
                        F.col("rank").alias("place"))
    shared = "(1 + least(n - rank, m - place))"
    return rare.withColumnRenamed("node", "a").join(other, "shingle").where(
        f"a < b and root <> other and 100 * {shared} >= {threshold} * (n + m - {shared})")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = 75,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group of every document: ``docs`` needs ``doc_id`` and ``text``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group), ``kept`` (whether
    that is the row's own), ``node`` (the text's hash) and ``chosen``. If ids
    repeat with different texts, several rows of a group can be ``kept``, but
    only one text is ``chosen``. Null and empty texts, and texts of white space
    only, have no shingles and stand alone. A group in which every id is null
    has a null ``component_id`` and is kept.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    described = written(texts.mapInPandas(
        _describe(shingle, bands, rows), "doc_id long, node long, n_shingles long, bands array<long>"),
        "signatures")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    in_band = nodes.select("node", "n", "doc", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(
        F.min(F.struct("node", "n")).alias("head"), F.max(F.struct("node", "n")).alias("tail")
    ).where("head.node < tail.node")
    members = written(in_band.join(shared, "band"), "bands")

    wanted = members.select("node", "doc").distinct()
    unknown = F.lit(-(1 << 63))
    bodies = written(texts.withColumn("doc", F.coalesce("doc_id", unknown)).join(
        wanted.withColumn("doc", F.coalesce("doc", unknown)), ["node", "doc"], "left_semi")
        .dropDuplicates(["node", "doc"]).select("node", "text"), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        sized = pairs.where(f"100 * least(n, m) >= {threshold} * greatest(n, m)").select("a", "b").distinct()
        left = sized.join(bodies.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
        full = left.join(bodies.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
        return written(full.select("a", "b", "left", "right").mapInPandas(
            _similar(shingle, threshold), "a long, b long"), "similar")

    ends = [members.where(f"node <> {end}.node").select(
        F.col("node").alias("a"), F.col(f"{end}.node").alias("b"), "n", F.col(f"{end}.n").alias("m"))
        for end in ("head", "tail")]
    links = verified(ends[0].union(ends[1]))
    joined = connected_components(links)
    rooted = members.join(joined, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    apart = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = rooted.join(apart, "band", "left_semi").select("node", "root").distinct()
    rest = verified(_rare_partners(apart.join(bodies, "node"), shingle, threshold))
    joined = connected_components(links.union(rest))

    owned = nodes.select("node", "doc").join(joined, "node", "left").select(
        "node", "doc", F.coalesce("root", "node").alias("root"))
    owned = written(owned, "groups")
    first = written(owned.groupBy("root").agg(
        F.min(F.struct(F.col("doc").isNull().alias("none"), "doc", "node")).alias("first")), "firsts")
    labels = written(owned.join(first, "root").select("node", "first"), "labels")
    alone = F.col("n_shingles") == 0
    return described.drop("bands").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc")).alias("component_id"),
        "node", "first").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "node", (F.col("doc_id").eqNullSafe(F.col("component_id"))
                 & F.coalesce(F.col("first.node") == F.col("node"), F.lit(True))).alias("chosen"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows that agree in ``doc_id`` and ``text`` count as one, empty ones too.
    """
    row = F.xxhash64("doc_id", "node").alias("_row")
    chosen = near_duplicates(docs.select("doc_id", "text")).where("chosen").select(row).distinct()
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text")).drop("node", "chosen")
