"""Removal of passages that recur anywhere in a corpus.

A passage recurs if a window of ``window`` consecutive words starts at two or
more places, in one document or in several. The search goes by fixed blocks:

1. Every document is cut into blocks of half a window. Each window holds at
   least one whole block, whatever its position, so two equal windows always
   meet in a block of one and a run of the same length in the other.
2. Every run of that length is looked up among the blocks. Runs that no block
   elsewhere matches can't be part of a recurring window.
3. Around the matches, whole windows are compared, which extends each match
   to the maximal repeat. Their words are removed.

Documents are read in chunks. A chunk sends each distinct hash once to the task
that owns the hash's range, and gets back those that recur. The number of chunks
and of ranges grows with the square root of the corpus, so the parcels between
them grow in proportion. A passage that a third of all documents share is thus one
value per chunk, never one group.
"""

from __future__ import annotations

import hashlib
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.words import as_bytes, covered, runs, word_hashes
from casaflow.sources.tables import read_table

CHUNK_CHARS = 1 << 14       # of a corpus that is one chunk; chunks grow with the square root
LARGEST_CHUNK = 1 << 26
_U64 = np.uint64
_FLAGS = _U64(3)
_INDEXED, _REPEATED = _U64(1), _U64(2)
_PARCEL = "bucket int, chunk int, keys binary"


class HashRanges:
    """Deals hashes to 2**bits ranges; the two lowest bits of a key are flags.

    Exact ranges keep 62 bits of each hash. Short ones keep 30 bits beside the
    range's own; that is enough where matches are only candidates.
    """

    def __init__(self, bits: int, exact: bool):
        self.bits, self.exact = bits, exact
        self.shift = _U64(64 - bits if exact else 32)
        self.stored = np.uint64 if exact else np.uint32

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes if self.exact else hashes >> _U64(32 - self.bits)) & ~_FLAGS

    def parcels(self, chunk: int, keys: np.ndarray) -> pd.DataFrame:
        """One row per range, with each distinct key of the chunk once."""
        keys, flags, sizes = _grouped(np.sort(keys))
        keys = keys | flags | np.where(sizes > 1, _REPEATED, _U64(0))
        bucket = (keys >> self.shift).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = np.split(keys.astype(self.stored), cuts[1:]) if len(keys) else []
        return pd.DataFrame({"bucket": bucket[cuts].astype(np.int32), "chunk": np.int32(chunk),
                             "keys": [p.tobytes() for p in parts]})

    def recurring(self, rows: pd.DataFrame) -> pd.DataFrame:
        """For each chunk, its keys that are indexed somewhere and occur at least twice in all."""
        parts = [np.frombuffer(x, self.stored).astype(_U64) for x in rows["keys"]]
        everything, flags, sizes = _grouped(np.sort(np.concatenate(parts)))
        hit = everything[((flags & _INDEXED) > 0) & ((sizes > 1) | ((flags & _REPEATED) > 0))]
        found = [p[member(p & ~_FLAGS, hit)] & ~_FLAGS for p in parts]
        out = pd.DataFrame({"bucket": rows["bucket"], "chunk": rows["chunk"],
                            "keys": [x.astype(self.stored).tobytes() for x in found]})
        return out[[len(x) > 0 for x in found]]

    def gather(self, rows: pd.DataFrame) -> np.ndarray:
        """The keys that came back to a chunk, sorted."""
        if not len(rows):
            return np.empty(0, _U64)
        parts = []
        for bucket, data in zip(rows["bucket"], rows["keys"]):
            keys = np.frombuffer(data, self.stored).astype(_U64)
            parts.append(keys if self.exact else keys | (_U64(bucket) << self.shift))
        return np.sort(np.concatenate(parts))


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a sorted array without flags, all flags of each, and its number of entries."""
    if not len(keys):
        return keys, keys, np.empty(0, np.int64)
    bare = keys & ~_FLAGS
    first = np.flatnonzero(np.concatenate(([True], bare[1:] != bare[:-1])))
    return bare[first], np.bitwise_or.reduceat(keys, first) & _FLAGS, np.diff(first, append=len(keys))


def member(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def in_chunks(docs: DataFrame, text: str, chunk_chars: int = CHUNK_CHARS) -> tuple[DataFrame, int]:
    """Rows with a number ``_chunk``, and the number of bits in it. Equal rows share a chunk."""
    total = docs.agg(F.sum(F.length(text).cast("double"))).first()[0] or 0
    bits = max(1, ceil(log2(max(1, total / chunk_chars)) / 2), ceil(log2(max(1, total / LARGEST_CHUNK))))
    spread = F.xxhash64(*[docs[c] for c in docs.columns if c != text][:1], F.length(text), F.substring(text, 1, 64))
    return docs.withColumn("_chunk", F.pmod(spread, F.lit(1 << bits)).cast("int")), bits


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text",
                   chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Cut every recurring passage of at least ``window`` words out of all texts.

    Returns the rows and columns of ``docs`` and three more: ``n_words``,
    ``n_removed`` and ``kept_text``. All occurrences go, the first included.
    ``kept_text`` is the text itself where nothing was removed, else the kept
    words joined by one blank. Null or empty texts have no words and stay as
    they are. Repeated rows recur in one another, so all lose their windows.
    An existing column with one of the three names is replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    block = (window + 1) // 2
    chunked, bits = in_chunks(docs, text, chunk_chars)
    near, full = HashRanges(bits, exact=False), HashRanges(bits, exact=True)
    schema = chunked.schema

    def probes(rows: pd.DataFrame) -> pd.DataFrame:
        keys = []
        for value in rows[text]:
            found = near.keys(runs(word_hashes(as_bytes(value))[0], block))
            found[::block] |= _INDEXED
            keys.append(found)
        return near.parcels(rows["_chunk"].iloc[0], np.concatenate(keys))

    def windows(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        known, keys = near.gather(hits), [np.empty(0, _U64)]
        for value in rows[text] if len(known) else ():
            hashes, _ = word_hashes(as_bytes(value))
            if len(hashes) >= window:
                hit = member(near.keys(runs(hashes, block)), known)
                if hit.any():
                    before = np.concatenate(([0], np.cumsum(hit)))
                    reach = window - block + 1
                    with_hit = before[reach:] > before[:-reach]
                    keys.append(full.keys(runs(hashes, window)[with_hit]) | _INDEXED)
        return full.parcels(rows["_chunk"].iloc[0] if len(rows) else 0, np.concatenate(keys))

    def cut(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        known = full.gather(hits)
        counts, removed, kept = [], [], []
        for value in rows[text]:
            data = as_bytes(value)
            hashes, _ = word_hashes(data)
            gone = 0
            if len(known) and len(hashes) >= window:
                starts = member(full.keys(runs(hashes, window)), known)
                if starts.any():
                    drop = covered(starts, window, len(hashes))
                    gone = int(drop.sum())
                    value = b" ".join([w for w, d in zip(data.split(), drop.tolist()) if not d]).decode()
            counts.append(len(hashes))
            removed.append(gone)
            kept.append(value)
        return rows.drop(columns="_chunk").assign(n_words=counts, n_removed=removed, kept_text=kept)

    def answers(parcels: DataFrame, ranges: HashRanges) -> DataFrame:
        return parcels.groupBy("bucket").applyInPandas(
            lambda rows: ranges.recurring(rows), _PARCEL).groupBy("chunk")

    by_chunk = chunked.groupBy("_chunk")
    near_hits = answers(by_chunk.applyInPandas(probes, _PARCEL), near)
    full_hits = answers(by_chunk.cogroup(near_hits).applyInPandas(windows, _PARCEL), full)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != "_chunk"]
    return by_chunk.cogroup(full_hits).applyInPandas(
        cut, ", ".join([*columns, "n_words long", "n_removed long", "kept_text string"]))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = remove_repeats(docs)
    digest = F.sha2(F.array_join(F.filter(F.split("kept_text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), " "), 256)
    return out.select("doc_id", "n_words", "n_removed",
                      F.coalesce(digest, F.sha2(F.lit(""), 256)).alias("kept_sha256"))
