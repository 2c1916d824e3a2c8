"""Packing of tokenised documents into sequences of one length with little padding.

Every document is cut into whole sequences and one rest. The rests of a few
hundred documents at a time are packed by multiway differencing: each partial
partition holds one load per window, and the two partitions with the largest
imbalance are merged, largest loads onto smallest. The windows end up nearly
equal. If one exceeds the sequence length, the packing is done again with one
window more.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
GROUP_ROWS = 256
VOCABULARY = "word_bpe_49k.json"
_STOP = re.compile(rb"[.,](?!\S)(?<=[a-z0-9].)")      # begins with the stop, for which the engine can scan


class TextEncoder(dict):
    """Ids of a text, word by word, with the ids of words seen before at hand.

    The vocabulary ignores case and never joins characters across white space,
    nor a letter or digit with a full stop or comma. So a text's ids are those of
    its lower-cased words and stops in turn.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)       # ids that end a word
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def of(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without an end mark."""
        split = [_STOP.sub(rb" \g<0>", (t or "").encode("utf-8", "replace").lower()).split() for t in texts]
        found = [list(map(self.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}
        if len(self) + len(new) > self.limit:
            self.clear()
        self.learn(list(new))
        return [b"".join([self[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)
                for words, ids in zip(split, found)]

    def learn(self, words: list[bytes]) -> None:
        """Encode words; those of letters only go as one text, cut again where a word ends."""
        plain = [(w, t) for w in words if (t := w.decode()).isalpha()]
        code = self.tokenizer.encode_batch_fast([" ".join(t for _, t in plain)], add_special_tokens=False)[0].ids
        ids = np.array(code, "<u4")
        ends = 4 * (np.flatnonzero(self.final[ids]) + 1) if code else np.empty(0, int)
        if len(ends) == len(plain):
            data, ends = ids.tobytes(), ends.tolist()
            self.update(zip((w for w, _ in plain), map(data.__getitem__, map(slice, [0, *ends], ends))))
        rest = [w for w in words if w not in self]
        codes = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.update(zip(rest, [struct.pack(f"<{len(i)}I", *i) for i in (c.ids for c in codes)]))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(path)


def balanced_windows(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each item, dealt for nearly equal loads by largest differencing first."""
    loads = [np.zeros(windows, np.int64) for _ in sizes]    # of each partition, largest first
    for own, size in zip(loads, sizes):
        own[0] = size
    heap, merges = [(-size, i) for i, size in enumerate(sizes)], []
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heap[0]
        merged = loads[a] + loads[b][::-1]       # largest of one meets smallest of the other
        order = np.argsort(-merged, kind="stable")
        merges.append((a, b, order))
        loads.append(merged[order])
        loads[a] = loads[b] = None
        heapq.heapreplace(heap, (int(loads[-1][-1] - loads[-1][0]), len(loads) - 1))
    place = {len(loads) - 1: np.arange(windows)}
    for merged, (a, b, order) in zip(range(len(loads) - 1, len(sizes) - 1, -1), reversed(merges)):
        own = np.empty(windows, np.int64)
        own[order] = place.pop(merged)
        place[a], place[b] = own, own[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], np.int64)


def pack_rests(sizes: list[int], capacity: int) -> np.ndarray:
    """Window of each item, with at most ``capacity`` in each and as few windows as differencing reaches."""
    windows = max(1, ceil(sum(sizes) / capacity))
    while len(sizes):
        found = balanced_windows(sizes, windows)
        if np.bincount(found, sizes).max() <= capacity:
            return found
        windows += 1
    return np.empty(0, np.int64)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = END_ID,
                   group_rows: int = GROUP_ROWS, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with the sequence and the place in it where each lies.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``, the piece's ids as little-endian
    32-bit numbers (null without ``with_ids``). A null or empty
    text is the end id alone. Each repeated row is packed as a document of its
    own. ``vocabulary`` is a path that every executor can read.
    """
    rows = docs.count()
    groups = max(1, ceil(rows / group_rows))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = text_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.iloc[at:at + 500], []
                for doc, group, ids in zip(part["doc_id"], part["pack"], encoder.of(list(part["text"]))):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start:4 * (start + length)]
                        out.append((doc, group, start, len(piece) // 4, zlib.crc32(piece), total,
                                    piece if with_ids else None))
                yield pd.DataFrame(out, columns=["doc_id", "pack", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False, ignore_index=True)
        whole = int((group["length"] == length).sum())
        sequence, offset = np.arange(len(group)), np.zeros(len(group), np.int64)
        rests = group["length"].iloc[whole:]
        window = pack_rests(rests.tolist(), length)
        sequence[whole:] = whole + window
        offset[whole:] = rests.groupby(window).cumsum() - rests
        group["sequence_id"] = (np.int64(group["pack"].iloc[0]) << 32) + sequence
        group["offset"] = offset
        return group.drop(columns="pack")

    spread = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64), F.length("text")), F.lit(groups))
    pieces = docs.select("doc_id", spread.alias("pack"), "text").mapInPandas(
        cut, "doc_id long, pack long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return pieces.groupBy("pack").applyInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
              "sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary, with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
