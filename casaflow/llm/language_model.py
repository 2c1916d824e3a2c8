"""Probability of texts under a maximum-entropy language model.

Tokens are the leaves of a binary tree, and a token's chance is the product of the
turns on the way to it. Each turn is a logistic model: its log odds are those of the
token counts below the node, plus a weight for each feature of the context. Features
are the token before and the one before that. Without weights the model is one of
unigrams.

A leaf is a cell of the tokens' hash range, and a token has a share of its cell by
its count. The tree is Huffman's, so frequent tokens take few turns. Each pair of a
node and a feature has its weight, found by hash; some pairs share one. The numbers of
cells and weights grow with the square root of the corpus.

Every task trains the weights on its texts, with steps that shrink as it learns more
about a weight. Then the tasks' weights are averaged, each in proportion to what the
task has learned about it (iterative parameter mixing; McDonald et al., 2010). All
training texts take part. Small corpora are read several times.

Counts cover all training texts. A chunk of texts sends the count of each distinct
token to the task that owns the hash's range and gets the corpus' counts back in the
same order. Tokens keep 64 bits of their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.samples import fold
from casaflow.llm.substrings import in_chunks
from casaflow.llm.tables import written
from casaflow.llm.words import as_bytes, mix, word_hashes
from casaflow.sources.tables import read_table

CHUNK_CHARS = 1 << 12       # of a corpus that is one chunk; chunks grow with the square root
CELL_BITS, LEAST_CELL_BITS = 8, 13      # of a token's hash: more than those of its range, and in all
WEIGHTS_PER_CELL, LEAST_WEIGHTS = 1 << 5, 1 << 20
RATE = np.float32(0.5)
CAUTION = np.float32(3.0)   # keeps the first steps of a weight small, as rare features may be chance
BATCH = 1 << 12             # tokens between two updates of a task's weights
LEAST_TOKENS = 1 << 21      # to learn from; smaller corpora are read again
MOST_PASSES = 12
_SLICES = 16
_U64 = np.uint64
END = _U64(xxhash.xxh3_64_intdigest(b" end of text "))   # no word holds a blank


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words and the end."""
    return np.append(word_hashes(as_bytes(text, lower=True))[0], END)


def context_features(tokens: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Hashes of the token before and of the one before that, at each token.

    ``begins`` are the places where texts start. Before a text stands the end of another.
    """
    one, two = np.full_like(tokens, END), np.full_like(tokens, END)
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    one[begins] = two[begins] = END
    two[begins[begins + 1 < len(tokens)] + 1] = END
    return [(mix(k) >> _U64(32)).astype(np.uint32) for k in (one, two + _U64(77))]


@dataclass
class TokenTree:
    """Huffman's tree over the cells of the tokens' hash range."""

    starts: np.ndarray      # of each cell's way in ``ways``, and the end of the last
    ways: np.ndarray        # twice the node's number, and one more for a turn to the right
    odds: np.ndarray        # log odds of a turn to the right at each node, by counts
    marks: np.ndarray       # a hash of each node

    @staticmethod
    def over(weights: np.ndarray) -> "TokenTree":
        """The tree for two cells or more with these positive weights."""
        n = len(weights)
        order = np.argsort(weights, kind="stable").tolist()
        heavy = weights.astype(float).tolist() + [0.0] * (n - 1)
        parent, right = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int64)
        odds, leaf, inner = np.empty(n - 1, np.float32), 0, n
        for new in range(n, 2 * n - 1):     # join the two lightest; inner nodes come in order of weight
            pair = []
            for _ in range(2):
                if inner == new or leaf < n and heavy[order[leaf]] <= heavy[inner]:
                    pair.append(order[leaf])
                    leaf += 1
                else:
                    pair.append(inner)
                    inner += 1
            heavy[new] = heavy[pair[0]] + heavy[pair[1]]
            parent[pair], right[pair[1]] = new, 1
            odds[new - n] = np.log(heavy[pair[1]] / heavy[pair[0]])
        cells, at, steps = np.arange(n), np.arange(n), []
        while len(at):
            steps.append((cells, 2 * (parent[at] - n) + right[at]))
            at = parent[at]
            cells, at = cells[at < 2 * n - 2], at[at < 2 * n - 2]
        cells, ways = (np.concatenate(x) for x in zip(*steps))
        return TokenTree(np.searchsorted(np.sort(cells), np.arange(n + 1)),
                         ways[np.argsort(cells, kind="stable")].astype(np.int32), odds,
                         (mix(np.arange(1, n, dtype=_U64)) >> _U64(32)).astype(np.uint32))

    def cells(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens >> _U64(65 - (len(self.starts) - 1).bit_length())).astype(np.int64)

    def turns(self, tokens: np.ndarray, features: list[np.ndarray], weights: np.ndarray) -> tuple:
        """All turns on the ways to the tokens: where each token's begin, log odds, direction and weights' places."""
        cells = self.cells(tokens)
        sizes = self.starts[cells + 1] - self.starts[cells]
        first = np.cumsum(sizes) - sizes
        ways = self.ways[np.arange(sizes.sum()) + np.repeat(self.starts[cells] - first, sizes)]
        nodes, shift = ways >> 1, np.uint32(33 - len(weights).bit_length())
        marks, odds = self.marks[nodes], self.odds[nodes]
        places = [((np.repeat(f, sizes) + marks) >> shift).astype(np.intp) for f in features]
        for place in places:
            odds += weights[place]
        return first, odds, (ways & 1).astype(np.float32), places

    def log_chances(self, tokens: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's cell after the tokens before it."""
        features, out = context_features(tokens, begins), np.empty(len(tokens))
        for at in range(0, len(tokens), BATCH):
            here = slice(at, at + BATCH)
            first, odds, right, _ = self.turns(tokens[here], [f[here] for f in features], weights)
            out[here] = np.add.reduceat(np.log1p(np.exp(np.where(right > 0, -odds, odds))), first)
        return out / -np.log(10)

    def learn(self, tokens: np.ndarray, begins: np.ndarray, weights: np.ndarray, learned: np.ndarray) -> None:
        """Update the weights, and the sums of squared gradients, by consecutive texts."""
        features = context_features(tokens, begins)
        for at in range(0, len(tokens), BATCH):
            here = slice(at, at + BATCH)
            _, odds, right, places = self.turns(tokens[here], [f[here] for f in features], weights)
            slope = right - 1 / (1 + np.exp(-odds))
            square = slope * slope
            for place in places:
                np.add.at(learned, place, square)
                np.add.at(weights, place, RATE * slope / (learned[place] + CAUTION))


def _pieces(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts end to end, some ten thousand at a time, and where texts begin."""
    held, size = [], 0
    for text in texts:
        held.append(tokens_of(text))
        size += len(held[-1])
        if size >= 16 * BATCH:
            yield np.concatenate(held), np.cumsum([0] + [len(h) for h in held[:-1]])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0] + [len(h) for h in held[:-1]])


def _mixed(rows: pd.DataFrame) -> pd.DataFrame:
    """A slice of all tasks' weights, averaged in proportion to the sums of squared gradients."""
    weights, learned = 0.0, 0.0
    for w, n in zip(rows["weights"], rows["learned"]):
        n = np.frombuffer(n, np.float32)
        weights, learned = weights + np.frombuffer(w, np.float32) * n.astype(float), learned + n
    weights = (weights / learned).astype(np.float32)
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "weights": [weights.tobytes()]})


def train_weights(texts: DataFrame, tree: TokenTree, size: int, total: int) -> np.ndarray:
    """``size`` weights, a power of two, trained on all texts; these have ``total`` tokens."""
    context = texts.sparkSession.sparkContext
    weights = np.zeros(size, np.float32)
    # one table of weights for each core, however many files the texts are in, but none for a few texts
    tasks = min(context.defaultParallelism, 1 + total // LEAST_TOKENS)
    for _ in range(min(MOST_PASSES, -(-LEAST_TOKENS // total)) if total else 0):
        shared = context.broadcast((tree, weights))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree, start = shared.value
            # a weight that no text of the task touches keeps its value in the average
            weights, learned = start.copy(), np.full(size, 1e-6, np.float32)
            for batch in batches:
                for tokens, begins in _pieces(batch["text"]):
                    tree.learn(tokens, begins, weights, learned)
            for i, (w, n) in enumerate(zip(np.split(weights, _SLICES), np.split(learned, _SLICES))):
                yield pd.DataFrame({"slice": [i], "weights": [w.tobytes()], "learned": [n.tobytes()]})

        rows = texts.select("text").coalesce(tasks).mapInPandas(
            run, "slice int, weights binary, learned binary").groupBy("slice").applyInPandas(
            _mixed, "slice int, weights binary").orderBy("slice").collect()
        if rows:
            weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows])
        shared.unpersist()
    return weights


def _by_range(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where sorted keys pass from one range to the next."""
    return np.searchsorted(keys, np.arange(1, 1 << bits, dtype=_U64) << _U64(64 - bits))


def _count(bits: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [tokens_of(t) for t in rows["text"]]
        learn = np.repeat(~rows["held_out"].to_numpy(bool), [len(p) for p in parts])
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts, cuts = np.bincount(place[learn], minlength=len(keys)).astype("<u4"), _by_range(keys, bits)
        return pd.DataFrame({"bucket": np.arange(1 << bits, dtype=np.int32), "chunk": rows["_chunk"].iloc[0],
                             "keys": [p.tobytes() for p in np.split(keys, cuts)],
                             "counts": [p.tobytes() for p in np.split(counts, cuts)]})
    return run


def _total(bits: int, per_range: int):
    """``per_range`` is the number of cells in a range."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """The corpus' counts for every chunk, and once per range the tokens and distinct tokens of its cells."""
        parts = [np.frombuffer(k, _U64) for k in rows["keys"]]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        own = np.concatenate([np.frombuffer(c, "<u4") for c in rows["counts"]])
        counts = np.bincount(place, own, len(keys)).astype("<i8")
        answers = np.split(counts[place], np.cumsum([len(p) for p in parts])[:-1])
        kind = "<u4" if counts.max(initial=0) < 1 << 32 else "<i8"
        cells = (keys >> _U64(65 - bits - per_range.bit_length())).astype(np.int64) % per_range
        sums = np.stack([np.bincount(cells, x, per_range) for x in (counts, counts > 0)]).astype("<i8")
        return pd.DataFrame({"bucket": rows["bucket"], "chunk": rows["chunk"], "kind": kind,
                             "counts": [a.astype(kind).tobytes() for a in answers],
                             "cells": [sums.tobytes()] + [None] * (len(rows) - 1)})
    return run


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Log10 probability of every text, learned from the rows that aren't ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and the boolean. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in a training text), ``train_tokens``, ``base_score`` (unigrams with
    one added to each count) and ``score``, the model's. Null and empty texts
    are the end alone. Repeated rows count each. Without training texts every
    cell is equally likely.
    """
    docs = docs.select("doc_id", "text", F.col(held_out).alias("held_out"))
    chunked, bits = in_chunks(docs, "text", CHUNK_CHARS)
    by_chunk, per_range = chunked.groupBy("_chunk"), 1 << max(CELL_BITS, LEAST_CELL_BITS - bits)
    counted = written(by_chunk.applyInPandas(
        _count(bits), "bucket int, chunk int, keys binary, counts binary").groupBy("bucket").applyInPandas(
        _total(bits, per_range), "bucket int, chunk int, kind string, counts binary, cells binary"), "counts")
    sums = np.zeros((2, 1 << bits, per_range), np.int64)
    for row in counted.where("cells is not null").select("bucket", "cells").collect():
        sums[:, row["bucket"]] = np.frombuffer(row["cells"], "<i8").reshape(2, -1)
    tokens, types = sums.reshape(2, -1)
    total, distinct = int(tokens.sum()), int(types.sum())
    room = tokens + types + 1       # one for all tokens that no training text has
    tree = TokenTree.over(room)
    size = max(LEAST_WEIGHTS, len(room) * WEIGHTS_PER_CELL)
    weights = train_weights(docs.where("not held_out"), tree, size, total)
    shared = docs.sparkSession.sparkContext.broadcast((tree, weights, np.log10(room)))

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame()
        tree, weights, room = shared.value
        parts = [tokens_of(t) for t in rows["text"]]
        sizes, every = np.array([len(p) for p in parts]), np.concatenate(parts)
        begins = np.cumsum(sizes) - sizes
        answers = answers.sort_values("bucket")
        counts = np.concatenate([np.frombuffer(c, k).astype(np.int64)
                                 for c, k in zip(answers["counts"], answers["kind"])])
        counts = counts[np.unique(every, return_inverse=True)[1]]
        own = np.log10(counts + 1.0)
        logs = tree.log_chances(every, begins, weights) + own - room[tree.cells(every)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": sizes,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins), "train_tokens": total,
            "base_score": np.add.reduceat(own, begins) - sizes * np.log10(total + distinct + 1.0),
            "score": np.add.reduceat(logs, begins)})

    return by_chunk.cogroup(counted.select("bucket", "chunk", "kind", "counts").groupBy("chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document; a seventh of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out")))
