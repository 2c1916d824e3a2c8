"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its own characters and words
and those of the lines before and after it; the chain's transitions let a
document's lines agree. The share of a document's characters that stand in good
lines, by the marginal probability of each line, is the document's quality.

The field is fitted on documents with a known label, whose lines all take the
document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.samples import fold, sample_by_label
from casaflow.sources.tables import read_table

SAMPLE_ROWS = 4000
ACCEPT = 0.7
_MARKS = b"#*$%&|<>!=~^_{}[]@\\/+"
_OWN = 10


def line_features(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    """Shares of characters and words of one line; ``seen`` has the document's lines before."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (_OWN - 1)
    size, count = len(line), len(words)
    bare = line.translate(None, _MARKS)
    marks = size - len(bare)
    upper = size - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - len(line.translate(None, b"0123456789"))
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    again = line in seen
    seen.add(line)
    return (0.0, min(1.0, 10 * marks / size), min(1.0, marks / count), min(1.0, 3 * upper / size),
            min(1.0, 5 * digits / size), 1 - len(set(words)) / count, neighbours / count, float(again),
            min(1.0, size / count / 20), float(words[-1][-1:] in b".?"))


def describe(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', and each line's length. An empty text is one empty line."""
    lines, seen = (text or "").encode("utf-8", "replace").split(b"\n"), set()
    own = np.array([line_features(line, seen) for line in lines], np.float32)
    around = np.zeros((len(own) + 2, _OWN), np.float32)
    around[1:-1] = own
    spread = own[:, 5:6] * own[:, 1:4]
    return (np.hstack([own, around[:-2, 1:], around[2:, 1:], spread, np.ones((len(own), 1), np.float32)]),
            np.array([max(1, len(line)) for line in lines], np.float64))


class Chains:
    """Documents' lines laid end to end, longest document first, so that all chains advance together."""

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        begin = (np.cumsum(sizes) - sizes)
        self.steps = [begin[:np.searchsorted(-sizes, -t, "left")] + t for t in range(int(sizes[0]) if len(sizes) else 0)]

    def marginals(self, good: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each transition.

        ``good`` is each line's score for good over bad, ``turn`` the four transition scores.
        """
        emit = np.exp(np.stack([np.zeros_like(good), good], 1) - np.maximum(good, 0)[:, None])
        move = np.exp(turn)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        moves = np.zeros((2, 2))
        for t, at in enumerate(self.steps):
            value = emit[at] if t == 0 else emit[at] * (ahead[at - 1] @ move)
            ahead[at] = value / value.sum(1, keepdims=True)
        for at in reversed(self.steps[1:]):
            value = emit[at] * back[at]
            pair = ahead[at - 1][:, :, None] * move * value[:, None, :]
            moves += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            value = value @ move.T
            back[at - 1] = value / value.sum(1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(1), moves


class LineField:
    """Weights of the field; scores whole documents."""

    def __init__(self, weights: np.ndarray, turn: np.ndarray):
        self.weights, self.turn = weights, turn

    def score(self, texts: list[str | None]) -> np.ndarray:
        described = [describe(t) for t in texts]
        sizes = np.array([len(d[1]) for d in described])
        chains = Chains(sizes)
        x = np.concatenate([described[i][0] for i in chains.order])
        length = np.concatenate([described[i][1] for i in chains.order])
        good, _ = chains.marginals(x @ self.weights, self.turn)
        begin = np.cumsum(sizes[chains.order]) - sizes[chains.order]
        out = np.empty(len(texts))
        out[chains.order] = np.add.reduceat(good * length, begin) / np.add.reduceat(length, begin)
        return out


def fit_field(documents: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.1,
              penalty: float = 1e-4) -> LineField:
    """Maximise the likelihood of the lines' labels; every document counts the same per line on average."""
    sizes = np.array([len(d) for d in documents])
    chains = Chains(sizes)
    x = np.concatenate([documents[i] for i in chains.order]).astype(np.float64)
    y = np.repeat(labels[chains.order], sizes[chains.order]).astype(np.float64)
    share = np.repeat(1.0 / sizes[chains.order], sizes[chains.order]) / len(documents)
    pairs = max(1, int((sizes - 1).sum()))
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = (sizes - 1)[labels == k].sum()
    w, turn = np.zeros(x.shape[1]), np.zeros((2, 2))
    first, second = [np.zeros_like(w), np.zeros_like(turn)], [np.zeros_like(w), np.zeros_like(turn)]
    for step in range(1, steps + 1):
        good, moves = chains.marginals(x @ w, turn)
        slopes = [x.T @ ((y - good) * share) - penalty * w, (seen - moves) / pairs - 0.05 * turn]
        for k, (value, slope) in enumerate(zip((w, turn), slopes)):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            value += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return LineField(w, turn)


def train_line_field(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineField:
    """Fit on about ``sample_rows`` documents whose ``quality`` is known, as many good as bad.

    Labels that contradict each other are left out. Without any label every score is one half.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    chosen = sample_by_label(known.select("doc_id", "quality"), "quality", "doc_id", sample_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "lines": [describe(t)[0].tobytes() for t in batch["text"]]})

    # the sample is bounded, so it may be sent to every task
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        features, "doc_id long, quality int, lines binary").toPandas().sort_values(["doc_id", "lines"])
    width = describe("")[0].shape[1]
    if rows["quality"].nunique() < 2:
        return LineField(np.zeros(width), np.zeros((2, 2)))
    return fit_field([np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["lines"]],
                     rows["quality"].to_numpy())


def score_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """All rows and columns of ``docs`` with ``score``, the share of good text, from the text alone.

    Null and empty texts are one empty line. An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield part.assign(score=field.score(list(part["text"])))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInPandas(run, ", ".join([*columns, "score double"]))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    field = train_line_field(docs, labels.where(fold("doc_id", 4) != 2))
    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return score_lines(docs.select("doc_id", held_out, "text"), field).select(
        "doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
