"""Language of a text by sparse logistic regression on character n-grams.

One to three consecutive characters, in lower case, are hashed to 16,384
features and weighted by term frequency and inverse document frequency. The
frequencies come from all documents with a known language; the weights are
fitted on a bounded sample with follow-the-regularised-leader updates under an
elastic net, which leaves most weights at zero. A temperature fitted on rows
kept back from the updates makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.samples import fold, sample_by_label
from casaflow.sources.tables import read_table

FEATURES = 1 << 14
SAMPLE_ROWS = 2000
UNKNOWN = "und"
_SLICES = 8


def gram_counts(text: str) -> np.ndarray:
    """Number of n-grams of one to three characters by feature."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    ones = (chars + np.uint32(1)) * np.uint32(0x9E3779B1)
    twos = (ones[:-1] ^ (ones[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + ones[1:]
    threes = (twos[:-1] ^ (twos[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + ones[2:]
    grams = np.concatenate([g * np.uint32(0x27D4EB2F) for g in (ones, twos, threes)])
    return np.bincount(grams >> np.uint32(18), minlength=FEATURES)


def _present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total[:-1] += gram_counts(text) > 0
            total[-1] += 1
    yield pd.DataFrame({"slice": np.arange(_SLICES), "counts": [x.tobytes() for x in np.array_split(total, _SLICES)]})


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.tobytes()]})


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every feature over all ``texts``."""
    parts = texts.select("text").mapInPandas(_present, "slice int, counts binary").groupBy("slice").applyInPandas(
        _add, "slice int, counts binary").collect()
    total = np.concatenate([np.frombuffer(p["counts"], np.int64) for p in sorted(parts, key=lambda p: p["slice"])]) \
        if parts else np.zeros(FEATURES + 1)
    return (np.log((1 + total[-1]) / (1 + total[:-1])) + 1).astype(np.float32)


def weighted(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    rows = np.array(counts, np.float32).reshape(-1, FEATURES) * idf
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None], 1e-9)


def probabilities(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_ftrl(x: np.ndarray, y: np.ndarray, use: np.ndarray, classes: int, epochs: int = 12, rate: float = 1.0,
             l1: float = 0.02, l2: float = 0.01, batch: int = 64, seed: int = 7) -> np.ndarray:
    """Weights of a multinomial logistic regression on the rows ``use`` of ``x``."""
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))
    w = np.zeros_like(z)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(use)
        for at in range(0, len(order), batch):
            rows = x[order[at:at + batch]]
            error = probabilities(rows @ w)
            error[np.arange(len(rows)), y[order[at:at + batch]]] -= 1
            g = rows.T @ error / len(rows)
            step = (np.sqrt(n + g * g) - np.sqrt(n)) / rate
            z += g - step * w
            n += g * g
            w = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))
    return w


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """Divisor of the logits under which the rows are likeliest."""
    options = np.geomspace(0.02, 20, 120)
    loss = [-np.log(probabilities(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


class LanguageModel:
    """Languages with their weights; ``labels`` is empty if there was nothing to learn from."""

    def __init__(self, labels: list[str], idf: np.ndarray, weights: np.ndarray):
        self.labels, self.idf, self.weights = labels, idf, weights.astype(np.float32)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        known = [i for i, t in enumerate(texts) if self.labels and t and any(map(str.isalpha, t))]
        out = [(UNKNOWN, 0.0)] * len(texts)
        for at in range(0, len(known), 128):
            rows = known[at:at + 128]
            x = weighted([gram_counts(texts[i]) for i in rows], self.idf)
            p = probabilities((x @ self.weights[:-1] + self.weights[-1]).astype(np.float64))
            for i, best, score in zip(rows, p.argmax(1), p.max(1)):
                out[i] = (self.labels[best], float(score))
        return out


def train_languages(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of all rows that have both; weights on about ``sample_rows`` of them."""
    rows = rows.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    idf = inverse_frequencies(rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [gram_counts(t) for t in batch["text"]]
            places = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame({"lang": batch["lang"], "at": [p.astype("<u2").tobytes() for p in places],
                                "n": [c[p].astype("<u4").tobytes() for c, p in zip(counts, places)]})

    sample = sample_by_label(rows, "lang", "text", sample_rows).select("lang", "text").mapInPandas(
        features, "lang string, at binary, n binary").toPandas().sort_values(["lang", "at"], ignore_index=True)
    labels = sorted(sample["lang"].unique())
    if not labels:
        return LanguageModel([], idf, np.zeros((FEATURES + 1, 0)))
    x = np.zeros((len(sample), FEATURES + 1), np.float32)       # the last column is the bias
    for i, (at, n) in enumerate(zip(sample["at"], sample["n"])):
        at = np.frombuffer(at, "<u2")
        row = np.frombuffer(n, "<u4") * idf[at]
        x[i, at] = row / max(np.sqrt(row @ row), 1e-9)
    x[:, -1] = 1
    y, rows = sample["lang"].map({v: i for i, v in enumerate(labels)}).to_numpy(), np.arange(len(x))
    w, kept = fit_ftrl(x, y, rows[rows % 5 != 4], len(labels)), rows[rows % 5 == 4]
    if len(kept):
        w = w / fit_temperature(x[kept] @ w, y[kept])
    return LanguageModel(labels, idf, w)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` for each ``doc_id`` and ``text``, from the text alone.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.predict(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return docs.select("doc_id", held_out, "text").mapInPandas(
        run, "doc_id long, held_out boolean, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs, train_languages(docs.where(fold("doc_id", 4) != 2)))
