"""Document quality by how much of a text repeats itself.

For several lengths, every run of that many words is hashed. Characters
inside runs that occur twice or more are covered, each counted once. A text
fails if the covered share of its characters exceeds the limit of any length,
or if too many of its characters stand in lines that were there before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.words import as_bytes, covered, runs, word_hashes
from casaflow.sources.tables import read_table

# Largest share of a text's characters inside repeated runs, by run length in words.
RUN_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
LINE_LIMIT = 0.30       # characters in repeated lines
SYMBOL_LIMIT = 0.10     # symbols per word character
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, worst_run_share double, dup_line_share double")


def repeated_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words that the text holds twice or more."""
    found = runs(hashes, length)
    order = np.argsort(found, kind="stable")
    sorted_runs = found[order]
    same = np.zeros(len(found) + 1, bool)
    if len(found):
        same[1:-1] = sorted_runs[1:] == sorted_runs[:-1]
    starts = np.zeros(len(found), bool)
    starts[order] = same[1:] | same[:-1]
    return covered(starts, length, len(hashes))


def measure(text: str | None) -> tuple:
    """Counts and verdict for one text, in the order of the result's columns after ``doc_id``."""
    text = text or ""
    data = as_bytes(text)
    seen, repeated_lines, repeated_chars = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated_lines += 1
            repeated_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)
    words, sizes = word_hashes(data)
    if not data.isascii():      # with one byte for each character, sizes are characters
        sizes = word_hashes(text.encode("latin-1", "replace"))[1]
    total = int(sizes.sum())
    in_eight, worst, verdict = 0, 0.0, True
    for length, limit in RUN_LIMITS.items():
        inside = repeated_runs(words, length)
        share = float(sizes[inside].sum()) / max(total, 1)
        worst, verdict = max(worst, share), verdict and share <= limit
        if length == 8:
            in_eight = int(inside.sum())
    symbols = sum(map(text.count, SYMBOLS))
    chars = len(text) - sum(map(text.count, SPACES))
    line_share = repeated_chars / max(total, 1)
    failed = len(words) < 20 or 100 * in_eight > 30 * len(words)
    verdict = verdict and line_share <= LINE_LIMIT and symbols <= SYMBOL_LIMIT * chars
    return (len(words), chars, symbols, repeated_lines, in_eight, failed, verdict and not failed, worst, line_share)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition measures and verdict for each row of ``doc_id`` and ``text``.

    Null and empty texts have no words; they fail, as all texts of under 20
    words do. Repeated rows are measured each. No row depends on another, so
    the job is one pass without a shuffle.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _SCHEMA.split(", ")]
        for batch in batches:
            rows = [(i, *measure(t)) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(run, _SCHEMA)


def run_repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_report(read_table(spark, folder, "documents"))
