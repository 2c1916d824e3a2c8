"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

A text is cut only where a token ends: a word with the white space before it,
or the white space after the last word. Every character belongs to one of four
classes, and a wavelet matrix over the classes answers how many characters of
a class lie before any place. The ranks of the two classes that end a token
add up to the number of tokens so far, and bisection on that sum finds the
place of a cut. One matrix serves a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from casaflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
INFILL_PERCENT = 50         # of all texts
SUFFIX_FIRST_PERCENT = 80   # of the texts that are cut
SEED = 42

SPACE, WORD, WORD_END, LAST_SPACE = range(4)
_SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)
_CHARACTERS = 1 << 22       # characters in one matrix, if no single text has more

_SCHEMA = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


class WaveletMatrix:
    """Ranks of small numbers: one row of bits for each binary digit, zeros before ones in the next row."""

    def __init__(self, values: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            bits = (values >> digit) & 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, np.uint8)), bitorder="little").view("<u8")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            ones = bits.astype(bool)
            self.rows.append((digit, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of the places ``ends``."""
        starts = np.zeros_like(ends)
        for digit, packed, before, zeros in self.rows:
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64))
                                                                         - np.uint64(1))) for at in (starts, ends)]
            starts, ends = [zeros + o for o in ones] if value >> digit & 1 else [starts - ones[0], ends - ones[1]]
        return ends - starts


def character_classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Class of every character of the texts in a row, and where each text starts (one place more than texts)."""
    starts = np.cumsum([0, *map(len, texts)])
    spaces = np.isin(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"), _SPACES)
    closes = np.append(spaces[1:], True)        # a word ends before white space and at the end of its text
    last = starts[1:][np.diff(starts) > 0] - 1
    closes[last] = True
    classes = np.where(spaces, SPACE, np.where(closes, WORD_END, WORD)).astype(np.uint8)
    classes[last[spaces[last]]] = LAST_SPACE
    return classes, starts


def locate_cuts(texts: list[str], choose) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens ``n`` of each text and the characters before each cut.

    ``choose(n)`` returns an array of the tokens before each cut, one row for each text.
    """
    classes, starts = character_classes(texts)
    matrix = WaveletMatrix(classes, 2)

    def tokens(ends: np.ndarray) -> np.ndarray:
        return matrix.rank(WORD_END, ends) + matrix.rank(LAST_SPACE, ends)

    before = tokens(starts)
    n = np.diff(before)
    wanted = before[:-1, None] + choose(n)
    low, high = (np.repeat(x[:, None], wanted.shape[1], 1) for x in (starts[:-1], starts[1:]))
    while (low < high).any():
        half = (low + high) // 2
        enough = tokens(half.ravel()).reshape(half.shape) >= wanted
        low, high = np.where(enough, low, np.minimum(half + 1, high)), np.where(enough, half, high)
    return n, low - starts[:-1, None]


def infilled(text: str, form: str, first: int, second: int) -> str:
    """The text in its new order; ``first`` and ``second`` are the characters before the cuts."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == PSM:
        return PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle if form == SPM else text


def restored(output: str, form: str) -> str:
    """The text from which ``output`` was made.

    Texts that are cut hold no marker of their own, so the first one found is the one put in.
    """
    if form == PLAIN:
        return output
    opening, between = (PREFIX, SUFFIX) if form == PSM else (SUFFIX, PREFIX)
    one, _, rest = output[len(opening):].partition(between)
    two, _, middle = rest.partition(MIDDLE)
    return one + middle + two if form == PSM else two + middle + one


def _draws(doc_id, seed: int) -> list[int]:
    """Four numbers that depend on the document's id and the seed alone."""
    digest = sha256(f"{seed}:{'' if pd.isna(doc_id) else int(doc_id)}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def infill_texts(ids: list, texts: list[str], seed: int = SEED) -> pd.DataFrame:
    """Rows of the result for some documents."""
    draws = np.array([_draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
    n, cuts = locate_cuts(texts, lambda n: np.sort(draws[:, :2] % (n[:, None] + 1), axis=1))
    forms = np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, SPM, PSM).astype(object)
    whole = [not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts]
    forms[(draws[:, 2] % 100 >= INFILL_PERCENT) | np.array(whole, bool)] = PLAIN
    lengths = pd.DataFrame({"prefix_chars": cuts[:, 0], "middle_chars": cuts[:, 1] - cuts[:, 0]}).astype("Int64")
    lengths[forms == PLAIN] = pd.NA
    outputs = [infilled(t, f, a, b) for t, f, (a, b) in zip(texts, forms, cuts)]
    return pd.DataFrame({"doc_id": pd.Series(ids, dtype="Int64"), "n": n, "form": forms, **lengths,
                         "output": pd.Series(outputs, dtype=object)})


def _infilled_batches(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_numpy(object)]
        parts = np.cumsum([len(t) for t in texts]) // _CHARACTERS
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
        for a, b in zip(edges, edges[1:]):
            yield infill_texts(list(batch["doc_id"][a:b]), texts[a:b], seed)


def infill_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document of ``doc_id`` and ``text`` as a training text for filling gaps.

    Half of the texts stay ``plain``. Of the others, four in five put the suffix
    first (``spm``) and the rest the prefix (``psm``). Null counts as an empty
    text, and empty texts and those that hold a marker stay plain. The cuts
    depend on ``doc_id`` alone, so reruns agree and repeated rows get equal
    results; a null id is one more id. Columns other than the two play no part.
    The job is one pass without a shuffle, and texts of any length stay whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _infilled_batches(batches, seed)

    return docs.select("doc_id", "text").mapInPandas(run, _SCHEMA)


def infill_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The result of :func:`infill_documents` with checksums in place of texts.

    ``restored_sha256`` is that of the text rebuilt from the output, which shows that nothing is lost.
    """
    def digest(text: str) -> str:
        return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _infilled_batches(batches, seed):
            yield rows.drop(columns="output").assign(
                output_sha256=[digest(t) for t in rows["output"]],
                restored_sha256=[digest(restored(t, f)) for t, f in zip(rows["output"], rows["form"])])

    schema = _SCHEMA.replace("output string", "output_sha256 string, restored_sha256 string")
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def run_infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, as checksums."""
    return infill_digests(read_table(spark, folder, "documents"))
