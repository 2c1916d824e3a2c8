"""Groups of spelling variants: words one edit apart, led by the most frequent form.

A word is a point whose coordinates count its letters. One inserted or deleted
letter moves the point by a distance (sum of absolute differences) of one, a
replaced letter by two. So the near words of a word are found by range searches
in k-d trees, one tree for each length, and only the pairs found there are
compared letter by letter.

The top of the trees is laid out over the cluster: a few letters, chosen by how
evenly their presence splits the vocabulary, cut each length into cells, and a
word is also looked up in the cells that one edit can reach. Every near pair
meets in exactly one cell for each direction, so nothing is lost or counted
twice, and no task holds more than a cell.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.tables import written
from casaflow.sources.tables import read_table

DROP_EVERY = 97
SHORTEST = 5            # code points of a word
FEWEST = 3              # occurrences of a word
CELL_WORDS = 1 << 18    # words of all lengths in one cell, about
LEAF = 128              # points in a leaf of a tree
PARTS = 2               # stretches of a word whose letters are counted apart
_PAIRS = 1 << 19        # pairs compared at once
_QUERIES = 1 << 16      # words looked up at once

_HELD_WORDS = 1 << 18   # distinct words that a task counts before it passes them on

_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Latin-1 bytes with A-Z in lower case and blanks for all but the letters a-z and À-ÿ
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in bytes(range(256)).lower())
_FOUND = "word string, n_near long, form_n long, form string"


def misspelt(word: bytes, check: int) -> bytes:
    """The word without the letter at the place that ``check`` names."""
    at = check % len(word)
    return word[:at] + word[at + 1:]


def _counts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in total], dtype=object),
                             "n": pd.Series(list(total.values()), dtype="int64")})

    for batch in batches:
        for owner, text in zip(batch["owner"].to_numpy(object), batch["text"].to_numpy(object)):
            words = text.encode("latin-1", "replace").translate(_LETTERS).split()
            total.update(words)
            seed = crc32(f"{owner}:".encode())
            for word in set(words):
                check = crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
                if check % DROP_EVERY == 0:
                    n = words.count(word)
                    total[word] -= n
                    total[misspelt(word, check)] += n
        if len(total) > _HELD_WORDS:
            yield rows()
            total.clear()
    yield rows()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts.

    Words are runs of Latin letters with A-Z in lower case. One occurrence in
    97, chosen by a checksum of ``doc_id`` and the run, loses one letter: known
    misspellings, spread evenly, which show whether the groups catch real ones.
    """
    owner = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("owner")
    counts = docs.where("text is not null").select(owner, "text").mapInPandas(_counts_of, "word string, n long")
    return counts.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def cell_letters(words: DataFrame, cell_words: int = CELL_WORDS) -> str:
    """Letters whose presence splits the vocabulary most evenly, as many as the number of cells needs."""
    seen = words.agg(F.count("*").alias("all"), *[
        F.count_if(F.contains("word", F.lit(c))).alias(c) for c in _LOWER]).first()
    depth = max(0, math.ceil(math.log2(max(1, seen["all"]) / cell_words)))
    return "".join(sorted(_LOWER, key=lambda c: (abs(seen[c] - seen["all"] / 2), c))[:depth])


def _visits(letters: str):
    """Rows of words, each repeated for every cell in which a near word can lie."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = batch["word"].to_numpy(object)
            words = names.astype(str)
            length = np.char.str_len(words)
            counts = np.array([np.char.count(words, c) for c in letters], int).reshape(len(letters), len(words))
            home = np.zeros(len(words), np.int64)
            for i in range(len(letters)):
                home |= (counts[i] > 0).astype(np.int64) << i
            rows = np.arange(len(words))
            # a letter's presence changes if its only occurrence goes or its first one comes
            gone = [(1 << i, rows[counts[i] == 1]) for i in range(len(letters))]
            come = [(1 << i, rows[counts[i] == 0]) for i in range(len(letters))]
            swap = [(a | b, np.intersect1d(x, y)) for a, x in gone for b, y in come if a != b]
            for step, flips in ((-1, gone), (1, come), (0, gone + come + swap)):
                for flip, at in [(0, rows), *flips]:
                    if len(at):
                        yield pd.DataFrame({
                            "length": length[at] + step, "cell": home[at] ^ flip, "word": names[at],
                            "n": batch["n"].to_numpy()[at], "lives_here": step == 0 and flip == 0})
    return run


class LetterTree:
    """k-d tree over letter counts, searched for many words at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.low, self.high = points.min(0), points.max(0)
        self.root = self._node(np.arange(len(points)))

    def _node(self, at: np.ndarray) -> tuple:
        rows = self.points[at]
        spread = rows.var(0)
        axis = int(spread.argmax())
        if len(at) > self.leaf and spread[axis] > 0:
            cut = np.floor(min(np.median(rows[:, axis]), rows[:, axis].max() - 1))
            left = rows[:, axis] <= cut
            return axis, cut, self._node(at[left]), self._node(at[~left])
        # with these columns, one product with a query gives the squared distance
        return at, np.hstack([-2 * rows, (rows * rows).sum(1)[:, None], np.ones_like(rows[:, :1])]).T

    def within(self, queries: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and point, leaf by leaf, in which the query has ``more`` letters that the
        point lacks and lacks ``fewer`` (0 or 1 each).

        A box is left out as soon as its nearest point would take more letters than that.
        """
        wide = np.hstack([queries, np.ones_like(queries[:, :1]), (queries * queries).sum(1)[:, None]])
        over, under = np.maximum(queries - self.high, 0).sum(1), np.maximum(self.low - queries, 0).sum(1)
        start = np.flatnonzero((over <= more) & (under <= fewer))
        stack = [(self.root, start, over[start], under[start], self.low, self.high)]
        while stack:
            node, asked, over, under, low, high = stack.pop()
            if not len(asked):
                continue
            if len(node) == 2:
                at, columns = node
                step = max(1, _PAIRS // len(at))
                for i in range(0, len(asked), step):
                    q, p = np.nonzero(wide[asked[i:i + step]] @ columns == more + fewer)
                    yield asked[i:i + step][q], at[p]
                continue
            axis, cut, left, right = node
            count, below, above = queries[asked, axis], high.copy(), low.copy()
            below[axis], above[axis] = cut, cut + 1
            over_left = over + np.maximum(count - cut, 0) - np.maximum(count - high[axis], 0)
            under_right = under + np.maximum(cut + 1 - count, 0) - np.maximum(low[axis] - count, 0)
            to_left, to_right = over_left <= more, under_right <= fewer
            stack.append((left, asked[to_left], over_left[to_left], under[to_left], low, below))
            stack.append((right, asked[to_right], over[to_right], under_right[to_right], above, high))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters of ``a`` is one edit from its row of ``b``; lengths differ by one at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _counts(letters: np.ndarray, used: np.ndarray, parts: int) -> np.ndarray:
    """Letter counts of each word, or of each of its ``parts`` stretches side by side."""
    place = np.zeros(256, np.int64)
    place[used] = np.arange(len(used))
    words, length = letters.shape
    column = place[letters] + np.arange(length) * parts // length * len(used)
    flat = column + np.arange(words)[:, None] * (parts * len(used))
    counts = np.bincount(flat.ravel(), minlength=words * parts * len(used)).reshape(words, -1)
    return counts.astype(np.float32 if length < 2000 else np.float64)


def near_in_cell(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Near words of every row among the words of ``length`` that live in the cell: their number and the first.

    First is the most frequent, ties to the smaller word.
    """
    words, sizes = rows["word"].to_numpy(object), rows["word"].str.len().to_numpy()
    here = rows[rows["lives_here"]].sort_values(["n", "word"], ascending=[False, True])
    names = here["word"].to_numpy(object)
    n_near, first = np.zeros(len(rows), np.int64), np.full(len(rows), len(here))
    points = _letters(names, length)
    used = np.unique(np.concatenate([np.unique(_letters(words[sizes == size], size)) for size in np.unique(sizes)]))
    # a replaced letter leaves all others in place, so stretches of the word are counted apart
    trees = {parts: LetterTree(_counts(points, used, parts)) for parts in (1, PARTS)} if len(here) else {}
    for size in np.unique(sizes) if len(here) else ():
        parts = PARTS if size == length else 1
        for asking in np.array_split(np.flatnonzero(sizes == size), np.sum(sizes == size) // _QUERIES + 1):
            queries = _letters(words[asking], size)
            for q, p in trees[parts].within(_counts(queries, used, parts), int(size >= length), int(size <= length)):
                for i in range(0, len(q), _PAIRS):
                    some, other = q[i:i + _PAIRS], p[i:i + _PAIRS]
                    ok = one_edit(queries[some], points[other])
                    np.add.at(n_near, asking[some[ok]], 1)
                    np.minimum.at(first, asking[some[ok]], other[ok])
    hit = n_near > 0
    return pd.DataFrame({"word": words[hit], "n_near": n_near[hit], "form_n": here["n"].to_numpy()[first[hit]],
                         "form": names[first[hit]]})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each word with near words: their number and the most frequent of them."""
    visits = words.mapInPandas(_visits(cell_letters(words, cell_words)),
                               "length int, cell long, word string, n long, lives_here boolean")
    found = visits.groupBy("length", "cell").applyInPandas(
        lambda key, rows: near_in_cell(rows, int(key[0])), _FOUND)
    first = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.form").alias("form"), (-F.col("first.n")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``root`` of every ``word`` that has a ``form``: the last one when forms are followed.

    Each pass doubles the steps taken. A form is at least twice as frequent as
    its word, so no chain is longer than 63 steps and seven passes are enough.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = written(links.join(onward, "root", "left"), "spelling-roots")
        links = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next is not null").isEmpty():
            return links


def spelling_variants(docs: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Each frequent word of the texts with its form and the root of its group.

    Null and empty texts have no words, and without words the result is empty.
    Texts of any length are read whole, repeated rows count again, and a null
    ``doc_id`` counts as an empty one. Columns other than ``doc_id`` and
    ``text`` play no part.
    """
    words = written(count_words(docs.select("doc_id", "text")).where(F.col("n") >= FEWEST), "spelling-words")
    near = near_words(words, cell_words)
    leads = F.col("form_n") >= 2 * F.col("n")
    rows = written(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = follow_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of all words in the documents."""
    return spelling_variants(read_table(spark, folder, "documents"))
