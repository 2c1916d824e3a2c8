"""Text operators against plain Python over the same rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casaflow.llm.language_model import score_texts
from casaflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from casaflow.llm.repetition import LINE_LIMIT, RUN_LIMITS, measure, repetition_report
from casaflow.llm.substrings import remove_repeats
from tests.llm.rows import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows(spark):
    return [(r["doc_id"], r["text"]) for r in documents(spark).collect()]


def test_near_duplicates_match_all_pairs(spark, rows):
    sets = []
    for _, text in rows:
        w = WORD.findall(lower(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    want = Counter((i, len(s), first[g], i == first[g]) for (i, _), s, g in zip(rows, sets, group))
    got = near_duplicates(documents(spark)).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) == want
    kept = drop_near_duplicates(documents(spark))
    empties = len({i for (i, _), s in zip(rows, sets) if not s})
    assert kept.columns == documents(spark).columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + empties


def test_repeated_passages_match_window_counts(spark, rows):
    windows = Counter()
    split = [WORD.findall(t or "") for _, t in rows]
    for w in split:
        windows.update(tuple(w[i:i + 35]) for i in range(len(w) - 34))
    want = Counter()
    for (i, text), w in zip(rows, split):
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone) if gone else text] += 1
    got = remove_repeats(documents(spark)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == want


def test_repetition_counts(spark, rows):
    want = Counter()
    for i, text in rows:
        w, seen, lines = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        inside = len({j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)})
        failed = len(w) < 20 or 100 * inside > 30 * len(w)
        want[i, len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), lines, inside, failed] += 1
    report = repetition_report(documents(spark)).cache()
    got = report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == want
    assert report.where("kept and base_failed").count() == 0 and report.where("kept").count() > 10


def test_repetition_verdict_counts_characters():
    """Made-up texts that mix scripts: a share of characters is not one of bytes."""
    def verdict(text):
        words = WORD.findall(text)
        chars = sum(map(len, words))
        for length, limit in RUN_LIMITS.items():
            runs = Counter(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
            inside = {k for i in range(len(words) - length + 1) if runs[tuple(words[i:i + length])] > 1
                      for k in range(i, i + length)}
            if sum(len(words[k]) for k in inside) > limit * chars:
                return False
        seen, again = set(), 0
        for line in text.split("\n"):
            again += sum(map(len, WORD.findall(line))) if line in seen else 0
            seen.add(line)
        return again <= LINE_LIMIT * chars

    found = Counter()
    for share in range(2, 40, 2):
        for alphabet, other in (("жщюя", "abcd"), ("abcd", "жщюя"), ("éa", "世界")):
            pick = random.Random(share)
            unique = ["".join(pick.choices(other, k=9)) + str(i) for i in range(60)]
            for gap in (" ", "\n"):
                text = " ".join(unique) + (gap + " ".join(alphabet * 3 for _ in range(share))) * 2
                got = measure(text)
                assert got[1] == sum(map(len, WORD.findall(text)))
                assert got[6] == (verdict(text) and not got[5])
                found[got[6]] += 1
    assert min(found[True], found[False]) > 10


def test_text_scores_have_exact_unigram_base(spark, rows):
    docs = documents(spark).withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)))
    counts, tokens = Counter(), []
    for i, text in rows:
        own = WORD.findall(lower(text)) + [None]
        tokens.append((i, own))
        if i is None or i % 3 != 1:
            counts.update(own)
    total = sum(counts.values())
    want = Counter((i, len(w), sum(counts[t] > 0 for t in w), total, round(sum(
        math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in w), 5)) for i, w in tokens)
    got = score_texts(docs).collect()
    assert Counter((r[0], r[2], r[3], r[4], round(r[5], 5)) for r in got) == want
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_language_model_learns_word_order(spark):
    """In held-out texts where one word decides the next, the model beats unigrams by far."""
    chain = {"red": "fox", "fox": "runs", "runs": "to", "to": "red"}
    texts = []
    for i in range(120):
        word, out = list(chain)[i % 4], []
        for _ in range(60):
            out.append(word)
            word = chain[word]
        texts.append((i, " ".join(out), i % 5 == 0))
    held = score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).where("held_out")
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base / 2


@pytest.mark.parametrize("back", [1, 2])
def test_language_model_learns_the_order_of_thousands_of_words(spark, back):
    """Every word of a large vocabulary follows from the last word, or from the one before it."""
    pick = random.Random(back)
    follower = list(range(3000))
    pick.shuffle(follower)
    texts = []
    for i in range(600):
        out = [pick.randrange(3000) for _ in range(back)]
        while len(out) < 100:
            out.append(follower[out[-back]])
        texts.append((i, " ".join(f"w{n}" for n in out), i % 6 == 0))
    held = score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).where("held_out")
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base / 5


def test_language_model_learns_from_all_texts_and_scores_all_by_one_model(spark):
    """A text scores the same whether it was learned from or not, and chances add up to one at most."""
    texts = [(i, f"one{i % 40} two{i % 40} three{i % 40}", False) for i in range(2000)]
    texts += [(5000 + i, f"one{i} two{i} three{i}", True) for i in range(40)]
    got = score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean"))
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    assert all(scores[5000 + i] == pytest.approx(scores[i]) for i in range(40))
    assert all(s > -2.5 for s in scores.values())       # one of 40 texts: -1.6
    assert sum(10 ** scores[i] for i in range(40)) <= 1


@pytest.mark.parametrize("job", [
    near_duplicates, drop_near_duplicates, remove_repeats, repetition_report,
    lambda d: score_texts(d.withColumn("held_out", F.lit(False)))])
def test_empty_table(spark, job):
    assert job(empty(spark)).count() == 0
