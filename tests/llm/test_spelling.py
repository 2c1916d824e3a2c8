"""Spelling variants against all pairs of words over small made-up texts."""

import random
import re
from collections import Counter
from zlib import crc32

from casaflow.llm.spelling import spelling_variants
from tests.llm.rows import SCHEMA, documents, empty


def near(a, b):
    """Exactly one code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    count = Counter()
    for owner, text in rows:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if owner is None else owner}:{word}".encode())
            count[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    around = {w: [v for v in count if near(v, w)] for w in count}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None
    root = {}
    for w in count:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(around[w]), count.get(form[w])) for w, n in count.items()}


def texts(seed=5):
    """Made-up words with typing slips, accents, runs of one letter and anagrams."""
    pick = random.Random(seed)
    base = ["castle", "castles", "château", "chateau", "aaaaaa", "aaaaaaa", "stone", "notes", "onset", "Straße",
            "crème", "creme", "river", "rivers", "driver", "x" * 3000] + [
        "".join(pick.choice("abcé") for _ in range(pick.randint(5, 8))) for _ in range(60)]
    rows = []
    for i in range(150):
        words = pick.choices(base, [40 // (k + 1) + 1 for k in range(len(base))], k=60)
        for k in range(0, 60, 7):
            at = pick.randrange(len(words[k]))
            words[k] = words[k][:at] + pick.choice(["", "a", "é"]) + words[k][at + pick.randint(0, 1):]
        rows.append((i, pick.choice([" ", "-", "1", "\n", "ĉ"]).join(words)))
    return rows


def test_variants_match_all_pairs_in_one_and_many_cells(spark):
    rows = texts() + [(None, "River driver"), (3, None), (3, ""), *texts()[:2]]
    want = expected(rows)
    docs = spark.createDataFrame([(*r, None, None, None, 0.1, "w") for r in rows], SCHEMA)
    docs = docs.withColumnsRenamed({"lang": "word", "source": "form"})
    assert len({r for _, _, r, *_ in want}) < len(want) > 100
    for cell_words in (1 << 18, 40):
        got = [tuple(r) for r in spelling_variants(docs, cell_words).collect()]
        assert len(got) == len(want) and set(got) == want


def test_variants_of_odd_rows_and_no_rows(spark):
    rows = [(r["doc_id"], r["text"]) for r in documents(spark).collect()]
    assert {tuple(r) for r in spelling_variants(documents(spark)).collect()} == expected(rows)
    assert spelling_variants(empty(spark)).count() == 0
