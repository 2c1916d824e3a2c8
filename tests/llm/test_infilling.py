"""Fill-in-the-middle texts against a plain tokeniser, and back to the text."""

import random
import re
from hashlib import sha256

import numpy as np

from casaflow.llm.infilling import WaveletMatrix, infill_digests, infill_documents, restored
from tests.llm.rows import SCHEMA, documents, empty

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(owner, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha256(f"42:{'' if owner is None else owner}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return owner, len(tokens), "plain", None, None, text
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if h[3] % 100 < 80:
        return owner, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return owner, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    """Made-up texts of white space, wide characters and pieces of markers."""
    pick = random.Random(3)
    parts = [" ", "\n", "\t ", "a", "é", "😀", "<", "<P", "S>", "M>", "\u00a0", "\x85", "word"]
    return [(i, "".join(pick.choices(parts, k=pick.randint(0, 12)))) for i in range(600)] + [(7, "x " * 300_000)]


def test_ranks_count_values():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    for n in (1000, 64, 1, 0):
        matrix, ends = WaveletMatrix(values[:n], 3), np.arange(n + 1)
        for value in range(8):
            assert matrix.rank(value, ends).tolist() == [0, *np.cumsum(values[:n] == value)]


def test_forms_match_tokeniser_and_restore_texts(spark):
    docs = documents(spark)
    docs = docs.union(spark.createDataFrame([(*r, None, None, None, 0.1, "w") for r in odd_texts()], SCHEMA))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    want = sorted((expected(*r) for r in rows), key=repr)
    docs = docs.withColumnsRenamed({"lang": "form", "score": "n", "source": "output"})
    got = [tuple(r) for r in infill_documents(docs).collect()]
    assert sorted(got, key=repr) == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert sorted(restored(r[5], r[2]) for r in got) == sorted(t or "" for _, t in rows)


def test_digests_are_of_output_and_text(spark):
    docs = documents(spark)
    got = sorted((r["doc_id"] or 0, r["output_sha256"], r["restored_sha256"]) for r in infill_digests(docs).collect())
    want = sorted((r["doc_id"] or 0, sha256(expected(r["doc_id"], r["text"])[5].encode()).hexdigest(),
                   sha256((r["text"] or "").encode()).hexdigest()) for r in docs.collect())
    assert got == want
    assert infill_digests(empty(spark)).count() == 0
