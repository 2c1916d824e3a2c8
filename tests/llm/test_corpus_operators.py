"""Search, mixing, sharding, packing and trained models on small rows."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casaflow.llm.languages import identify_languages, train_languages
from casaflow.llm.line_quality import score_lines, train_line_field
from casaflow.llm.mixing import mix_documents, mixed_documents
from casaflow.llm.packing import VOCABULARY, pack_documents
from casaflow.llm.sharding import assign_shards
from casaflow.llm.vector_search import exact_top_k
from tests.llm.rows import documents, empty, words


def test_exact_search_matches_full_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)]
    odd = [(400, None), (401, [float("nan")] * 6), (402, [None] * 6), (403, []), (404, [1.0, 2.0]), (None, [1.0] * 6)]
    found = exact_top_k(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"), "vec_id % 50 = 0", 5)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    want = {}
    for q, a in rows[::50]:
        best = sorted((-int(np.dot(a, b)), i) for i, b in rows if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_mix_meets_targets(spark):
    sized, pieces = mix_documents(documents(spark), slot_words=16)
    taken = pieces.groupBy("source_key", "place").agg(F.sum("length").alias("taken"))
    rows = sized.join(taken, ["source_key", "place"], "left").fillna(0, ["taken"]).collect()
    total, by_source = sum(r["size"] for r in rows), defaultdict(list)
    for r in rows:
        by_source[r["source_key"]].append(r)
        assert r["taken"] <= 3 * r["size"]
    assert len(rows) == documents(spark).count()
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"] == 3 * sum(r["size"] for r in own)
    mixed = mixed_documents(documents(spark))
    assert mixed.columns == documents(spark).columns and mixed.where("text is null").count() == 0


def test_shards_move_into_the_new_one_only(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = assign_shards(many).collect() + assign_shards(documents(spark)).collect()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {24}
    counts = Counter(r["shard"] for r in assign_shards(many).collect())
    assert len(counts) == 24 and max(counts.values()) < 2 * min(counts.values())
    slots = defaultdict(list)
    for r in assign_shards(documents(spark)).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer, pieces, filled = Tokenizer.from_file(path), defaultdict(list), Counter()
    rows = pack_documents(documents(spark), path).collect()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled[r["sequence_id"]] == r["offset"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        filled[r["sequence_id"]] += r["length"]
        pieces[r["start"], r["doc_tokens"]].append(bytes(r["ids"]))
    assert max(filled.values()) <= 2048
    for row in documents(spark).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 2048):
            pieces[start, len(ids)].remove(np.array(ids[start:start + 2048], "<u4").tobytes())
    assert not any(pieces.values())


def test_languages_of_held_out_texts(spark):
    """Two made-up languages over different letters."""
    other = str.maketrans("abcdefgh", "rstuvwxy")
    rows = [(i, words(i, 30).translate(other) if i % 2 else words(i, 30), "bb" if i % 2 else "aa") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 150"))
    got = {r["doc_id"]: r for r in identify_languages(docs.where("doc_id >= 150"), model).collect()}
    assert all(r["lang_pred"] == ("bb" if i % 2 else "aa") and 0.5 < r["score"] <= 1 for i, r in got.items())
    odd = identify_languages(documents(spark).where("text is null or trim(text) = ''"), model).collect()
    assert odd and {r["lang_pred"] for r in odd} == {"und"}
    signs = spark.createDataFrame([(1, "½ ² 12 _ ٣", None)], "doc_id long, text string, lang string")
    assert identify_languages(signs, model).first()["lang_pred"] == "und"
    assert identify_languages(docs, train_languages(empty(spark))).where("lang_pred <> 'und'").count() == 0


def test_line_quality_of_held_out_texts(spark):
    """Made-up junk has a symbol after every word."""
    rows = [(i, words(i, 60).replace(" ", "### " if i % 2 else " ")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 150").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in score_lines(docs, train_line_field(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 0) for i in range(150, 200))
    plain = score_lines(documents(spark), train_line_field(docs, labels.limit(0)))
    assert plain.count() == documents(spark).count() and plain.where("score between 0 and 1").count() == plain.count()


@pytest.mark.parametrize("job", [assign_shards, mixed_documents, lambda d: mix_documents(d)[0], lambda d: pack_documents(
    d, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))])
def test_empty_table(spark, job):
    assert job(empty(spark)).count() == 0
