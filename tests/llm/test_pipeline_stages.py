"""Stages of the corpus pipeline."""

from pyspark.sql import functions as F

from casaflow.llm.line_quality import ACCEPT, score_lines, train_line_field
from casaflow.llm.samples import fold
from casaflow.sources.tables import read_table
from corpus_pipeline import good_documents
from tests.conftest import folder


def test_quality_stage_keeps_what_the_classifier_accepts(spark):
    """Documents with two fifths of bad text go; clean documents that the field hasn't seen stay, short ones too."""
    path = folder("sf0.01")
    docs, labels = read_table(spark, path, "documents").select("doc_id", "text"), read_table(spark, path, "labels")
    known = docs.join(labels.where("quality in (0, 1)"), "doc_id").orderBy("doc_id")
    good, bad = ([r["text"] for r in known.where(F.col("quality") == q).where("length(text) > 1500").limit(20).collect()]
                 for q in (1, 0))
    # made up for the test: the end of a clean text is replaced by a bad one
    mixed = spark.createDataFrame([(-1 - i, f"{g[:900]}\n{b[:600]}") for i, (g, b) in enumerate(zip(good, bad))],
                                  docs.schema)
    field = train_line_field(docs, labels.where(fold("doc_id", 4) != 2))
    between = {r["doc_id"] for r in score_lines(mixed, field).where(f"score >= 0.5 and score < {ACCEPT}").collect()}
    kept = {r["doc_id"] for r in good_documents(spark, docs.union(mixed), path).collect()}
    assert between and not between & kept
    clean = {r["doc_id"] for r in known.where("quality = 1").where(fold("doc_id", 4) == 2).collect()}
    short = {r["doc_id"] for r in known.where("quality = 1 and length(text) < 300").where(fold("doc_id", 4) == 2).collect()}
    assert short and clean <= kept
