"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before has kept and returns
documents with the same columns; the last returns packed pieces. ``run`` writes
each stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.line_quality import ACCEPT, score_lines, train_line_field
from casaflow.llm.mixing import mixed_documents
from casaflow.llm.near_duplicates import drop_near_duplicates
from casaflow.llm.packing import VOCABULARY, pack_documents
from casaflow.llm.samples import fold
from casaflow.llm.substrings import remove_repeats
from casaflow.llm.tables import written
from casaflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2)
    field = train_line_field(docs, labels)
    return score_lines(docs, field).where(F.col("score") >= ACCEPT).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages that recur in the corpus."""
    cut = remove_repeats(docs)
    out = cut.withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def documents_of_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that bring every source to its target."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", documents_without_repeats),
    ("mixing", documents_of_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
