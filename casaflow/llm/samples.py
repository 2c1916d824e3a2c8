"""Bounded training samples and the rows that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fixed fold of a document by the checksum of its id as text; a null id is in fold 0."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def sample_by_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows in all, the same number of each label as far as there are so many.

    Rows are chosen by a hash of ``key``, so the sample is the same in every run.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    each = size / max(1, len(counts))
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, each / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
