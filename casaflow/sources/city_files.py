"""Landed city files: gzip-compressed CSV whose columns differ from file to file.

A file cannot be split, so each is read by one task. The task decompresses and
parses it as a stream and passes rows on in batches, so memory holds the
compressed bytes and one batch, however long the file is. Every value is put
under the name in its own file's header.
"""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.text import scrub_question_marks
from casaflow.sources.tables import read_table

CITY_FILE_COLUMNS = (
    "property_id", "prop_type", "price", "address.line", "address.city", "address.state_code", "year_built",
    "baths_full", "baths_half", "beds", "sold_date", "building_size.size", "lot_size.size", "address.postal_code",
    "address.lat", "address.lon", "tags",
)
# Text that stands for a missing value in files read by :func:`read_city_files`.
MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "-NaN", "n/a")
BATCH_ROWS = 5000
LONGEST_FIELD = 1 << 30     # characters; a longer field fails the file


def csv_rows(content: bytes) -> Iterator[list[str]]:
    """Rows of a gzip-compressed UTF-8 CSV file, read as a stream; empty lines are no rows.

    Quoted fields may hold commas, line breaks and doubled quotes.
    """
    csv.field_size_limit(LONGEST_FIELD)
    with gzip.open(io.BytesIO(content), "rt", encoding="utf-8", newline="") as lines:
        yield from filter(None, csv.reader(lines))


def header_names(files: DataFrame) -> list[str]:
    """All column names in the headers of ``content``, in alphabetical order; only headers are decompressed."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = {name for batch in batches for content in batch["content"] for name in next(csv_rows(content), ())}
        yield pd.DataFrame({"name": pd.Series(sorted(names), dtype=object)})

    found = files.select("content").mapInPandas(read, "name string").distinct()
    return sorted(r["name"] for r in found.collect())


def parse_files(files: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """One row for each row of the files in ``content``: ``key`` and a text column for each of ``names``.

    A column that a file lacks is null there, and so are empty fields and fields missing at the
    end of a row. Columns of other names are left out. A file with only a header gives no rows.
    """
    schema = f"`{key}` {files.schema[key].dataType.simpleString()}, " + ", ".join(f"`{n}` string" for n in names)

    def frame(owners: list, rows: list[list[str]]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=list(names), dtype=object)
        out.insert(0, key, owners)
        return out

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owners, rows = [], []
        for batch in batches:
            for owner, content in zip(batch[key], batch["content"]):
                lines = csv_rows(content)
                header = next(lines, [])
                places = [header.index(name) if name in header else None for name in names]
                for line in lines:
                    rows.append([line[i] or None if i is not None and i < len(line) else None for i in places])
                    owners.append(owner)
                    if len(rows) == BATCH_ROWS:
                        yield frame(owners, rows)
                        owners, rows = [], []
        if rows:
            yield frame(owners, rows)

    return files.select(key, "content").mapInPandas(read, schema)


def read_city_files(spark: SparkSession, pattern: str, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Rows of all city files whose paths match ``pattern``, with ``path`` and the columns of all headers.

    Values stay text; those in ``missing`` are null.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    names = header_names(files)
    return parse_files(files, "path", names).select("path", *[
        F.when(~F.col(f"`{n}`").isin(list(missing)), F.col(f"`{n}`")).alias(n) for n in names])


def scan_landed_objects(objects: DataFrame) -> DataFrame:
    """All listings of the landed files, columns named with ``_`` for ``.`` and ``?`` made a blank.

    Rows that are equal in every column but ``object_id`` are kept once, with the smallest one. Repeats
    are merged inside the tasks before the shuffle, which deals rows by their whole content, so a city
    that was collected often burdens no single task.
    """
    rows = parse_files(objects, "object_id", CITY_FILE_COLUMNS)
    clean = rows.select("object_id", *[scrub_question_marks(F.col(f"`{c}`")).alias(c.replace(".", "_"))
                                       for c in CITY_FILE_COLUMNS])
    columns = clean.columns[1:]
    return clean.groupBy(*columns).agg(F.min("object_id").alias("object_id")).select("object_id", *columns)


def run_scan_landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The landing store's city files as one clean table without repeats."""
    return scan_landed_objects(read_table(spark, folder, "landed_objects"))
