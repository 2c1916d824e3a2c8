"""CSV import and export for the landing store.

Our own exports are UTF-8 CSV with a header, gzip-compressed, one file per
task, named ``*.csv.gz`` so Spark's reader picks the codec from the suffix
and streams them. Quotes are doubled, white space is kept, null is written
as an empty field and an empty string as ``""``, and timestamps keep their
microseconds, so a read with the declared schema gives back every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow.functions.numbers import parse_number, parses
from casaflow.functions.text import scrub_question_marks
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# On read, only an unquoted empty field is null; a quoted empty field ("") is
# the empty string. The reader's own null token is one control character. A text
# made of that character alone is written with one more of it and read with one
# less, so no text can be taken for null.
READ_NULL_TOKEN = "\u0001"


def _on_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Write gzip CSV files with a header row into the folder ``path``."""
    marked = _on_text(df, lambda c: F.when(c.rlike(r"\A\x01+\z"), F.concat(c, F.lit(READ_NULL_TOKEN)))
                      .otherwise(c))
    marked.write.options(**CSV_OPTIONS).option("compression", "gzip").mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv_gz`; without a schema every column is text."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower()).option(
        "nullValue", READ_NULL_TOKEN)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return _on_text(reader.csv(path), lambda c: F.when(c.rlike(r"\A\x01{2,}\z"), F.substring(
        c, F.lit(2), F.char_length(c))).otherwise(c))


def export_listings_csv(landed: DataFrame, path: str) -> DataFrame:
    """Export landed listings as gzip CSV and read them back with the declared schema."""
    write_csv_gz(landed, path)
    return read_csv(landed.sparkSession, path, landed.schema)


def run_export_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The landed listings after a gzip CSV round trip."""
    return export_listings_csv(read_table(spark, folder, "landed_listings"),
                               fresh_path(spark, "listings-csv"))


def scrub_frame(df: DataFrame) -> DataFrame:
    """Replace ``?`` by a space in every value and every column name."""
    return df.select(*[scrub_question_marks(F.col(f"`{c}`")).alias(c.replace("?", " "))
                       for c in df.columns])


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Cast a text column to double only when every present value parses.

    One aggregation counts parse failures of all columns at once; the cast
    is then a projection.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df
    def present(c: str) -> F.Column:
        return F.col(f"`{c}`").isNotNull() & (F.trim(F.col(f"`{c}`")) != "")

    row = df.agg(*[F.count_if(present(c) & ~parses(F.col(f"`{c}`"))).alias(f"f{i}")
                   for i, c in enumerate(text)]).first()
    numeric = {c for i, c in enumerate(text) if row[f"f{i}"] == 0}
    return df.select(*[parse_number(F.col(f"`{c}`")).alias(c) if c in numeric else F.col(f"`{c}`")
                       for c in df.columns])
