"""Text normalisation shared by the collection and site jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def strip(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def scrub_question_marks(c: str | Column) -> Column:
    """Replace every ``?`` by one space, as the landing store's reader does."""
    return F.translate(_col(c), "?", " ")


def normalise_text(c: str | Column) -> Column:
    """Text by which free-text names and addresses are compared: lower case, inner white space one blank."""
    return F.lower(F.regexp_replace(strip(c), f"[{WHITE_SPACE}]+", " "))


def normalise_state(c: str | Column) -> Column:
    """Trim and upper-case a state code."""
    return F.upper(strip(c))


def partition_key(state: str | Column, city: str | Column) -> Column:
    """Upper-cased landing object key ``STATE-CITY.tgz``; null if a part is null."""
    return F.concat(F.upper(_col(state)), F.lit("-"), F.upper(_col(city)), F.lit(".tgz"))


def object_key(state: str | Column, city: str | Column) -> Column:
    """Landing object key ``{state}-{city}.tgz`` in the log's own case."""
    return F.concat(_col(state), F.lit("-"), _col(city), F.lit(".tgz"))
