"""Column expressions that read numbers out of landed text.

Landed values are text. A value is *missing* when it is null, blank after
trimming, or ``NA``. A present value *parses* when, trimmed, it is a plain
or exponent decimal: optional sign, digits with an optional point and
fraction (or a point and fraction), optional exponent. Thousands separators,
units and words (``1,200``, ``0.25 acres``, ``3+``, ``studio``, ``?``) do not
parse. Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casaflow.functions.text import strip

# Decimal number: sign, digits[.fraction] or .fraction, optional exponent.
# ``\z`` anchors at the very end.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The six home features that are imputed, in the modelling order.
HOME_FEATURES = ("year_built", "baths_full", "baths_half", "lot_size", "building_size", "beds")

# Every numeric input of the modelling row, in the modelling order.
RAW_FEATURES = HOME_FEATURES + ("lon", "lat")

# The twelve features of a prepared row, in the modelling order.
MODEL_FEATURES = RAW_FEATURES + ("price_per_sqft", "price_per_lot", "total_rooms", "state_encoding")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null, blank or ``NA`` text."""
    t = strip(c)
    return _col(c).isNull() | (t == F.lit("")) | (t == F.lit("NA"))


def parses(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number."""
    return F.coalesce(strip(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """The number a text value holds, or null when it is missing or junk."""
    t = strip(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def ratio_or_flag(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or -1 when the denominator is missing or 0."""
    return F.when(denominator.isNull() | (denominator == 0), F.lit(-1.0)).otherwise(
        numerator / denominator)
