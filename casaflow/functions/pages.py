"""Declared JSON shapes of the listings service and page predicates.

Bodies are parsed with ``from_json`` against declared schemas, never with
inference. A body that is null, truncated, not a JSON object or followed by
other text parses to null, so it is never valid. ``http_status`` plays no part
in validity: a page is judged by what its body says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZE = T.StructType([
    T.StructField("size", T.DoubleType()),
    T.StructField("units", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LISTING = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("prop_type", T.StringType()),
    T.StructField("year_built", T.DoubleType()),
    T.StructField("baths_full", T.DoubleType()),
    T.StructField("baths_half", T.DoubleType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("sold_date", T.StringType()),
    T.StructField("list_date", T.StringType()),
    T.StructField("building_size", SIZE),
    T.StructField("lot_size", SIZE),
    T.StructField("address", ADDRESS),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

SOLD_BODY = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("total", T.DoubleType()),
        T.StructField("returned_rows", T.DoubleType()),
    ])),
    T.StructField("returned_rows", T.DoubleType()),
    T.StructField("properties", T.ArrayType(LISTING)),
])

SALE_BODY = T.StructType([
    T.StructField("status", T.DoubleType()),
    T.StructField("data", T.StructType([
        T.StructField("total", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("results", T.ArrayType(LISTING)),
    ])),
])

# Only the top-level fields the predicates read; parsing against this small
# shape skips the listing arrays without materialising them.
SOLD_HEAD = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("total", T.DoubleType())])),
    T.StructField("returned_rows", T.DoubleType()),
])
SALE_HEAD = T.StructType([
    T.StructField("status", T.DoubleType()),
    T.StructField("data", T.StructType([T.StructField("total", T.DoubleType())])),
])
# Read as text, a total of any kind counts as present.
SALE_PRESENCE = T.StructType([
    T.StructField("status", T.DoubleType()),
    T.StructField("data", T.StructType([T.StructField("total", T.StringType())])),
])

# Marks the end of a body: the parser stops after the first value of its input,
# so text behind an object only shows when something has to follow it.
END = "body_end"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_object(body: str | Column, schema: T.StructType) -> Column:
    """The body read with ``schema``, or null unless it is one JSON object and nothing else.

    Texts such as ``"Infinity"`` are not taken for numbers.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.IntegerType())]))
    parsed = F.from_json(F.concat(F.lit("["), _col(body), F.lit(f',{{"{END}":1}}]')), marked,
                         {"allowNonNumericNumbers": "false"})
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END] == 1), F.get(parsed, F.lit(0)))


def sold_head(body: str | Column = "body") -> Column:
    return whole_object(body, SOLD_HEAD)


def sale_head(body: str | Column = "body") -> Column:
    return whole_object(body, SALE_HEAD)


def sold_valid(body: str | Column = "body") -> Column:
    """A sold page is valid when top-level ``returned_rows`` is a number > 0."""
    return F.coalesce(sold_head(body)["returned_rows"] > 0, F.lit(False))


def sold_empty(body: str | Column = "body") -> Column:
    """The body parses and says it returned exactly 0 rows."""
    return F.coalesce(sold_head(body)["returned_rows"] == 0, F.lit(False))


def sale_valid(body: str | Column = "body") -> Column:
    """A for-sale page is valid when ``status`` is 200 and ``data.total`` is present."""
    head = whole_object(body, SALE_PRESENCE)
    return F.coalesce((head["status"] == 200) & head["data"]["total"].isNotNull(), F.lit(False))


def page_valid(api: str | Column = "api", body: str | Column = "body") -> Column:
    """Validity by the rule of the page's service; any other service is invalid."""
    return (F.when(_col(api) == "sold", sold_valid(body))
            .when(_col(api) == "sale", sale_valid(body))
            .otherwise(F.lit(False)))


def whole_number(x: Column) -> Column:
    """The value as a bigint when it is a whole number, else null."""
    return F.when(x == F.floor(x), x.cast("bigint"))


def page_total(api: str | Column = "api", body: str | Column = "body") -> Column:
    """Listing total at the service's two-level path: ``meta.total`` or ``data.total``."""
    return (F.when(_col(api) == "sold", whole_number(sold_head(body)["meta"]["total"]))
            .when(_col(api) == "sale", whole_number(sale_head(body)["data"]["total"])))


def page_listings(api: str | Column = "api", body: str | Column = "body") -> Column:
    """The listing array of a page: ``properties`` or ``data.results``."""
    return (F.when(_col(api) == "sold", F.from_json(_col(body), SOLD_BODY)["properties"])
            .when(_col(api) == "sale", F.from_json(_col(body), SALE_BODY)["data"]["results"]))
