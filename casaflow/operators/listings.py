"""Cleaning landed sold listings into modelling rows.

The landing store keeps every value as text. These operators remove exact
repeat rows, parse the numeric text, decide which rows are usable for
modelling (with reasons for the rest), code states in first-appearance
order and derive the price ratios, the room count and the log-price label.

Scale notes: exact-repeat removal is one hash shuffle over the full row, so
a hot city does not concentrate in one task. The state dictionary is
aggregated map-side to one row per state before any ordering, and is joined
back through a plain join that adaptive execution broadcasts only when its
measured size is below the broadcast threshold. Cleaned rows are written once,
and the dictionary, the features and every pass of a fit read them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.functions.numbers import (
    HOME_FEATURES, RAW_FEATURES, is_missing, parse_number, parses, ratio_or_flag,
)
from casaflow.functions.text import normalise_state, scrub_question_marks
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table

LANDED_COLUMNS = (
    "property_id", "source_key", "landed_at", "city", "prop_type", "year_built", "baths_full",
    "baths_half", "lot_size", "building_size", "beds", "lon", "lat", "state_code", "price",
    "sold_date", "address_line", "tags",
)

QUARANTINE_REASONS = (
    "not_single_family", "missing_price", "missing_lon", "missing_lat", "missing_state",
    "nonpositive_price",
)

# ---------------------------------------------------------------------------
# Exact repeats and text scrubbing


def distinct_rows(landed: DataFrame) -> DataFrame:
    """Rows equal in every column are kept once; null equals null."""
    return landed.dropDuplicates()


def scrub_landed_text(landed: DataFrame) -> DataFrame:
    """Replace every ``?`` by a space in each string column; nothing else changes."""
    return landed.select(*[
        scrub_question_marks(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in landed.schema.fields
    ])


def run_scrub_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with ``?`` replaced by a space in its text."""
    return scrub_landed_text(read_table(spark, folder, "landed_listings"))


def run_dedup_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with exact repeats removed."""
    landed = read_table(spark, folder, "landed_listings")
    return distinct_rows(landed).select(
        "property_id", "landed_at", "source_key", "city", "prop_type", "price", "state_code",
        "building_size", "lot_size")


# ---------------------------------------------------------------------------
# Typed rows, usable rows and reasons


def typed_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Parse the numeric text of landed rows; add the normalised ``state``. Columns ``keep`` stay as they are."""
    return rows.select(
        "property_id", "landed_at", "source_key", "city", "prop_type", "state_code", *keep,
        *[parse_number(c).alias(c) for c in RAW_FEATURES],
        parse_number("price").alias("price"),
        normalise_state("state_code").alias("state"),
    )


def usable_condition() -> F.Column:
    """A typed row is usable for modelling."""
    return ((F.col("prop_type") == "single_family")
            & F.col("price").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
            & (F.col("price") > 0)
            & F.col("state").isNotNull() & (F.col("state") != ""))


def usable_rows(landed: DataFrame) -> DataFrame:
    """Distinct landed rows that are usable sales, typed, with ``state``."""
    return typed_rows(distinct_rows(landed)).filter(usable_condition())


def written_typed_rows(landed: DataFrame) -> DataFrame:
    """Distinct landed rows, typed, written once for all later passes."""
    path = fresh_path(landed.sparkSession, "typed-listings")
    typed_rows(distinct_rows(landed)).write.parquet(path)
    return landed.sparkSession.read.parquet(path)


def written_usable_rows(landed: DataFrame) -> DataFrame:
    """As :func:`written_typed_rows`, but only usable rows; others are left out before repeats are looked for."""
    path = fresh_path(landed.sparkSession, "usable-listings")
    usable_rows(landed).write.parquet(path)
    return landed.sparkSession.read.parquet(path)


def rejection_reasons(typed: DataFrame) -> DataFrame:
    """Add ``reasons``: every rule a typed row breaks, in a fixed order."""
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(F.col("prop_type") != "single_family", F.lit(True)),
               F.lit("not_single_family")),
        F.when(F.col("price").isNull(), F.lit("missing_price")),
        F.when(F.col("lon").isNull(), F.lit("missing_lon")),
        F.when(F.col("lat").isNull(), F.lit("missing_lat")),
        F.when(F.col("state").isNull() | (F.col("state") == ""), F.lit("missing_state")),
        F.when(F.col("price") <= 0, F.lit("nonpositive_price")),
    ))
    return typed.withColumn("reasons", reasons)


def quarantine_listings(landed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows as modelling rows and rejected ones with their reasons; return both tables.

    The tables are ``{root}/features`` and ``{root}/quarantine``. All rows are checked once.
    """
    spark = landed.sparkSession
    rejection_reasons(typed_rows(distinct_rows(landed))).write.mode("errorifexists").parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    checked.filter(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{root}/quarantine")
    features_of(checked.filter(F.size("reasons") == 0).drop("reasons")).write.mode("errorifexists").parquet(
        f"{root}/features")
    return spark.read.parquet(f"{root}/features"), spark.read.parquet(f"{root}/quarantine")


def run_quarantine_bad_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed rows that fail modelling checks, with every reason; the others become modelling rows."""
    _, rejected = quarantine_listings(read_table(spark, folder, "landed_listings"), fresh_path(spark, "quarantine"))
    return rejected.select("property_id", "landed_at", "reasons")


# ---------------------------------------------------------------------------
# State dictionary and modelling features


def state_dictionary(usable: DataFrame) -> DataFrame:
    """``state, code, first_property_id``: codes by first appearance.

    The first appearance is the smallest ``(property_id, landed_at)`` of a
    state. The aggregate runs map-side first, so the global ordering sees
    one row per state only.
    """
    firsts = usable.groupBy("state").agg(
        F.min(F.struct("property_id", "landed_at")).alias("first"))
    order = Window.orderBy(F.col("first.property_id"), F.col("first.landed_at"))
    return firsts.select(
        "state",
        (F.row_number().over(order) - 1).cast("int").alias("code"),
        F.col("first.property_id").alias("first_property_id"),
    )


def derive_features(usable: DataFrame) -> DataFrame:
    """Add the two price ratios, the room count and the log-price label."""
    return usable.select(
        "*",
        ratio_or_flag(F.col("price"), F.col("building_size")).alias("price_per_sqft"),
        ratio_or_flag(F.col("price"), F.col("lot_size")).alias("price_per_lot"),
        (F.coalesce(F.col("baths_full"), F.lit(0.0)) + F.coalesce(F.col("baths_half"), F.lit(0.0))
         + F.coalesce(F.col("beds"), F.lit(0.0))).alias("total_rooms"),
        F.log(F.col("price")).alias("label"),
    )


def encode_states(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join state codes on; a state the dictionary lacks is coded -1."""
    coded = rows.join(dictionary.select("state", F.col("code").alias("state_encoding")),
                      "state", "left")
    return coded.withColumn("state_encoding",
                            F.coalesce(F.col("state_encoding"), F.lit(-1)).cast("int"))


FEATURE_COLUMNS = (
    "property_id", "landed_at", *RAW_FEATURES, "price_per_sqft", "price_per_lot", "total_rooms",
    "state", "state_encoding", "label",
)


def features_of(typed: DataFrame) -> DataFrame:
    """Modelling rows of distinct typed rows (see :func:`written_usable_rows`)."""
    usable = typed.filter(usable_condition())
    return encode_states(derive_features(usable), state_dictionary(usable)).select(
        *FEATURE_COLUMNS)


def prepare_features(landed: DataFrame) -> DataFrame:
    """Usable single-family sales with typed features, ratios, state code and label."""
    return features_of(written_usable_rows(landed))


def run_prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows of the landed listings of a workload folder."""
    return prepare_features(read_table(spark, folder, "landed_listings"))


def save_state_dictionary(usable: DataFrame, path: str) -> DataFrame:
    """Write the dictionary to ``path`` and read it back; :func:`encode_states` applies it."""
    state_dictionary(usable).write.mode("errorifexists").parquet(path)
    return usable.sparkSession.read.parquet(path)


def run_state_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state-to-code dictionary of the usable landed listings."""
    return save_state_dictionary(usable_rows(read_table(spark, folder, "landed_listings")),
                                 fresh_path(spark, "state-dictionary"))


# ---------------------------------------------------------------------------
# Which text columns are numeric


def coerce_numeric_report(landed: DataFrame) -> DataFrame:
    """Per string column: present values, parse failures and the verdict.

    One aggregation pass computes two counters per column; the result is
    unpivoted to one row per column. No shuffle beyond the final merge of
    per-partition partial counts.
    """
    columns = [f.name for f in landed.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in columns:
        present = ~is_missing(c)
        aggs.append(F.count_if(present).alias(f"p_{c}"))
        aggs.append(F.count_if(present & ~parses(c)).alias(f"f_{c}"))
    wide = landed.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("present"),
                 F.col(f"f_{c}").alias("failures"))
        for c in columns
    ])).alias("r")).select("r.*")
    return stacked.withColumn("numeric", F.col("failures") == 0)


def run_coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed text columns hold numbers in every present value."""
    return coerce_numeric_report(read_table(spark, folder, "landed_listings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables

NUMBER_SQL = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
              r"([eE][+-]?[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END")


def number_sql(c: str) -> str:
    return NUMBER_SQL.format(c=c)


TYPED_ROWS_SQL = f"""
typed AS (
  SELECT property_id, landed_at, source_key, city, prop_type, state_code,
         {number_sql('year_built')} AS year_built, {number_sql('baths_full')} AS baths_full,
         {number_sql('baths_half')} AS baths_half, {number_sql('lot_size')} AS lot_size,
         {number_sql('building_size')} AS building_size, {number_sql('beds')} AS beds,
         {number_sql('lon')} AS lon, {number_sql('lat')} AS lat,
         {number_sql('price')} AS price, upper(trim(state_code)) AS state
  FROM (SELECT DISTINCT * FROM landed_listings)
)"""

USABLE_ROWS_SQL = TYPED_ROWS_SQL + """,
usable AS (
  SELECT * FROM typed
  WHERE prop_type = 'single_family' AND price IS NOT NULL AND lon IS NOT NULL
    AND lat IS NOT NULL AND price > 0 AND state IS NOT NULL AND state <> ''
)"""

STATE_DICTIONARY_CTE_SQL = USABLE_ROWS_SQL + """,
firsts AS (
  SELECT state, property_id, landed_at,
         row_number() OVER (PARTITION BY state ORDER BY property_id, landed_at) AS rn
  FROM usable
),
dictionary AS (
  SELECT state, CAST(row_number() OVER (ORDER BY property_id, landed_at) - 1 AS INTEGER) AS code,
         property_id AS first_property_id
  FROM firsts WHERE rn = 1
)"""

STATE_DICTIONARY_SQL = "WITH " + STATE_DICTIONARY_CTE_SQL + """
SELECT state, code, first_property_id FROM dictionary"""

FEATURES_CTE_SQL = STATE_DICTIONARY_CTE_SQL + """,
features AS (
  SELECT u.property_id, u.landed_at, u.year_built, u.baths_full, u.baths_half, u.lot_size,
         u.building_size, u.beds, u.lon, u.lat,
         CASE WHEN u.building_size IS NULL OR u.building_size = 0 THEN -1.0
              ELSE u.price / u.building_size END AS price_per_sqft,
         CASE WHEN u.lot_size IS NULL OR u.lot_size = 0 THEN -1.0
              ELSE u.price / u.lot_size END AS price_per_lot,
         coalesce(u.baths_full, 0) + coalesce(u.baths_half, 0) + coalesce(u.beds, 0) AS total_rooms,
         u.state, d.code AS state_encoding, ln(u.price) AS label, u.price
  FROM usable u JOIN dictionary d USING (state)
)"""

PREPARE_FEATURES_SQL = "WITH " + FEATURES_CTE_SQL + """
SELECT property_id, landed_at, year_built, baths_full, baths_half, lot_size, building_size, beds,
       lon, lat, price_per_sqft, price_per_lot, total_rooms, state, state_encoding, label
FROM features"""

SCRUB_LANDED_TEXT_SQL = """
SELECT property_id, replace(source_key, '?', ' ') AS source_key, landed_at,
       replace(city, '?', ' ') AS city, replace(prop_type, '?', ' ') AS prop_type,
       replace(year_built, '?', ' ') AS year_built, replace(baths_full, '?', ' ') AS baths_full,
       replace(baths_half, '?', ' ') AS baths_half, replace(lot_size, '?', ' ') AS lot_size,
       replace(building_size, '?', ' ') AS building_size, replace(beds, '?', ' ') AS beds,
       replace(lon, '?', ' ') AS lon, replace(lat, '?', ' ') AS lat,
       replace(state_code, '?', ' ') AS state_code, replace(price, '?', ' ') AS price,
       replace(sold_date, '?', ' ') AS sold_date, replace(address_line, '?', ' ') AS address_line,
       replace(tags, '?', ' ') AS tags
FROM landed_listings"""

DEDUP_LANDED_ROWS_SQL = """
SELECT property_id, landed_at, source_key, city, prop_type, price, state_code,
       building_size, lot_size
FROM (SELECT DISTINCT * FROM landed_listings)"""

QUARANTINE_BAD_LISTINGS_SQL = "WITH " + TYPED_ROWS_SQL + """,
checked AS (
  SELECT property_id, landed_at, list_filter([
      CASE WHEN prop_type IS NULL OR prop_type <> 'single_family' THEN 'not_single_family' END,
      CASE WHEN price IS NULL THEN 'missing_price' END,
      CASE WHEN lon IS NULL THEN 'missing_lon' END,
      CASE WHEN lat IS NULL THEN 'missing_lat' END,
      CASE WHEN state IS NULL OR state = '' THEN 'missing_state' END,
      CASE WHEN price <= 0 THEN 'nonpositive_price' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed
)
SELECT property_id, landed_at, reasons FROM checked WHERE len(reasons) > 0"""


def _coerce_sql() -> str:
    parts = []
    for c in LANDED_COLUMNS:
        if c in ("property_id", "landed_at"):
            continue
        present = f"NOT ({c} IS NULL OR trim({c}) = '' OR trim({c}) = 'NA')"
        parse = (r"regexp_full_match(trim(" + c + r"), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
                 r"([eE][+-]?[0-9]+)?')")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {present}) AS present, "
            f"count(*) FILTER (WHERE {present} AND NOT coalesce({parse}, false)) AS failures "
            f"FROM landed_listings")
    return ("SELECT column_name, present, failures, failures = 0 AS numeric FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n)")


COERCE_NUMERIC_SQL = _coerce_sql()
