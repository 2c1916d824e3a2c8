"""Reports over landed listings: prices by state, versions, coverage, error.

Every aggregate here is either map-side combinable (count, sum, min, max,
sketches) or runs on data already reduced to distinct values, so a hot city
or state never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.text import normalise_state, partition_key, scrub_question_marks
from casaflow.operators.listings import (
    LANDED_COLUMNS, USABLE_ROWS_SQL, distinct_rows, usable_rows,
)
from casaflow.operators.stats import exact_median
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table

DEFAULT_AS_OF = "2021-03-01 00:00:00"


def stale_before(as_of: str = DEFAULT_AS_OF) -> F.Column:
    """The collection time before which a city is stale: ``as_of`` minus 365 days."""
    return F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 365 DAYS")


def price_stats_by_state(landed: DataFrame) -> DataFrame:
    usable = usable_rows(landed).select("state", "price")
    stats = usable.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    medians = exact_median(usable, "state", "price").withColumnRenamed("median", "median_price")
    return stats.join(medians, "state").select(
        "state", "n", "mean_price", "median_price", "min_price", "max_price")


def run_price_stats_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, exact median, minimum and maximum usable price per state."""
    return price_stats_by_state(read_table(spark, folder, "landed_listings"))


def run_approx_price_quantiles_by_state(spark: SparkSession, folder: str,
                                        accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th price percentiles per state from mergeable sketches."""
    usable = usable_rows(read_table(spark, folder, "landed_listings"))
    q = usable.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("state", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def run_approx_distinct_properties_by_city(spark: SparkSession, folder: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct listings per landed city object."""
    landed = read_table(spark, folder, "landed_listings")
    return landed.groupBy(F.upper("source_key").alias("source_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("property_id", rsd).alias("properties_estimate"))


# ---------------------------------------------------------------------------
# Listing versions


def listing_versions_report(landed: DataFrame) -> DataFrame:
    rows = distinct_rows(landed).select("property_id", "landed_at", "price")
    per = rows.groupBy("property_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min(F.struct("landed_at", "price")).alias("first"),
        F.max(F.struct("landed_at", "price")).alias("last"))
    return per.filter(F.col("versions") >= 2).select(
        "property_id", "versions",
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("last.landed_at").alias("last_landed_at"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (~F.col("first.price").eqNullSafe(F.col("last.price"))).alias("price_changed"))


def run_listing_versions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listings landed more than once, with their first and last price."""
    return listing_versions_report(read_table(spark, folder, "landed_listings"))


# ---------------------------------------------------------------------------
# Landing store load


def landing_store(landed: DataFrame) -> DataFrame:
    """Scrub ``?`` and keep one row per listing content, the earliest landing.

    Rows equal in everything but ``source_key`` and ``landed_at`` collapse to
    the earliest ``landed_at`` (ties: smallest ``source_key``). The aggregate
    is map-side combinable, so repeats are merged before the shuffle.
    """
    scrubbed = landed.select(*[
        scrub_question_marks(c).alias(c) if c not in ("property_id", "landed_at") else F.col(c)
        for c in LANDED_COLUMNS])
    content = [c for c in LANDED_COLUMNS if c not in ("source_key", "landed_at")]
    kept = scrubbed.groupBy(*content).agg(
        F.min(F.struct("landed_at", "source_key")).alias("k"))
    return kept.select(*[
        F.col("k.source_key").alias(c) if c == "source_key"
        else F.col("k.landed_at").alias(c) if c == "landed_at" else F.col(c)
        for c in LANDED_COLUMNS])


def read_landing_objects(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                         **options) -> DataFrame:
    """Read landed objects one by one and align their columns by name.

    Columns an object lacks become null; every value is read as stored. This
    is the path for stores whose objects were written with differing headers.
    """
    frames = [spark.read.format(fmt).options(**options).load(p) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def run_load_landing_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read, scrub and deduplicate the landing store, written once as a table."""
    landed = read_landing_objects(spark, [f"{folder.rstrip('/')}/landed_listings.parquet"])
    out = fresh_path(spark, "landing-store")
    landing_store(landed).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# City coverage


def city_coverage_report(city_log: DataFrame, landed: DataFrame,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    per_key = landed.groupBy(F.upper("source_key").alias("key")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.countDistinct("property_id").alias("properties"),
        F.max("landed_at").alias("last_landed_at"))
    logged = city_log.select(
        "city_id", F.upper(partition_key("state", "city")).alias("key"),
        F.coalesce(F.col("sold_collected_at") < stale_before(as_of), F.lit(False)).alias("stale"))
    joined = logged.join(per_key, "key", "left")
    return joined.select(
        "city_id",
        F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        F.coalesce("properties", F.lit(0)).alias("properties"),
        "last_landed_at", "stale")


def run_city_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged city: rows and listings landed, last landing and staleness."""
    return city_coverage_report(read_table(spark, folder, "city_log"),
                                read_table(spark, folder, "landed_listings"))


# ---------------------------------------------------------------------------
# Test error by state


def property_states(landed: DataFrame) -> DataFrame:
    """One row per property with usable rows: its smallest state."""
    return usable_rows(landed).groupBy("property_id").agg(F.min("state").alias("state"))


def error_by_state(scored: DataFrame, landed: DataFrame) -> DataFrame:
    test = scored.filter((F.col("split") == "test") & F.col("prediction").isNotNull())
    joined = test.join(property_states(landed), "property_id", "left")
    err = F.col("label") - F.col("prediction")
    return joined.groupBy("run_id", F.coalesce("state", F.lit("unknown")).alias("state")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))


def run_error_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's test error broken down by the state of the scored homes."""
    return error_by_state(read_table(spark, folder, "scored_rows"),
                          read_table(spark, folder, "landed_listings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

PRICE_STATS_BY_STATE_SQL = "WITH " + USABLE_ROWS_SQL + """
SELECT state, count(*) AS n, avg(price) AS mean_price, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM usable GROUP BY state"""

LISTING_VERSIONS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_listings),
r AS (
  SELECT property_id, landed_at, price,
         row_number() OVER (PARTITION BY property_id ORDER BY landed_at, price NULLS FIRST) AS a,
         row_number() OVER (PARTITION BY property_id
                            ORDER BY landed_at DESC, price DESC NULLS LAST) AS z,
         count(*) OVER (PARTITION BY property_id) AS versions
  FROM d
)
SELECT f.property_id, CAST(f.versions AS INTEGER) AS versions, f.landed_at AS first_landed_at,
       l.landed_at AS last_landed_at, f.price AS first_price, l.price AS last_price,
       f.price IS DISTINCT FROM l.price AS price_changed
FROM r f JOIN r l ON f.property_id = l.property_id AND f.a = 1 AND l.z = 1
WHERE f.versions >= 2"""

LOAD_LANDING_STORE_SQL = """
WITH s AS (
  SELECT property_id, replace(source_key, '?', ' ') AS source_key, landed_at,
         replace(city, '?', ' ') AS city, replace(prop_type, '?', ' ') AS prop_type,
         replace(year_built, '?', ' ') AS year_built, replace(baths_full, '?', ' ') AS baths_full,
         replace(baths_half, '?', ' ') AS baths_half, replace(lot_size, '?', ' ') AS lot_size,
         replace(building_size, '?', ' ') AS building_size, replace(beds, '?', ' ') AS beds,
         replace(lon, '?', ' ') AS lon, replace(lat, '?', ' ') AS lat,
         replace(state_code, '?', ' ') AS state_code, replace(price, '?', ' ') AS price,
         replace(sold_date, '?', ' ') AS sold_date,
         replace(address_line, '?', ' ') AS address_line, replace(tags, '?', ' ') AS tags
  FROM landed_listings
),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY property_id, city, prop_type, year_built, baths_full, baths_half, lot_size,
                   building_size, beds, lon, lat, state_code, price, sold_date, address_line, tags
      ORDER BY landed_at, source_key NULLS FIRST) AS rn
  FROM s
)
SELECT property_id, source_key, landed_at, city, prop_type, year_built, baths_full, baths_half,
       lot_size, building_size, beds, lon, lat, state_code, price, sold_date, address_line, tags
FROM r WHERE rn = 1"""

CITY_COVERAGE_REPORT_SQL = """
WITH k AS (
  SELECT upper(source_key) AS key, count(*) AS landed_rows,
         count(DISTINCT property_id) AS properties, max(landed_at) AS last_landed_at
  FROM landed_listings GROUP BY 1
)
SELECT c.city_id, coalesce(k.landed_rows, 0) AS landed_rows, coalesce(k.properties, 0) AS properties,
       k.last_landed_at,
       coalesce(c.sold_collected_at < TIMESTAMP '2021-03-01 00:00:00' - INTERVAL 365 DAY, false)
         AS stale
FROM city_log c
LEFT JOIN k ON k.key = upper(c.state || '-' || c.city || '.tgz')"""

ERROR_BY_STATE_SQL = "WITH " + USABLE_ROWS_SQL + """,
ps AS (SELECT property_id, min(state) AS state FROM usable GROUP BY property_id)
SELECT s.run_id, coalesce(ps.state, 'unknown') AS state, count(*) AS n,
       avg((s.label - s.prediction) * (s.label - s.prediction)) AS mse,
       avg(abs(s.label - s.prediction)) AS mae
FROM scored_rows s LEFT JOIN ps USING (property_id)
WHERE s.split = 'test' AND s.prediction IS NOT NULL
GROUP BY 1, 2"""
