"""The city control log: which cities to collect, and when each last was.

The log is a small, fixed-size table (one row per city). Orderings over it
(the quota gate's running sum) use windows over the whole log, which is
fine for a table that does not grow with the listings. Per-city facts
derived from the pages table are aggregated to one row per city before they
meet the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow.functions.pages import sold_empty, sold_valid
from casaflow.functions.text import object_key
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table, table_path

DEFAULT_AS_OF = "2021-03-01 00:00:00"
MIN_QUOTA = 50

CITY_LOG_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("sold_collected_at", T.TimestampNTZType()),
    T.StructField("sale_collected_at", T.TimestampNTZType()),
])


def read_city_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the log with its declared schema; a CSV log is Latin-1 with a header."""
    reader = spark.read.schema(CITY_LOG_SCHEMA)
    if fmt == "csv":
        return reader.options(header=True, encoding="ISO-8859-1",
                              timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path)
    return reader.format(fmt).load(path)


def run_scan_city_log(spark: SparkSession, folder: str) -> DataFrame:
    """The city log as stored, read with its declared schema."""
    return read_city_log(spark, table_path(folder, "city_log"))


def stale_cutoff(as_of: str = DEFAULT_AS_OF) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 365 DAYS")


def is_stale(as_of: str = DEFAULT_AS_OF, column: str = "sold_collected_at") -> F.Column:
    """Last collected strictly before ``as_of`` minus 365 days; null is never stale."""
    return F.coalesce(F.col(column) < stale_cutoff(as_of), F.lit(False))


def select_stale_cities(log: DataFrame, as_of: str = DEFAULT_AS_OF,
                        column: str = "sold_collected_at") -> DataFrame:
    return log.filter(is_stale(as_of, column))


def run_select_stale_cities(spark: SparkSession, folder: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cities whose last sold collection is more than 365 days old."""
    log = read_city_log(spark, table_path(folder, "city_log"))
    return select_stale_cities(log, as_of).select("city_id", "city", "state", "sold_collected_at")


def request_keys(log: DataFrame) -> DataFrame:
    return log.select(
        "city_id", F.upper("city").alias("request_city"), F.upper("state").alias("request_state"),
        object_key("state", "city").alias("object_key"))


def run_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Request parameters and landing object key of every logged city."""
    return request_keys(read_city_log(spark, table_path(folder, "city_log")))


def _city_join(log: DataFrame, per_city: DataFrame, how: str) -> DataFrame:
    cond = ((F.upper(log["city"]) == per_city["p_city"])
            & (F.upper(log["state"]) == per_city["p_state"]))
    return log.join(per_city, cond, how)


def city_calls(pages: DataFrame) -> DataFrame:
    """Calls a sold collection of each city takes: its distinct offsets."""
    sold = pages.filter(F.col("api") == "sold")
    return sold.groupBy(F.col("city").alias("p_city"), F.col("state_code").alias("p_state")).agg(
        F.countDistinct("req_offset").alias("n_offsets"))


def latest_quota(pages: DataFrame) -> int | None:
    """``quota_left`` of the latest page that reported one (one number to the driver)."""
    row = pages.filter(F.col("quota_left").isNotNull()).agg(
        F.max(F.struct("fetched_at", "page_id", "quota_left")).alias("q")).first()
    return None if row is None or row["q"] is None else int(row["q"]["quota_left"])


def quota_gate(stale: DataFrame, calls: DataFrame, quota: F.Column,
               override: bool = False, floor: int = MIN_QUOTA) -> DataFrame:
    """Admit stale cities in ``city_id`` order while the quota stays at ``floor`` or more.

    ``calls`` holds one row per (city, state) with ``n_offsets``; ``quota`` is
    a literal column. A city is admitted if the quota minus the calls of all earlier
    stale cities is at least ``floor``, and nothing is admitted unless the
    quota exceeds ``floor``. ``override`` admits every stale city.
    """
    with_calls = _city_join(stale, calls, "left").select(
        *stale.columns,
        F.greatest(F.coalesce(F.col("n_offsets"), F.lit(0)), F.lit(1)).cast("int").alias("calls"))
    order = Window.orderBy("city_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_calls.withColumn(
        "calls_before", F.coalesce(F.sum("calls").over(order), F.lit(0)).cast("bigint"))
    if override:
        return ranked
    return ranked.filter((quota > floor) & (quota - F.col("calls_before") >= floor))


def run_quota_gate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                   override: bool = False) -> DataFrame:
    """Stale cities admitted under the call quota the service last reported."""
    log = read_city_log(spark, table_path(folder, "city_log"))
    pages = read_table(spark, folder, "api_pages")
    quota = latest_quota(pages)
    gated = quota_gate(select_stale_cities(log, as_of), city_calls(pages),
                       F.lit(quota).cast("bigint"), override)
    return gated.select("city_id", "calls", "calls_before")


def first_page_outcomes(pages: DataFrame) -> DataFrame:
    """Per (city, state) of sold first pages: any valid, any confirmed empty."""
    first = pages.filter((F.col("api") == "sold") & (F.col("req_offset") == 0))
    return first.groupBy(F.col("city").alias("p_city"), F.col("state_code").alias("p_state")).agg(
        F.max(sold_valid()).alias("any_valid"), F.max(sold_empty()).alias("any_empty"))


def advance_city_log(log: DataFrame, pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stamp ``as_of`` on stale cities with a valid first page."""
    joined = _city_join(log, first_page_outcomes(pages), "left")
    done = is_stale(as_of) & F.coalesce(F.col("any_valid"), F.lit(False))
    return joined.select(
        "city_id", "city", "state",
        F.when(done, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("sold_collected_at"))
         .alias("sold_collected_at"),
        "sale_collected_at")


def write_log_version(log: DataFrame, root: str) -> str:
    """Write the log as a new version folder; the version being read is never touched."""
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    log.write.mode("errorifexists").parquet(path)
    return path


def run_advance_city_log(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The city log with the run time stamped on cities whose listings landed."""
    log = read_city_log(spark, table_path(folder, "city_log"))
    advanced = advance_city_log(log, read_table(spark, folder, "api_pages"), as_of)
    path = write_log_version(advanced, fresh_path(spark, "city-log"))
    return read_city_log(spark, path)


def prune_invalid_cities(log: DataFrame, pages: DataFrame,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Drop stale cities whose first pages confirm an empty result."""
    joined = _city_join(log, first_page_outcomes(pages), "left")
    pruned = (is_stale(as_of) & ~F.coalesce(F.col("any_valid"), F.lit(False))
              & F.coalesce(F.col("any_empty"), F.lit(False)))
    return joined.filter(~pruned).select(*log.columns)


def run_prune_invalid_cities(spark: SparkSession, folder: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The city log without stale cities the service confirmed empty."""
    log = read_city_log(spark, table_path(folder, "city_log"))
    return prune_invalid_cities(log, read_table(spark, folder, "api_pages"), as_of)


def replay_missed_pages(missed: DataFrame) -> DataFrame:
    return missed.groupBy("state", "city", "offset").agg(
        F.min("logged_at").alias("first_logged_at"), F.count(F.lit(1)).alias("times_logged"))


def run_replay_missed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One replay request per distinct failed page of the dead-letter log."""
    return replay_missed_pages(read_table(spark, folder, "missed_pages"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

STALE_SQL = "coalesce(sold_collected_at < TIMESTAMP '2021-03-01 00:00:00' - INTERVAL 365 DAY, false)"

SCAN_CITY_LOG_SQL = "SELECT city_id, city, state, sold_collected_at, sale_collected_at FROM city_log"

SELECT_STALE_CITIES_SQL = f"""
SELECT city_id, city, state, sold_collected_at FROM city_log WHERE {STALE_SQL}"""

REQUEST_KEYS_SQL = """
SELECT city_id, upper(city) AS request_city, upper(state) AS request_state,
       state || '-' || city || '.tgz' AS object_key
FROM city_log"""

QUOTA_GATE_SQL = f"""
WITH q AS (
  SELECT quota_left AS quota FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM api_pages) AS api_pages WHERE quota_left IS NOT NULL
  ORDER BY fetched_at DESC, page_id DESC LIMIT 1
),
calls AS (
  SELECT city, state_code, count(DISTINCT req_offset) AS n FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM api_pages) AS api_pages WHERE api = 'sold'
  GROUP BY ALL
),
s AS (
  SELECT c.city_id, CAST(greatest(coalesce(k.n, 0), 1) AS INTEGER) AS calls
  FROM city_log c LEFT JOIN calls k ON k.city = upper(c.city) AND k.state_code = upper(c.state)
  WHERE {STALE_SQL.replace('sold_collected_at', 'c.sold_collected_at')}
),
r AS (
  SELECT city_id, calls,
         CAST(coalesce(sum(calls) OVER (ORDER BY city_id ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING), 0) AS BIGINT) AS calls_before
  FROM s
)
SELECT city_id, calls, calls_before FROM r, q WHERE q.quota > 50 AND q.quota - calls_before >= 50"""

FIRST_PAGES_SQL = """
fp AS (
  SELECT city, state_code,
         bool_or(coalesce(jbody IS NOT NULL AND json_type(jbody, '$.returned_rows') IN
                 ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(jbody, '$.returned_rows') AS DOUBLE) > 0, false)) AS any_valid,
         bool_or(coalesce(jbody IS NOT NULL AND json_type(jbody, '$.returned_rows') IN
                 ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(jbody, '$.returned_rows') AS DOUBLE) = 0, false)) AS any_empty
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM api_pages) AS api_pages WHERE api = 'sold' AND req_offset = 0 GROUP BY ALL
)"""

ADVANCE_CITY_LOG_SQL = "WITH " + FIRST_PAGES_SQL + f"""
SELECT c.city_id, c.city, c.state,
       CASE WHEN {STALE_SQL.replace('sold_collected_at', 'c.sold_collected_at')}
                 AND coalesce(fp.any_valid, false)
            THEN TIMESTAMP '2021-03-01 00:00:00' ELSE c.sold_collected_at END AS sold_collected_at,
       c.sale_collected_at
FROM city_log c LEFT JOIN fp ON fp.city = upper(c.city) AND fp.state_code = upper(c.state)"""

PRUNE_INVALID_CITIES_SQL = "WITH " + FIRST_PAGES_SQL + f"""
SELECT c.city_id, c.city, c.state, c.sold_collected_at, c.sale_collected_at
FROM city_log c LEFT JOIN fp ON fp.city = upper(c.city) AND fp.state_code = upper(c.state)
WHERE NOT ({STALE_SQL.replace('sold_collected_at', 'c.sold_collected_at')}
           AND NOT coalesce(fp.any_valid, false) AND coalesce(fp.any_empty, false))"""

REPLAY_MISSED_PAGES_SQL = """
SELECT state, city, "offset", min(logged_at) AS first_logged_at, count(*) AS times_logged
FROM missed_pages GROUP BY ALL"""
