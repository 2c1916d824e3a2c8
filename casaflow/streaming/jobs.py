"""Structured Streaming jobs over the pages, searches and landed listings.

Each job reads its table as a file stream with the table's own schema,
keeps its progress (and any state: seen rows, running counts) in a
checkpoint folder, and writes to an append-only Parquet folder. Stateful
jobs run one stateful operator per query (Spark allows one in update mode)
and write every micro-batch's updated rows tagged with the batch id, so a
replayed batch rewrites identical rows and reading the latest row per key
gives the same answer after any restart. No watermark is set: late rows
must still count in their own hour, day or month, and the state is bounded
by the number of keys (hours, days x states x users, distinct rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.numbers import parse_number
from casaflow.functions.pages import page_listings, page_valid
from casaflow.functions.text import normalise_state
from casaflow.operators.listings import LANDED_COLUMNS, usable_condition
from casaflow.session import fresh_path
from casaflow.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A table of a workload folder read as a stream, with its stored schema."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A one-file table: watch its folder, taking only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_batches(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(out)
    return write


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest micro-batch for each key of an update log."""
    picked = updates.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------
# Page ingest: stateless, exactly-once through the file sink's commit log


def flatten_page_stream(pages: DataFrame) -> DataFrame:
    valid = pages.filter(page_valid()).select(
        "page_id", "api", F.posexplode(page_listings()).alias("position", "l"))
    price = F.when(F.col("api") == "sold", F.col("l.price")).otherwise(F.col("l.list_price"))
    return valid.select("page_id", F.col("position").cast("int").alias("position"),
                        F.col("l.property_id").alias("property_id"), price.alias("price"))


def ingest_pages(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Flatten pages as they arrive into ``out``; rerunnable on the same checkpoint."""
    stream = flatten_page_stream(table_stream(spark, folder, "api_pages"))
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


def run_streaming_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of every valid page, flattened by a streaming job."""
    root = fresh_path(spark, "page-ingest")
    return ingest_pages(spark, folder, f"{root}/out", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# Fetch health per service and hour


def monitor_fetches(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    pages = table_stream(spark, folder, "api_pages")
    hourly = pages.groupBy(
        "api", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~page_valid()).alias("invalid_pages"),
        F.min("quota_left").alias("min_quota"))
    _run(hourly.writeStream.outputMode("update").foreachBatch(_append_batches(out)), checkpoint)
    return latest_per_key(spark.read.parquet(out), ["api", "hour"],
                          ["pages", "invalid_pages", "min_quota"])


def run_streaming_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, invalid pages and lowest quota per service and hour, kept by a stream."""
    root = fresh_path(spark, "fetch-monitor")
    return monitor_fetches(spark, folder, f"{root}/out", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# Searches per day and state


def count_searches(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Running per (day, state, user) counts; users per day and state follow exactly."""
    searches = table_stream(spark, folder, "searches")
    per_user = searches.groupBy(
        F.to_date("date_searched").alias("day"), normalise_state("state").alias("state"),
        "user_id").agg(F.count(F.lit(1)).alias("n"))
    _run(per_user.writeStream.outputMode("update").foreachBatch(_append_batches(out)), checkpoint)
    latest = latest_per_key(spark.read.parquet(out), ["day", "state", "user_id"], ["n"])
    return latest.groupBy("day", "state").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("users"))


def run_streaming_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and distinct users per day and state, counted by a stream."""
    root = fresh_path(spark, "search-counts")
    return count_searches(spark, folder, f"{root}/out", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# Monthly mean price per state


def state_price_means(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Usable landed rows, exact repeats once across the whole stream, averaged monthly.

    The stream's one stateful step drops rows already seen (keyed by the
    listing, its landing time and a digest of the full row). Each batch then
    writes partial sums per state and month; the result adds them up.
    """
    landed = table_stream(spark, folder, "landed_listings")
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in LANDED_COLUMNS])), 256)
    fresh = landed.withColumn("_digest", digest).dropDuplicates(
        ["property_id", "landed_at", "_digest"])

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(
            "landed_at", "prop_type", parse_number("price").alias("price"),
            parse_number("lon").alias("lon"), parse_number("lat").alias("lat"),
            normalise_state("state_code").alias("state"))
        partial = typed.filter(usable_condition()).groupBy(
            "state", F.trunc(F.to_date("landed_at"), "month").alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("price").alias("total"))
        partial.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(out)

    _run(fresh.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    partials = spark.read.parquet(out).dropDuplicates(["state", "month", "_batch"])
    return partials.groupBy("state", "month").agg(
        F.sum("rows").alias("rows"), (F.sum("total") / F.sum("rows")).alias("mean_price"))


def run_streaming_state_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean usable price per state, kept by a stream."""
    root = fresh_path(spark, "state-price-means")
    return state_price_means(spark, folder, f"{root}/out", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_PAGES = "(SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM api_pages)"
_SOLD_VALID = ("coalesce(jbody IS NOT NULL AND json_type(jbody, '$.returned_rows') IN "
               "('UBIGINT', 'BIGINT', 'DOUBLE') "
               "AND CAST(json_extract(jbody, '$.returned_rows') AS DOUBLE) > 0, false)")
_SALE_VALID = ("coalesce(jbody IS NOT NULL AND json_type(jbody, '$.status') IN "
               "('UBIGINT', 'BIGINT', 'DOUBLE') "
               "AND CAST(json_extract(jbody, '$.status') AS DOUBLE) = 200 "
               "AND json_type(jbody, '$.data.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)")
_VALID = (f"CASE WHEN api = 'sold' THEN {_SOLD_VALID} WHEN api = 'sale' THEN {_SALE_VALID} "
          "ELSE false END")

STREAMING_FETCH_MONITOR_SQL = f"""
SELECT api, date_trunc('hour', fetched_at) AS hour, count(*) AS pages,
       count(*) FILTER (WHERE NOT ({_VALID})) AS invalid_pages, min(quota_left) AS min_quota
FROM {_PAGES} GROUP BY 1, 2"""

STREAMING_PAGE_INGEST_SQL = f"""
WITH e AS (
  SELECT page_id, api, u.pos AS position, u.el
  FROM (SELECT page_id, api, jbody FROM {_PAGES} WHERE {_VALID}) p,
       LATERAL (
         SELECT CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS el
         FROM (SELECT CASE WHEN p.api = 'sold' THEN json_extract(p.jbody, '$.properties[*]')
                           ELSE json_extract(p.jbody, '$.data.results[*]') END AS arr)) u
)
SELECT page_id, position, CAST(json_extract(el, '$.property_id') AS BIGINT) AS property_id,
       CAST(json_extract(el, CASE WHEN api = 'sold' THEN '$.price' ELSE '$.list_price' END)
            AS DOUBLE) AS price
FROM e"""

STREAMING_SEARCH_COUNTS_SQL = """
SELECT CAST(date_searched AS DATE) AS day, upper(trim(state)) AS state, count(*) AS searches,
       count(DISTINCT user_id) AS users
FROM searches GROUP BY 1, 2"""


def _state_price_means_sql() -> str:
    from casaflow.operators.listings import USABLE_ROWS_SQL
    return "WITH " + USABLE_ROWS_SQL + """
SELECT state, CAST(date_trunc('month', landed_at) AS DATE) AS month, count(*) AS rows,
       avg(price) AS mean_price
FROM usable GROUP BY 1, 2"""


STREAMING_STATE_PRICE_MEANS_SQL = _state_price_means_sql()
