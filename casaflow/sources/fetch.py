"""Fetching listing pages from the listings service inside Spark tasks.

Requests are rows (service, city, state, offset, limit, sort). A fetch
pass is ``mapInPandas`` over a bounded number of partitions, so at most
``max_tasks`` tasks talk to the service at once. Each task builds its own
transport from a picklable factory (credentials stay out of the rows),
retries 502/503/504 answers with exponential backoff, and repeats a failed
later page once. Every attempt becomes an output row carrying status, the
remaining quota the service reported and the raw body, so the responses are
written once and never fetched again by a recomputation.

A collection run is two passes: first pages, then the later offsets the
valid first pages call for.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.pages import page_total, page_valid
from casaflow.operators.pages import PAGE_SIZE

RETRY_STATUSES = (502, 503, 504)
QUOTA_HEADER = "X-RateLimit-Requests-Remaining"
ATTEMPT_SCHEMA = ("api string, city string, state_code string, req_offset bigint, req_limit int, "
                  "sort string, attempt int, http_status int, quota_left int, body string, "
                  "fetched_at timestamp_ntz")


def _valid(api: str, body: str | None) -> bool:
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False
    if api == "sold":
        rows = doc.get("returned_rows")
        return isinstance(rows, (int, float)) and not isinstance(rows, bool) and rows > 0
    if api == "sale":
        data = doc.get("data")
        return doc.get("status") == 200 and isinstance(data, dict) and data.get("total") is not None
    return False


def fetch_partition(batches, factory: Callable, retries: int, backoff: float, sleep: Callable):
    transport = factory()
    for pdf in batches:
        out = []
        for req in pdf.to_dict("records"):
            params = {"city": req["city"], "state_code": req["state_code"],
                      "offset": int(req["req_offset"]), "limit": int(req["req_limit"]),
                      "sort": req["sort"], "api": req["api"]}
            attempts = 2 if req["req_offset"] > 0 else 1
            for attempt in range(1, attempts + 1):
                status, headers, body = transport.get(params)
                tries = 0
                while status in RETRY_STATUSES and tries < retries:
                    sleep(backoff * (2 ** tries))
                    tries += 1
                    status, headers, body = transport.get(params)
                quota = headers.get(QUOTA_HEADER)
                out.append({**{k: req[k] for k in ("api", "city", "state_code", "req_offset",
                                                    "req_limit", "sort")},
                            "attempt": attempt, "http_status": int(status),
                            "quota_left": int(quota) if quota is not None else None,
                            "body": body, "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})
                if _valid(req["api"], body):
                    break
        yield pd.DataFrame(out, columns=[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")])


def fetch_pages(requests: DataFrame, factory: Callable, max_tasks: int = 8, retries: int = 5,
                backoff: float = 1.0, sleep: Callable = time.sleep) -> DataFrame:
    """Every attempt of every request, as fetched."""
    bounded = requests.repartition(max_tasks, "api", "state_code", "city")
    return bounded.mapInPandas(
        lambda it: fetch_partition(it, factory, retries, backoff, sleep), ATTEMPT_SCHEMA)


def collection_run(spark: SparkSession, cities: DataFrame, factory: Callable, out: str,
                   chunk: int = PAGE_SIZE, sort: str = "sold_date", **kwargs) -> DataFrame:
    """First pages of ``cities`` (api, city, state_code), then their later pages."""
    first = cities.select("api", "city", "state_code", F.lit(0).cast("bigint").alias("req_offset"),
                          F.lit(chunk).alias("req_limit"), F.lit(sort).alias("sort"))
    fetch_pages(first, factory, **kwargs).write.parquet(f"{out}/first")
    fetched = spark.read.parquet(f"{out}/first")
    last = (F.ceil(page_total() / chunk) - 1) * chunk
    later = fetched.filter(page_valid() & (page_total() > chunk)).select(
        "api", "city", "state_code",
        F.explode(F.sequence(F.lit(chunk).cast("bigint"), last.cast("bigint"),
                             F.lit(chunk).cast("bigint"))).alias("req_offset")).dropDuplicates()
    later = later.select("api", "city", "state_code", "req_offset",
                         F.lit(chunk).alias("req_limit"), F.lit(sort).alias("sort"))
    fetch_pages(later, factory, **kwargs).write.parquet(f"{out}/later")
    return fetched.unionByName(spark.read.parquet(f"{out}/later"))
