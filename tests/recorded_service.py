"""A listings service made up for the tests: it replays recorded responses."""

import pandas as pd
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession

from casaflow.functions.pages import page_valid
from casaflow.session import fresh_path
from casaflow.sources.fetch import QUOTA_HEADER, collection_run
from casaflow.sources.tables import read_table


class RecordedTransport:
    """Replays recorded responses from a Parquet folder partitioned by service and state.

    The n-th request for a page returns the n-th recorded response for it
    (the last one again once they run out); an unrecorded page is a 404.
    """

    def __init__(self, root: str):
        self.dataset = ds.dataset(root, format="parquet", partitioning="hive")
        self.calls: dict = {}
        self.cache: dict = {}

    def _city(self, api: str, state: str, city: str) -> dict:
        key = (api, state, city)
        if key not in self.cache:
            table = self.dataset.to_table(filter=(ds.field("api") == api)
                                          & (ds.field("state_code") == state)
                                          & (ds.field("city") == city))
            rows: dict = {}
            for r in table.to_pandas().sort_values(
                    ["collection_id", "attempt", "fetched_at", "page_id"]).to_dict("records"):
                rows.setdefault(int(r["req_offset"]), []).append(r)
            self.cache[key] = rows
        return self.cache[key]

    def get(self, params: dict) -> tuple[int, dict, str | None]:
        recorded = self._city(params["api"], params["state_code"], params["city"]).get(
            params["offset"], [])
        key = (params["api"], params["state_code"], params["city"], params["offset"])
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        if not recorded:
            return 404, {}, None
        r = recorded[min(n, len(recorded) - 1)]
        headers = {} if pd.isna(r["quota_left"]) else {QUOTA_HEADER: str(int(r["quota_left"]))}
        body = None if r["body"] is None or (isinstance(r["body"], float)) else r["body"]
        return int(r["http_status"]), headers, body


class RecordedTransportFactory:
    def __init__(self, root: str):
        self.root = root

    def __call__(self) -> RecordedTransport:
        return RecordedTransport(self.root)


def record_responses(pages: DataFrame, root: str) -> None:
    """Store recorded responses partitioned by service and state for replay."""
    pages.select("api", "state_code", "city", "req_offset", "collection_id", "attempt",
                 "http_status", "quota_left", "body", "fetched_at", "page_id").write.partitionBy(
        "api", "state_code").parquet(root)


def fetch_recorded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A collection run against the recorded service: every attempt, as fetched."""
    root = fresh_path(spark, "fetch")
    pages = read_table(spark, folder, "api_pages")
    record_responses(pages, f"{root}/service")
    cities = pages.select("api", "city", "state_code").dropDuplicates()
    fetched = collection_run(spark, cities, RecordedTransportFactory(f"{root}/service"),
                             f"{root}/fetched", sleep=lambda s: None)
    return fetched.withColumn("valid", page_valid())
