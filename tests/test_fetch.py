import json

from pyspark.sql import functions as F

from casaflow.sources import fetch as FE
from tests.conftest import folder
from tests.oracle import duck
from tests.recorded_service import fetch_recorded_pages


class ScriptedTransport:
    """Answers from a fixed script per offset; made up for the test."""

    def __init__(self):
        self.script = {
            0: [(503, None), (200, json.dumps({"meta": {"total": 450, "returned_rows": 200},
                                               "returned_rows": 200, "properties": []}))],
            200: [(200, "{not json"), (200, json.dumps({"returned_rows": 200}))],
            400: [(500, None), (500, None)],
        }
        self.seen = {}

    def get(self, params):
        key = params["offset"]
        n = self.seen.get(key, 0)
        self.seen[key] = n + 1
        status, body = self.script[key][min(n, len(self.script[key]) - 1)]
        return status, {FE.QUOTA_HEADER: str(90 - n)}, body


def test_retries_and_repeat_of_failed_later_page(spark, scratch):
    cities = spark.createDataFrame([("sold", "AUSTIN", "TX")], "api string, city string, "
                                                               "state_code string")
    out = FE.collection_run(spark, cities, ScriptedTransport, scratch + "/run",
                            sleep=lambda s: None).toPandas()
    got = sorted((r.req_offset, r.attempt, r.http_status) for r in out.itertuples())
    # first page: 503 retried then 200; page 200: invalid then valid on the repeat;
    # page 400: failed twice
    assert got == [(0, 1, 200), (200, 1, 200), (200, 2, 200), (400, 1, 500), (400, 2, 500)]
    assert out.quota_left.notna().all()


def test_recorded_run_fetches_every_planned_page(spark, small):
    out = fetch_recorded_pages(spark, small).toPandas()
    con = duck(small)
    keys = con.execute("SELECT DISTINCT api, city, state_code FROM api_pages").df()
    first = out[out.req_offset == 0]
    assert len(first.drop_duplicates(["api", "city", "state_code"])) == len(keys)
    assert out.valid.any()
