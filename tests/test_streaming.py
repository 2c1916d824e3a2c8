import pytest

from casaflow.streaming import jobs as S
from tests.conftest import folder
from tests.oracle import assert_matches, duck

CASES = [
    (S.run_streaming_page_ingest, S.STREAMING_PAGE_INGEST_SQL),
    (S.run_streaming_fetch_monitor, S.STREAMING_FETCH_MONITOR_SQL),
    (S.run_streaming_search_counts, S.STREAMING_SEARCH_COUNTS_SQL),
    (S.run_streaming_state_price_means, S.STREAMING_STATE_PRICE_MEANS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_matches(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("runner,sql", [
    (S.ingest_pages, S.STREAMING_PAGE_INGEST_SQL),
    (S.monitor_fetches, S.STREAMING_FETCH_MONITOR_SQL),
    (S.count_searches, S.STREAMING_SEARCH_COUNTS_SQL),
    (S.state_price_means, S.STREAMING_STATE_PRICE_MEANS_SQL),
], ids=["ingest", "monitor", "searches", "prices"])
def test_restart_on_same_checkpoint_changes_nothing(spark, odd, scratch, runner, sql):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    runner(spark, odd, out, ck)
    again = runner(spark, odd, out, ck)
    assert_matches(again, duck(odd), sql)
