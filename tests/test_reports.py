import pytest

from casaflow.operators import reports as R
from casaflow.operators.listings import USABLE_ROWS_SQL
from tests.conftest import folder
from tests.oracle import assert_matches, duck

CASES = [
    (R.run_price_stats_by_state, R.PRICE_STATS_BY_STATE_SQL),
    (R.run_listing_versions_report, R.LISTING_VERSIONS_REPORT_SQL),
    (R.run_load_landing_store, R.LOAD_LANDING_STORE_SQL),
    (R.run_city_coverage_report, R.CITY_COVERAGE_REPORT_SQL),
    (R.run_error_by_state, R.ERROR_BY_STATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_matches(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    path = folder(scale)
    got = R.run_approx_price_quantiles_by_state(spark, path).toPandas()
    con = duck(path)
    prices = con.execute("WITH " + USABLE_ROWS_SQL + " SELECT state, price FROM usable").df()
    exact_n = prices.groupby("state").size()
    assert set(got["state"]) == set(exact_n.index)
    for _, row in got.iterrows():
        values = sorted(prices.loc[prices.state == row.state, "price"])
        n = len(values)
        assert row.n == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (row.state, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    path = folder(scale)
    got = R.run_approx_distinct_properties_by_city(spark, path).toPandas()
    want = duck(path).execute(
        "SELECT upper(source_key) AS source_key, count(*) AS rows, "
        "count(DISTINCT property_id) AS d FROM landed_listings GROUP BY 1").df()
    merged = got.merge(want, on="source_key", how="outer")
    assert len(merged) == len(want) == len(got)
    assert (merged.rows_x == merged.rows_y).all()
    assert ((merged.properties_estimate - merged.d).abs() <= 0.05 * merged.d).all()
