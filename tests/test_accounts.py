import pytest

from casaflow.operators import accounts as A
from tests.conftest import folder
from tests.oracle import assert_matches, duck

CASES = [
    (A.run_validate_accounts, A.VALIDATE_ACCOUNTS_SQL),
    (A.run_screen_unique_accounts, A.SCREEN_UNIQUE_ACCOUNTS_SQL),
    (A.run_lookup_accounts, A.LOOKUP_ACCOUNTS_SQL),
    (A.run_apply_account_changes, A.APPLY_ACCOUNT_CHANGES_SQL),
    (A.run_user_activity, A.USER_ACTIVITY_SQL),
    (A.run_search_demand_by_city, A.SEARCH_DEMAND_BY_CITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_matches(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_keeps_names_unique_and_applies_accepted(spark, scale):
    path = folder(scale)
    merged = A.run_merge_accounts(spark, path).toPandas()
    assert merged.username.is_unique and merged.email.is_unique and merged.user_id.is_unique
    con = duck(path)
    accepted = con.execute("WITH " + A.DECISIONS_CTE_SQL + """
        SELECT * FROM d WHERE len(reasons) = 0""").df()
    n_accounts = con.execute("SELECT count(*) FROM accounts").fetchall()[0][0]
    assert len(merged) == n_accounts + int(accepted.user_id.isna().sum())
    last = accepted[accepted.user_id.notna()].sort_values(["submitted_at", "change_id"])
    last = last.groupby("user_id").tail(1)
    for _, row in last.iterrows():
        got = merged[merged.user_id == row.user_id].iloc[0]
        assert (got.username, got.email) == (row.username, row.email)
    for _, row in accepted[accepted.user_id.isna()].iterrows():
        assert ((merged.username == row.username) & (merged.email == row.email)).sum() == 1


def test_form_rules(spark):
    # Made-up form submissions for the test.
    rows = [(1, "ab", "a@b.co"), (2, " ", "x"), (3, "a", "a@b"), (4, "x" * 21, "a b@c.d"),
            (5, None, None), (6, "ok", "a@@b.c"), (7, "ok", "a@b..c")]
    df = spark.createDataFrame(rows, "change_id long, username string, email string")
    got = {r.change_id: list(r.reasons) for r in A.validate_accounts(df).collect()}
    assert got == {
        1: [], 2: ["username_required", "email_format"], 3: ["username_length", "email_format"],
        4: ["username_length", "email_format"], 5: ["username_required", "email_required"],
        6: ["email_format"], 7: ["email_format"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_searchers_within_five_percent(spark, scale):
    path = folder(scale)
    got = A.run_approx_searchers_by_state(spark, path).toPandas()
    want = duck(path).execute(
        "SELECT upper(trim(state)) AS state, count(*) AS searches, "
        "count(DISTINCT user_id) AS users FROM searches GROUP BY 1").df()
    m = got.merge(want, on="state")
    assert len(m) == len(want) == len(got)
    assert (m.searches_x == m.searches_y).all()
    assert ((m.users_estimate - m.users).abs() <= 0.05 * m.users).all()


def test_claims_of_one_value(spark):
    # Made-up forms: user 7 claims a name twice, user 8 between, then two sign-ups another.
    forms = [(1, 7, "same", "a@x.org"), (2, 7, "same", "b@x.org"), (3, 8, "same", "c@x.org"),
             (4, 7, "same", "d@x.org"), (5, None, "other", "e@x.org"), (6, None, "other", "f@x.org"),
             (7, 9, "held", "g@x.org"), (8, 1, "held", "h@x.org")]
    changes = spark.createDataFrame(forms, "change_id long, user_id long, username string, email string")
    changes = changes.selectExpr("*", "timestamp '2024-01-01' as submitted_at")
    accounts = spark.createDataFrame([(1, "held", "z@x.org")], "user_id long, username string, email string")
    got = A.screen_unique_accounts(changes, accounts).orderBy("change_id").collect()
    assert [r.username_taken for r in got] == [False, False, True, True, False, True, True, True]
    assert not any(r.email_taken for r in got)
