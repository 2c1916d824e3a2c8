"""Site accounts: form validation, clash screening, merging and activity.

Submitted sign-up and profile forms arrive as a batch of change rows. They
are validated by field rules, screened against stored accounts and earlier
changes of the same batch, merged into a new accounts version, and the rest
are quarantined with reasons. Values are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.text import normalise_text, normalise_state, strip
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table

# e-mail shape: one '@', a non-empty local part, then two or more non-empty
# dot-separated labels; no white space anywhere.
EMAIL_PATTERN = r"^[^@\s\p{Z}]+@[^@\s\p{Z}.]+(\.[^@\s\p{Z}.]+)+\z"
USERNAME_MIN, USERNAME_MAX = 2, 20


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (strip(c) == "")


def form_reasons() -> F.Column:
    """Every field rule a submitted form breaks, in a fixed order."""
    length = F.char_length("username")
    return F.array_compact(F.array(
        F.when(_blank("username"), F.lit("username_required")),
        F.when(~_blank("username") & ((length < USERNAME_MIN) | (length > USERNAME_MAX)),
               F.lit("username_length")),
        F.when(_blank("email"), F.lit("email_required")),
        F.when(~_blank("email") & ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)),
               F.lit("email_format")),
    ))


def validate_accounts(changes: DataFrame) -> DataFrame:
    checked = changes.withColumn("reasons", form_reasons())
    return checked.withColumn("valid", F.size("reasons") == 0)


def run_validate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each submitted form with every broken field rule."""
    checked = validate_accounts(read_table(spark, folder, "account_changes"))
    return checked.select("change_id", "valid", "reasons")


def _taken(valid: DataFrame, accounts: DataFrame, field: str) -> DataFrame:
    """``change_id, {field}_taken`` for valid changes."""
    holders = accounts.groupBy(F.col(field).alias("_v")).agg(
        F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
    held = valid.join(holders, valid[field] == holders["_v"], "left")
    by_holder = (F.col("_lo").isNotNull()
                 & (F.col("user_id").isNull() | (F.col("_lo") != F.col("user_id"))
                    | (F.col("_hi") != F.col("user_id"))))
    # A claim clashes with an earlier one unless both edit the same account. The first
    # claim of a value and the first by anyone else decide that for every claim.
    claim = F.struct("submitted_at", "change_id")
    first = valid.groupBy(F.col(field).alias("_f")).agg(
        F.min(F.struct(claim.alias("at"), F.col("user_id").alias("by"))).alias("_first"))
    other = F.col("user_id").isNull() | ~F.col("user_id").eqNullSafe(F.col("_first.by"))
    first_other = valid.join(first, valid[field] == first["_f"]).groupBy(F.col("_f").alias("_o")).agg(
        F.min(F.when(other & (claim > F.col("_first.at")), claim)).alias("_other"))
    seen = held.join(first, held[field] == first["_f"]).join(
        first_other, held[field] == first_other["_o"])
    by_batch = (claim > F.col("_first.at")) & (
        other | F.coalesce(F.col("_other") < claim, F.lit(False)))
    return seen.select("change_id", (by_holder | by_batch).alias(f"{field}_taken"))


def screen_unique_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    valid = validate_accounts(changes).filter("valid").select(
        "change_id", "user_id", "username", "email", "submitted_at")
    return _taken(valid, accounts, "username").join(
        _taken(valid, accounts, "email"), "change_id")


def run_screen_unique_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes whose username or e-mail another account already holds."""
    return screen_unique_accounts(read_table(spark, folder, "account_changes"),
                                  read_table(spark, folder, "accounts"))


def lookup_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    ids = accounts.select(F.col("user_id").alias("_id")).distinct()
    found = changes.join(ids, changes["user_id"] == ids["_id"], "left")
    owners = accounts.groupBy(F.col("email").alias("_email")).agg(
        F.min("user_id").alias("email_owner"))
    owned = found.join(owners, found["email"] == owners["_email"], "left")
    return owned.select(
        "change_id",
        F.when(F.col("user_id").isNotNull(), F.col("_id").isNotNull()).alias("user_found"),
        "email_owner")


def run_lookup_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account behind each change, by id and by e-mail."""
    return lookup_accounts(read_table(spark, folder, "account_changes"),
                           read_table(spark, folder, "accounts"))


def change_decisions(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every change with its reasons and status ``accepted`` or ``rejected``."""
    checked = validate_accounts(changes)
    screened = screen_unique_accounts(changes, accounts)
    ids = accounts.select(F.col("user_id").alias("_id")).distinct()
    joined = (checked.join(screened, "change_id", "left")
              .join(ids, checked["user_id"] == ids["_id"], "left"))
    reasons = F.concat(
        F.col("reasons"),
        F.array_compact(F.array(
            F.when(F.coalesce(F.col("username_taken"), F.lit(False)), F.lit("username_taken")),
            F.when(F.coalesce(F.col("email_taken"), F.lit(False)), F.lit("email_taken")),
            F.when(F.col("user_id").isNotNull() & F.col("_id").isNull(), F.lit("unknown_user")))))
    return joined.select(
        "change_id", "user_id", "username", "email", "submitted_at",
        F.when(F.size(reasons) == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
         .alias("status"),
        reasons.alias("reasons"))


def merge_accounts(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply accepted changes: updates by id (last wins), sign-ups as new accounts.

    New accounts get ids above every existing id, offset by their change id,
    so ids are unique without ordering the whole batch in one task.
    """
    accepted = decisions.filter(F.col("status") == "accepted")
    updates = accepted.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("submitted_at", "change_id", "username", "email")).alias("u"))
    updated = accounts.join(updates, "user_id", "left").select(
        F.coalesce(F.col("u.username"), F.col("username")).alias("username"),
        F.coalesce(F.col("u.email"), F.col("email")).alias("email"),
        "user_id")
    bounds = accounts.agg(F.max("user_id").alias("m")).first()
    base = int(bounds["m"] or 0)
    signups = accepted.filter(F.col("user_id").isNull()).select(
        "username", "email", (F.lit(base) + F.col("change_id")).alias("user_id"))
    return updated.unionByName(signups)


def write_accounts_version(accounts: DataFrame, root: str) -> str:
    path = f"{root.rstrip('/')}/accounts"
    accounts.write.mode("errorifexists").parquet(path)
    return path


def run_merge_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts after applying accepted changes, written as a new version."""
    accounts = read_table(spark, folder, "accounts")
    decisions = change_decisions(read_table(spark, folder, "account_changes"), accounts)
    path = write_accounts_version(merge_accounts(accounts, decisions),
                                  fresh_path(spark, "accounts"))
    return spark.read.parquet(path)


def apply_account_changes(spark: SparkSession, changes: DataFrame, accounts: DataFrame,
                          out_root: str) -> DataFrame:
    """The account update job: merge accepted changes, quarantine the rest.

    Writes ``{out_root}/accounts`` (the new version) and
    ``{out_root}/quarantine`` (rejected changes with reasons), then returns the
    decision per change read back from what was written.
    """
    decisions = change_decisions(changes, accounts)
    root = out_root.rstrip("/")
    decisions.write.mode("errorifexists").parquet(f"{root}/decisions")
    written = spark.read.parquet(f"{root}/decisions")
    write_accounts_version(merge_accounts(accounts, written), root)
    written.filter(F.col("status") == "rejected").write.mode("errorifexists").parquet(
        f"{root}/quarantine")
    return written.select("change_id", "status", "reasons")


def run_apply_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status and reasons of every change after the account update job."""
    return apply_account_changes(spark, read_table(spark, folder, "account_changes"),
                                 read_table(spark, folder, "accounts"),
                                 fresh_path(spark, "account-update"))


# ---------------------------------------------------------------------------
# Activity and demand


def _ordered_ids(rows: DataFrame, id_col: str, out: str) -> DataFrame:
    per_user = rows.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("date_searched", id_col))).alias("_s"),
        F.max("date_searched").alias(f"_last_{out}"))
    return per_user.select("user_id", F.col(f"_s.{id_col}").alias(out), f"_last_{out}")


def user_activity(accounts: DataFrame, searches: DataFrame, requests: DataFrame) -> DataFrame:
    s = _ordered_ids(searches, "search_id", "search_ids")
    p = _ordered_ids(requests, "request_id", "prediction_ids")
    joined = accounts.select("user_id").join(s, "user_id", "left").join(p, "user_id", "left")
    empty = F.array().cast("array<bigint>")
    return joined.select(
        "user_id",
        F.coalesce("search_ids", empty).alias("search_ids"),
        F.coalesce("prediction_ids", empty).alias("prediction_ids"),
        F.greatest("_last_search_ids", "_last_prediction_ids").alias("last_activity"))


def run_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's searches and valuation requests in time order."""
    return user_activity(read_table(spark, folder, "accounts"),
                         read_table(spark, folder, "searches"),
                         read_table(spark, folder, "prediction_requests"))


def search_demand_by_city(searches: DataFrame, city_log: DataFrame) -> DataFrame:
    demand = searches.groupBy(normalise_text("city").alias("city"),
                              normalise_state("state").alias("state")).agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users"),
        F.min("date_searched").alias("first_search"), F.max("date_searched").alias("last_search"))
    logged = city_log.groupBy(normalise_text("city").alias("city"),
                              normalise_state("state").alias("state")).agg(
        F.min("city_id").alias("city_id"))
    return demand.join(logged, ["city", "state"], "left")


def run_search_demand_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per normalised city, matched to the city log."""
    return search_demand_by_city(read_table(spark, folder, "searches"),
                                 read_table(spark, folder, "city_log"))


def run_approx_searchers_by_state(spark: SparkSession, folder: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Searches and an estimate of distinct searching users per state."""
    searches = read_table(spark, folder, "searches")
    return searches.groupBy(normalise_state("state").alias("state")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

FORM_REASONS_SQL = r"""
list_filter([
  CASE WHEN username IS NULL OR trim(username) = '' THEN 'username_required' END,
  CASE WHEN NOT (username IS NULL OR trim(username) = '')
        AND (length(username) < 2 OR length(username) > 20) THEN 'username_length' END,
  CASE WHEN email IS NULL OR trim(email) = '' THEN 'email_required' END,
  CASE WHEN NOT (email IS NULL OR trim(email) = '')
        AND NOT regexp_full_match(email, '[^@\s]+@[^@\s.]+(\.[^@\s.]+)+') THEN 'email_format' END
], lambda x: x IS NOT NULL)"""

VALIDATE_ACCOUNTS_SQL = f"""
SELECT change_id, len(r) = 0 AS valid, r AS reasons
FROM (SELECT change_id, {FORM_REASONS_SQL} AS r FROM account_changes)"""

SCREEN_CTE_SQL = f"""
v AS (
  SELECT * FROM (SELECT *, {FORM_REASONS_SQL} AS r FROM account_changes) WHERE len(r) = 0
),
s AS (
  SELECT v.change_id,
    EXISTS (SELECT 1 FROM accounts a WHERE a.username = v.username
            AND (v.user_id IS NULL OR a.user_id <> v.user_id))
    OR EXISTS (SELECT 1 FROM v e WHERE e.username = v.username
               AND (e.submitted_at, e.change_id) < (v.submitted_at, v.change_id)
               AND NOT coalesce(e.user_id = v.user_id, false)) AS username_taken,
    EXISTS (SELECT 1 FROM accounts a WHERE a.email = v.email
            AND (v.user_id IS NULL OR a.user_id <> v.user_id))
    OR EXISTS (SELECT 1 FROM v e WHERE e.email = v.email
               AND (e.submitted_at, e.change_id) < (v.submitted_at, v.change_id)
               AND NOT coalesce(e.user_id = v.user_id, false)) AS email_taken
  FROM v
)"""

SCREEN_UNIQUE_ACCOUNTS_SQL = "WITH " + SCREEN_CTE_SQL + """
SELECT change_id, username_taken, email_taken FROM s"""

LOOKUP_ACCOUNTS_SQL = """
SELECT c.change_id,
       CASE WHEN c.user_id IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id) END AS user_found,
       (SELECT min(a.user_id) FROM accounts a WHERE a.email = c.email) AS email_owner
FROM account_changes c"""

DECISIONS_CTE_SQL = SCREEN_CTE_SQL + f""",
d AS (
  SELECT c.change_id, c.user_id, c.username, c.email, c.submitted_at,
    c.r || list_filter([
      CASE WHEN coalesce(s.username_taken, false) THEN 'username_taken' END,
      CASE WHEN coalesce(s.email_taken, false) THEN 'email_taken' END,
      CASE WHEN c.user_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id)
           THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, {FORM_REASONS_SQL} AS r FROM account_changes) c LEFT JOIN s USING (change_id)
)"""

APPLY_ACCOUNT_CHANGES_SQL = "WITH " + DECISIONS_CTE_SQL + """
SELECT change_id, CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END AS status, reasons
FROM d"""

USER_ACTIVITY_SQL = """
WITH s AS (
  SELECT user_id, list(search_id ORDER BY date_searched, search_id) AS ids, max(date_searched) AS m
  FROM searches GROUP BY user_id
),
p AS (
  SELECT user_id, list(request_id ORDER BY date_searched, request_id) AS ids,
         max(date_searched) AS m
  FROM prediction_requests GROUP BY user_id
)
SELECT a.user_id, coalesce(s.ids, []::BIGINT[]) AS search_ids,
       coalesce(p.ids, []::BIGINT[]) AS prediction_ids,
       CASE WHEN s.m IS NULL THEN p.m WHEN p.m IS NULL THEN s.m ELSE greatest(s.m, p.m) END
         AS last_activity
FROM accounts a LEFT JOIN s USING (user_id) LEFT JOIN p USING (user_id)"""

SEARCH_DEMAND_BY_CITY_SQL = r"""
WITH d AS (
  SELECT lower(regexp_replace(trim(city), '\s+', ' ', 'g')) AS city, upper(trim(state)) AS state,
         count(*) AS searches, count(DISTINCT user_id) AS users,
         min(date_searched) AS first_search, max(date_searched) AS last_search
  FROM searches GROUP BY 1, 2
),
l AS (
  SELECT lower(regexp_replace(trim(city), '\s+', ' ', 'g')) AS city, upper(trim(state)) AS state,
         min(city_id) AS city_id
  FROM city_log GROUP BY 1, 2
)
SELECT d.city, d.state, d.searches, d.users, d.first_search, d.last_search, l.city_id
FROM d LEFT JOIN l ON l.city = d.city AND l.state = d.state"""
