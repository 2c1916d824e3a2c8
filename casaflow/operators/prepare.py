"""Train/test split, imputation and scaling of the modelling rows.

The split is stratified by state with exact quotas. Quotas are computed on
the per-state count table (one row per state). Rows are ordered inside a
state by a seeded hash of their content, and the ordering is cut into
``(state, bucket)`` groups. Whole buckets fall on one side of the quota; only
the one bucket per state that the quota cuts is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.functions.numbers import HOME_FEATURES, MODEL_FEATURES
from casaflow.models.preprocess import MeanImputer, PopulationScaler
from casaflow.operators.listings import FEATURES_CTE_SQL, prepare_features
from casaflow.sources.tables import read_table

SEED = 42
TEST_SHARE = 0.2
RANK_BUCKETS = 4096


def split_quotas(counts: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Train rows per state: floors of the proportional share, rest by largest remainder.

    ``counts`` has one row per state with ``n_state``; the result adds
    ``train_quota``. It works on the per-state table only, in exact integer
    and decimal arithmetic.
    """
    whole = Window.partitionBy()
    n = F.sum("n_state").over(whole)
    share = F.lit(str(test_share)).cast("decimal(12,9)")
    test_total = F.ceil(n.cast("decimal(38,0)") * share).cast("bigint")
    with_share = counts.select("state", "n_state", n.alias("n"), (n - test_total).alias("t"))
    # The product outgrows 64 bits near three billion rows.
    scaled = F.col("n_state").cast("decimal(18,0)") * F.col("t").cast("decimal(18,0)")
    floors = with_share.withColumn("scaled", scaled).select(
        "*", F.expr("scaled div n").alias("base"),
        F.pmod(F.col("scaled"), F.col("n").cast("decimal(18,0)")).alias("rem")).drop("scaled")
    left = F.col("t") - F.sum("base").over(whole)
    order = Window.orderBy(F.col("rem").desc(), F.col("state"))
    ranked = floors.select("*", left.alias("left"), F.row_number().over(order).alias("r"))
    return ranked.select(
        "state", "n_state",
        (F.col("base") + F.when(F.col("r") <= F.col("left"), 1).otherwise(0)).alias("train_quota"))


def stratified_split(rows: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
                     buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``split`` (``train``/``test``) with exact per-state quotas.

    The draw is a seeded hash of each row's content, so the split does not
    depend on partitioning and is the same on every rerun.
    """
    content = [c for c in rows.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in content])
    keyed = rows.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = keyed.groupBy("state", "_b").agg(F.count(F.lit(1)).alias("c"))
    offsets = counts.select(
        "state", "_b", "c",
        F.coalesce(F.sum("c").over(Window.partitionBy("state").orderBy("_b")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("offset"))
    quotas = split_quotas(counts.groupBy("state").agg(F.sum("c").alias("n_state")), test_share)
    left = F.col("train_quota") - F.col("offset")
    places = offsets.join(quotas.select("state", "train_quota"), "state").select(
        "state", "_b", left.alias("_left"), ((left > 0) & (left < F.col("c"))).alias("_cut"))
    placed = keyed.join(places, ["state", "_b"])
    inner = Window.partitionBy("state", "_b").orderBy("_h", *content)
    whole = placed.filter(~F.col("_cut")).withColumn("_rank", F.lit(1))
    cut = placed.filter("_cut").withColumn("_rank", F.row_number().over(inner))
    return whole.unionByName(cut).withColumn(
        "split", F.when(F.col("_rank") <= F.col("_left"), "train").otherwise("test")
    ).drop("_h", "_b", "_left", "_cut", "_rank")


def run_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows split 80/20 by state with exact quotas."""
    rows = prepare_features(read_table(spark, folder, "landed_listings"))
    return stratified_split(rows).select("property_id", "landed_at", "state", "split")


def impute_features(rows: DataFrame, fitting: DataFrame | None = None) -> DataFrame:
    """Fill the six home features with means of ``fitting`` (default: ``rows``)."""
    model = MeanImputer(inputCols=list(HOME_FEATURES)).fit(fitting if fitting is not None else rows)
    return model.transform(rows)


def run_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows with missing home features filled by their means."""
    rows = prepare_features(read_table(spark, folder, "landed_listings"))
    return impute_features(rows).select("property_id", "landed_at", *HOME_FEATURES)


def scale_features(rows: DataFrame, fitting: DataFrame | None = None) -> DataFrame:
    """Standardise the twelve features with population statistics of ``fitting``."""
    model = PopulationScaler(inputCols=list(MODEL_FEATURES)).fit(
        fitting if fitting is not None else rows)
    return model.transform(rows)


def run_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed modelling rows with all twelve features standardised."""
    rows = impute_features(prepare_features(read_table(spark, folder, "landed_listings")))
    return scale_features(rows).select("property_id", "landed_at", *MODEL_FEATURES, "label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

IMPUTE_MEAN_SQL = "WITH " + FEATURES_CTE_SQL + """
SELECT property_id, landed_at,
       coalesce(year_built, avg(year_built) OVER ()) AS year_built,
       coalesce(baths_full, avg(baths_full) OVER ()) AS baths_full,
       coalesce(baths_half, avg(baths_half) OVER ()) AS baths_half,
       coalesce(lot_size, avg(lot_size) OVER ()) AS lot_size,
       coalesce(building_size, avg(building_size) OVER ()) AS building_size,
       coalesce(beds, avg(beds) OVER ()) AS beds
FROM features"""


def _scaled(c: str) -> str:
    return (f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 "
            f"ELSE stddev_pop({c}) OVER () END AS {c}")


STANDARD_SCALE_SQL = "WITH " + FEATURES_CTE_SQL + """,
imputed AS (
  SELECT property_id, landed_at,
         coalesce(year_built, avg(year_built) OVER ()) AS year_built,
         coalesce(baths_full, avg(baths_full) OVER ()) AS baths_full,
         coalesce(baths_half, avg(baths_half) OVER ()) AS baths_half,
         coalesce(lot_size, avg(lot_size) OVER ()) AS lot_size,
         coalesce(building_size, avg(building_size) OVER ()) AS building_size,
         coalesce(beds, avg(beds) OVER ()) AS beds,
         lon, lat, price_per_sqft, price_per_lot, total_rooms,
         CAST(state_encoding AS DOUBLE) AS state_encoding, label
  FROM features
)
SELECT property_id, landed_at, """ + ",\n       ".join(_scaled(c) for c in MODEL_FEATURES) + """,
       label
FROM imputed"""

SPLIT_QUOTAS_SQL = "WITH " + FEATURES_CTE_SQL + """,
c AS (SELECT state, count(*) AS n_state FROM features GROUP BY state),
t AS (SELECT sum(n_state) AS n, sum(n_state) - CAST(ceil(sum(n_state) * 0.2) AS BIGINT) AS t
      FROM c),
f AS (
  SELECT c.state, c.n_state, (c.n_state * t.t) // t.n AS base, (c.n_state * t.t) % t.n AS rem, t.t
  FROM c, t
),
r AS (
  SELECT *, t - sum(base) OVER () AS left_over,
         row_number() OVER (ORDER BY rem DESC, state) AS rk
  FROM f
)
SELECT state, n_state, CAST(base + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS BIGINT) AS train_quota
FROM r"""
