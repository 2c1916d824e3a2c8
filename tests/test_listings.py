import pytest
from pyspark.sql import functions as F

from casaflow.functions.numbers import RAW_FEATURES
from casaflow.operators import listings as L
from tests.oracle import assert_matches, duck

CASES = [
    (L.run_prepare_features, L.PREPARE_FEATURES_SQL),
    (L.run_state_dictionary, L.STATE_DICTIONARY_SQL),
    (L.run_scrub_landed_text, L.SCRUB_LANDED_TEXT_SQL),
    (L.run_dedup_landed_rows, L.DEDUP_LANDED_ROWS_SQL),
    (L.run_quarantine_bad_listings, L.QUARANTINE_BAD_LISTINGS_SQL),
    (L.run_coerce_numeric, L.COERCE_NUMERIC_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    from tests.conftest import folder
    path = folder(scale)
    assert_matches(job(spark, path), duck(path), sql)


def test_number_parsing(spark):
    values = ["1", "2.5", " 245000 ", "1e6", "-3", ".5", "1,200", "0.25 acres", "3+", "studio",
              "?", "NA", "", None, "1.", "12\n", "\t7 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(L.parse_number("v")).collect()]
    assert got == [1.0, 2.5, 245000.0, 1e6, -3.0, 0.5] + [None] * 9 + [12.0, 7.0]


def test_state_codes_follow_first_appearance(spark):
    rows = [(1, "TX"), (2, "CA"), (3, "TX"), (4, "NY")]
    df = spark.createDataFrame(rows, "property_id long, state string").withColumn(
        "landed_at", F.current_timestamp())
    codes = {r["state"]: r["code"] for r in L.state_dictionary(df).collect()}
    assert codes == {"TX": 0, "CA": 1, "NY": 2}


def test_price_ratio_flags(spark):
    from casaflow.functions.numbers import ratio_or_flag
    df = spark.createDataFrame([(300000.0, 1500.0), (300000.0, 0.0), (300000.0, None)],
                               "p double, s double")
    got = [r[0] for r in df.select(ratio_or_flag(F.col("p"), F.col("s"))).collect()]
    assert got == [200.0, -1.0, -1.0]


def test_room_count_treats_missing_as_zero(spark):
    df = spark.createDataFrame([(2.0, None, 3.0, 10.0), (None, None, None, 10.0)],
                               "baths_full double, baths_half double, beds double, price double")
    got = [r["total_rooms"] for r in L.derive_features(
        df.withColumn("building_size", F.lit(None).cast("double"))
          .withColumn("lot_size", F.lit(None).cast("double"))).collect()]
    assert got == [5.0, 0.0]


def test_quarantine_is_written(spark, odd, scratch):
    from casaflow.sources.tables import read_table
    landed = read_table(spark, odd, "landed_listings")
    features, returned = L.quarantine_listings(landed, scratch + "/run")
    assert spark.read.parquet(f"{scratch}/run/quarantine").count() == returned.count() > 0
    assert returned.count() + features.count() == L.distinct_rows(landed).count()
    assert sorted(features.collect(), key=repr) == sorted(L.prepare_features(landed).collect(), key=repr)


def test_only_usable_rows_are_written_for_modelling(spark):
    def home(i, kind, price):
        return (i, "OH-Ada.tgz", "Ada", kind, *["1"] * 8, "OH", price)

    rows = [home(1, "single_family", "100"), home(1, "single_family", "100"), home(2, "single_family", None),
            home(3, "condo", "100"), home(4, "single_family", "0"), home(5, None, "100"), home(6, "single_family", "7")]
    landed = spark.createDataFrame(rows, "property_id long, source_key string, city string, prop_type string, " + ", ".join(
        f"{c} string" for c in (*RAW_FEATURES, "state_code", "price"))).withColumn(
        "landed_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    assert sorted(r.property_id for r in L.written_usable_rows(landed).collect()) == [1, 6]
