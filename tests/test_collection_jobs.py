import gzip
import os

import pytest

from casaflow.sources.city_files import read_city_files
from casaflow.sources import csv_store as CS
from tests.conftest import folder
from tests.oracle import assert_matches, duck

LANDED_SQL = "SELECT * FROM landed_listings"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip_loses_nothing(spark, scale):
    path = folder(scale)
    assert_matches(CS.run_export_listings_csv(spark, path), duck(path), LANDED_SQL)


def test_export_keeps_awkward_text(spark, scratch):
    # Made-up values chosen to stress quoting.
    rows = [(1, 'a,b "c"\nd', " x ", ""), (2, None, "ñ\\", "'q'")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    back = CS.export_listings_csv(df, scratch + "/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    files = os.listdir(scratch + "/csv")
    assert any(f.endswith(".csv.gz") for f in files)


def test_gzip_objects_align_by_name(spark, scratch):
    root = scratch + "/objects"
    os.makedirs(root)
    # Made-up landed objects: the second lacks a column and has a missing token.
    with gzip.open(root + "/TX-Alpha.tgz", "wt") as h:
        h.write("property_id,price,beds\n1,100,3\n2,NA,?\n")
    with gzip.open(root + "/OH-Beta.tgz", "wt") as h:
        h.write("property_id,price\n3,300\n")
    df = read_city_files(spark, root + "/*.tgz")
    got = sorted((r.property_id, r.price, r.beds) for r in df.collect())
    assert got == [("1", "100", "3"), ("2", None, "?"), ("3", "300", None)]
    scrubbed = CS.scrub_frame(df.drop("path"))
    assert sorted(r.beds for r in scrubbed.collect() if r.beds) == [" ", "3"]
    typed = CS.coerce_numeric(df.drop("path"))
    assert dict(typed.dtypes) == {"property_id": "double", "price": "double", "beds": "string"}


def test_export_tells_control_characters_from_null(spark, scratch):
    texts = [None, "", "\u0001", "\u0001\u0001", "a\u0001", " \u0001"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    back = CS.export_listings_csv(df, f"{scratch}/csv").orderBy("i").collect()
    assert [r.t for r in back] == texts
