"""City files against a plain reader that holds everything in memory."""

import csv
import gzip
import io
import random

import pytest

from casaflow.sources import city_files as C
from casaflow.sources.tables import read_table
from tests.conftest import folder

SCHEMA = "object_id long, source_key string, content binary"


def plain(objects):
    csv.field_size_limit(1 << 20)
    rows = {}
    for object_id, content in objects:
        for r in csv.DictReader(io.StringIO(gzip.decompress(content).decode(), newline="")):
            values = tuple((r.get(c) or None) and r[c].replace("?", " ") for c in C.CITY_FILE_COLUMNS)
            rows[values] = min(object_id, rows.get(values, object_id))
    return sorted(((i, *v) for v, i in rows.items()), key=repr)


def packed(*rows):
    out = io.StringIO(newline="")
    csv.writer(out).writerows(rows)
    return gzip.compress(out.getvalue().encode())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_landed_files_match_plain_reader(spark, scale):
    objects = read_table(spark, folder(scale), "landed_objects")
    want = plain([(r.object_id, r.content) for r in objects.collect()])
    assert len(want) > 100
    assert sorted(map(tuple, C.run_scan_landed_objects(spark, folder(scale)).collect()), key=repr) == want


def test_order_of_columns_and_files_does_not_matter(spark):
    """Made-up files with quotes, line breaks, empty fields, short rows and shuffled columns."""
    pick = random.Random(4)
    listings = [{"property_id": str(i), "prop_type": "single_family", "price": pick.choice(["", "NA", "1,200"]),
                 "address.line": pick.choice(['1 "Old" Rd', "2 A?\r\nB", " 3, C ", ""]), "address.city": "Ñandú",
                 "address.state_code": "TX", "tags": "x" * 200_000 if i == 7 else "['a', 'b']"} for i in range(40)]
    results = []
    for shuffled in (False, True):
        objects = []
        for k in range(5):
            names = list(listings[0])[:6 + k % 2]
            if shuffled:
                pick.shuffle(names)
            objects.append((k, "TX-A.tgz", packed(names, *[[r[n] for n in names] for r in listings[k * 5:k * 5 + 15]])))
        objects.append((9, "TX-B.tgz", packed(list(listings[0]))))
        objects.append((8, "TX-C.tgz", gzip.compress(b"price,property_id\n5\n\n6,7,8\n")))
        if shuffled:
            pick.shuffle(objects)
        got = C.scan_landed_objects(spark.createDataFrame(objects, SCHEMA)).collect()
        results.append(sorted(map(tuple, got), key=repr))
        assert results[-1] == plain([(i, c) for i, _, c in objects])
    assert results[0] == results[1]


def test_long_files_come_in_batches_and_none_without_rows(spark, monkeypatch):
    rows = [["property_id", "price"], *([str(i), "1"] for i in range(C.BATCH_ROWS * 2 + 1))]
    objects = spark.createDataFrame([(1, "TX-A.tgz", packed(*rows))], SCHEMA)
    assert C.scan_landed_objects(objects).count() == len(rows) - 1
    assert C.scan_landed_objects(objects.limit(0)).count() == 0
