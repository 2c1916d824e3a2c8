import pytest
from pyspark.sql import functions as F

from casaflow.operators import city_log as C


def test_sale_validity_rules(spark):
    bodies = ['{"status":200,"data":{"total":0}}', '{"status":200,"data":{"total":null}}',
              '{"status":500,"data":{"total":3}}', '{"status":200,"data":{"total":', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    from casaflow.functions.pages import sale_valid
    assert [r[0] for r in df.select(sale_valid()).collect()] == [True, False, False, False, False]


def test_quota_gate_admits_while_fifty_remain(spark):
    stale = spark.createDataFrame([(i, f"c{i}", "S") for i in range(1, 5)],
                                  "city_id long, city string, state string")
    calls = spark.createDataFrame([(f"C{i}", "S", 3) for i in range(1, 5)],
                                  "p_city string, p_state string, n_offsets long")
    got = C.quota_gate(stale, calls, F.lit(56)).select("city_id").collect()
    assert [r[0] for r in got] == [1, 2, 3]
    assert C.quota_gate(stale, calls, F.lit(50)).count() == 0
    assert C.quota_gate(stale, calls, F.lit(50), override=True).count() == 4


def test_stale_boundary(spark):
    rows = [(1, "2020-03-01 00:00:00"), (2, "2020-02-29 23:59:59"), (3, None)]
    df = spark.createDataFrame(rows, "city_id long, t string").select(
        "city_id", F.col("t").cast("timestamp_ntz").alias("sold_collected_at"))
    assert [r[0] for r in C.select_stale_cities(df).collect()] == [2]


def test_bodies_must_be_one_object_with_real_numbers(spark):
    from casaflow.functions.pages import page_total, page_valid
    cases = [
        ("sold", '{"returned_rows":2,"meta":{"total":7}}', True, 7),
        ("sold", ' {"returned_rows":2,"meta":{"total":7}} \n', True, 7),
        ("sold", '{"returned_rows":2,"meta":{"total":7}} tail', False, None),
        ("sold", '{"returned_rows":2,"meta":{"total":7}},{"returned_rows":1}', False, None),
        ("sold", '[{"returned_rows":2,"meta":{"total":7}}]', False, None),
        ("sold", '{"returned_rows":"Infinity","meta":{"total":7}}', False, 7),
        ("sold", '{"returned_rows":"2","meta":{"total":"7"}}', False, None),
        ("sold", "7", False, None), ("sold", "", False, None), ("sold", None, False, None),
        ("sale", '{"status":200,"data":{"total":"many"}}', True, None),
        ("sale", '{"status":200,"data":{"total":{"n":1}}}', True, None),
        ("sale", '{"status":200,"data":{"total":false}}', True, None),
        ("sale", '{"status":200,"data":{"total":2.5}}', True, None),
        ("sale", '{"status":"200","data":{"total":1}}', False, 1),
    ]
    df = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)], "i int, api string, body string")
    got = df.select("i", page_valid(), page_total()).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [c[2:] for c in cases]
