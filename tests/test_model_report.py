"""Backtests against a separate fit for each month, and reports against separate models."""

import logging
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from casaflow.plans import backtest as B
from casaflow.sources.tables import read_table
from tests.conftest import folder


def test_dates_that_are_none_are_left_out_and_later_sales_change_nothing(spark):
    landed = read_table(spark, folder("sf0.01"), "landed_listings")
    cut = "2020-09-01"
    odd = landed.withColumn("sold_date", F.when(F.col("property_id") % 5 == 0, F.lit("2020-02-30")).when(
        F.col("property_id") % 7 == 0, F.lit("2020-3-01")).otherwise(F.col("sold_date")))
    assert B.dated_sales(odd.filter("property_id % 5 = 0 or property_id % 7 = 0")).count() == 0
    later = landed.withColumn("price", F.when(F.col("sold_date") >= cut, F.lit("7")).otherwise(F.col("price")))
    rows = [sorted(map(tuple, B.backtest(B.dated_sales(t)).filter(F.col("month") < cut).collect()))
            for t in (landed, later)]
    assert len(rows[0]) == len(rows[1]) > 2
    for a, b in zip(*rows):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-9, abs=1e-9)
