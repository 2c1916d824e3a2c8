"""Places and running totals within groups of any size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_places(rows: DataFrame, group: str, part: str, order: list[str], size: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 as ``place``; ``start`` sums ``size`` over the rows before.

    ``part`` splits a group into parts that follow each other in its order.
    Only the rows of a part are sorted together, and only the parts' totals are
    summed up over a group. With about as many parts as the square root of the
    number of rows, both stay small however many rows one group holds. Neither
    ``group`` nor ``part`` may be null.
    """
    value = F.col(size) if size else F.lit(1)
    totals = rows.groupBy(group, part).agg(F.count("*").alias("_rows"), F.sum(value).alias("_size"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size"))
    within = Window.partitionBy(group, part).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumns({"_place": F.row_number().over(within) - 1,
                               "_start": F.coalesce(F.sum(value).over(upto), F.lit(0))})
    placed = placed.join(totals, [group, part]).withColumns({
        "place": (F.col("_rows") + F.col("_place")).cast("long"),
        "start": (F.col("_size") + F.col("_start")).cast("long")})
    return placed.drop("_rows", "_size", "_place", "_start", *([] if size else ["start"]))
