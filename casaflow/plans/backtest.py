"""How well a model fitted on earlier sales would have valued the homes sold next.

Least squares needs only sums of products. They are added up by month in one
pass, and running totals over the months give the fit before each month, so the
cost does not grow with the number of months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.models.linear import LINEAR_FEATURES, Moments, complete_rows, solve_least_squares
from casaflow.operators.listings import distinct_rows, typed_rows, usable_condition
from casaflow.session import fresh_path
from casaflow.sources.tables import read_table

FEWEST_EARLIER_ROWS = 100

# A usual value and spread of the label and of each feature. They keep the sums small and
# precise; being fixed, they let no later sale touch an earlier month.
USUAL = {"label": (12.0, 1.0), "year_built": (1970.0, 30.0), "baths_full": (2.0, 1.0), "baths_half": (0.5, 0.5),
         "beds": (3.0, 1.0), "building_size": (2000.0, 1000.0), "lot_size": (10000.0, 10000.0)}

SALE_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def dated_sales(landed: DataFrame) -> DataFrame:
    """Usable sales with all six features, the log price ``label`` and the first day of the ``month`` sold."""
    rows = typed_rows(distinct_rows(landed), "sold_date").filter(usable_condition())
    day = F.when(F.col("sold_date").rlike(SALE_DATE), F.col("sold_date").try_cast("date"))
    return complete_rows(rows).select(
        F.trunc(day, "month").alias("month"), F.log("price").alias("label"), *LINEAR_FEATURES).filter("month is not null")


def monthly_fits(sales: DataFrame) -> list[tuple]:
    """``(month, earlier rows, intercept, coefficients)`` of the fit on all earlier months, one for each month.

    Months with fewer than :data:`FEWEST_EARLIER_ROWS` earlier rows are left out. Only a matrix
    of sums for each month reaches the driver.
    """
    names = ("label", *LINEAR_FEATURES)
    z = [F.lit(1.0), *[(F.col(c) - USUAL[c][0]) / USUAL[c][1] for c in names]]
    pairs = [(i, j) for i in range(len(z)) for j in range(i + 1)]
    months = sales.groupBy("month").agg(*[F.sum(z[i] * z[j]).alias(f"s{i}_{j}") for i, j in pairs]).orderBy("month")
    total, fits = np.zeros((len(z), len(z))), []
    for row in months.collect():
        n = int(round(total[0, 0]))
        if n >= FEWEST_EARLIER_ROWS:
            means = total[0, 1:] / n
            spread = total[1:, 1:] - n * np.outer(means, means)
            intercept, coef = solve_least_squares(Moments(
                n, means[1:], means[0], spread[1:, 1:], spread[1:, 0], spread[0, 0]))
            # back to the features' own units
            centre, scale = np.array([USUAL[c] for c in names]).T
            coef = coef * scale[0] / scale[1:]
            fits.append((row["month"], n, float(centre[0] + scale[0] * intercept - coef @ centre[1:]), coef.tolist()))
        for i, j in pairs:
            total[i, j] += row[f"s{i}_{j}"]
            total[j, i] = total[i, j]
    return fits


def backtest(sales: DataFrame) -> DataFrame:
    """Errors of each month's valuations, made by the fit on all earlier months."""
    fits = sales.sparkSession.createDataFrame(
        monthly_fits(sales), "month date, earlier_rows long, intercept double, coef array<double>")
    value = F.col("intercept")
    for i, c in enumerate(LINEAR_FEATURES):
        value = value + F.get("coef", F.lit(i)) * F.col(c)
    valued = sales.join(F.broadcast(fits), "month").withColumn("error", value - F.col("label"))
    return valued.groupBy("month", "earlier_rows").agg(
        F.count("*").alias("rows"), F.avg(F.col("error") * F.col("error")).alias("mean_squared_error"),
        F.avg(F.abs("error")).alias("mean_absolute_error"), F.avg("error").alias("bias"))


def run_backtest_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, the errors of a model fitted on the sales before it."""
    path = fresh_path(spark, "dated-sales")
    dated_sales(read_table(spark, folder, "landed_listings")).write.parquet(path)
    return backtest(spark.read.parquet(path))
