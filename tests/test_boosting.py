import timeit

import numpy as np
import pytest
from pyspark.sql import functions as F
from casaflow.models.isolation import uniform_draws, uniform_hash
from casaflow.plans import training as T
from tests.conftest import folder


def _frame(spark, x, y):
    rows = [(i, *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    cols = ", ".join(f"x{j} double" for j in range(x.shape[1]))
    return spark.createDataFrame(rows, f"property_id long, {cols}, label double").withColumn(
        "landed_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))


def test_draws_with_numpy_are_those_of_the_column(spark):
    got = spark.range(-50, 50).select("id", uniform_hash(7961, F.col("id")).alias("u")).toPandas()
    assert (uniform_draws(7961, got["id"].to_numpy()) == got.u).all()


def test_boosting_cv_curve(spark, small):
    out = T.run_boosting_cv(spark, small, rounds=4, max_depth=3).toPandas()
    assert list(out["round"]) == list(range(1, len(out) + 1))
    assert (out.rmse_mean > 0).all()
    kept = out[out.kept]
    assert out.objective.iloc[0] == pytest.approx(-kept.rmse_mean.min() ** 2)


@pytest.mark.parametrize("job", [T.run_fit_decision_tree, T.run_fit_boosted_trees,
                                 T.run_fit_oblivious_boosting])
def test_fits_beat_the_mean_on_test_rows(spark, small, job):
    pred = job(spark, small).toPandas()
    assert len(pred) > 0
    mse = np.mean((pred.prediction - pred.label) ** 2)
    assert mse < np.var(pred.label)


def test_forest_beats_the_mean(spark, small):
    pred = T.run_fit_random_forest(spark, small, trees=10, max_depth=6).toPandas()
    assert np.mean((pred.prediction - pred.label) ** 2) < np.var(pred.label)
