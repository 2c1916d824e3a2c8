import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from casaflow.plans import training as T


def _frame(spark, x, y):
    rows = [(i, *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    cols = ", ".join(f"x{j} double" for j in range(x.shape[1]))
    return spark.createDataFrame(rows, f"property_id long, {cols}, label double").withColumn(
        "landed_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")).repartition(3)


@pytest.mark.parametrize("job,kw", [(T.run_fit_mlp, {"epochs": 15}),
                                    (T.run_fit_svr_linear, {"epochs": 10}),
                                    (T.run_fit_deep_network, {"epochs": 30, "learning_rate": 1e-3})])
def test_learners_beat_the_mean(spark, small, job, kw):
    pred = job(spark, small, **kw).toPandas()
    assert len(pred) > 0
    assert np.mean((pred.prediction - pred.label) ** 2) < np.var(pred.label)
