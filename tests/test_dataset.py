import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casaflow.functions.numbers import MODEL_FEATURES
from casaflow.models.isolation import IsolationForest, average_path
from casaflow.operators.prepare import run_stratified_split
from casaflow.plans import dataset as D
from tests.conftest import folder


def test_average_path_constants():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert average_path(256) == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_planted_outliers_rank_highest(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(0, 1, size=(2000, 3))
    planted = np.array([[12.0, 12.0, 12.0], [-11.0, 10.0, -12.0], [15.0, -14.0, 9.0]])
    x = np.vstack([normal, planted])
    rows = [(i, *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "property_id long, a double, b double, c double").withColumn(
        "landed_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    model = IsolationForest(inputCols=["a", "b", "c"], numTrees=100, sampleSize=256).fit(df)
    scored = model.transform(df).toPandas().sort_values("anomaly_score", ascending=False)
    assert set(scored.property_id.head(3)) == {2000, 2001, 2002}
    assert scored.outlier.head(3).all()
    assert scored.outlier.mean() < 0.25
    again = IsolationForest(inputCols=["a", "b", "c"], numTrees=100, sampleSize=256).fit(
        df.repartition(7)).transform(df).toPandas().sort_values("property_id")
    assert np.allclose(again.anomaly_score.to_numpy(),
                       scored.sort_values("property_id").anomaly_score.to_numpy())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_build_keeps_test_rows_and_scales_train(spark, scale):
    path = folder(scale)
    sets = D.run_build_train_test(spark, path).toPandas()
    split = run_stratified_split(spark, path).toPandas()
    test_ids = set(map(tuple, split[split.split == "test"][["property_id", "landed_at"]].values))
    got_test = set(map(tuple, sets[sets.split == "test"][["property_id", "landed_at"]].values))
    assert got_test == test_ids
    scores = D.run_isolation_forest(spark, path).toPandas()
    n_train = (split.split == "train").sum()
    assert len(scores) == n_train
    assert (sets.split == "train").sum() == n_train - scores.outlier.sum()
    train = sets[sets.split == "train"]
    for c in MODEL_FEATURES:
        assert abs(train[c].mean()) < 1e-9
        assert train[c].std(ddof=0) == pytest.approx(1.0) or train[c].std(ddof=0) < 1e-12
    reloaded = D.run_persist_preprocessors(spark, path).toPandas()
    assert len(reloaded) == len(test_ids) and reloaded.reproduced.all()
    loaded = D.run_load_train_test(spark, path)
    assert loaded.count() == len(sets)


def test_prepared_sets_survive_compressed_csv(spark, small, scratch):
    sets = spark.read.parquet(f"{D.prepared_root(spark, small)}/sets")
    back = D.sink_prepared_sets(sets, scratch + "/csv").toPandas()
    assert back.notna().all().all() and set(back.split) == {"train", "test"}
    want = sets.withColumn("price", F.col("label")).select(*back.columns).toPandas()
    order = ["property_id", "landed_at"]
    back, want = (d.sort_values(order, ignore_index=True) for d in (back, want))
    assert (back[order + ["split"]] == want[order + ["split"]]).all().all()
    for c in (*MODEL_FEATURES, "price"):
        assert (back[c] == want[c]).all()
    train = back[back.split == "train"]
    for c in MODEL_FEATURES:
        assert abs(train[c].mean()) < 1e-9 and train[c].std(ddof=0) == pytest.approx(1, abs=1e-9) or train[c].nunique() == 1
    combined = pd.concat(pd.read_csv(f, float_precision="round_trip") for f in glob.glob(scratch + "/csv/combined/*.csv.gz"))
    assert sorted(combined.price) == sorted(back.price) and list(combined.columns) == list(back.columns)
    split = run_stratified_split(spark, small).toPandas()
    assert len(back[back.split == "test"]) == (split.split == "test").sum()
