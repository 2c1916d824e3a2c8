import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from casaflow.functions.numbers import HOME_FEATURES, MODEL_FEATURES
from casaflow.models.preprocess import MeanImputer, PopulationScaler, StateCoder
from casaflow.operators import prepare as P
from casaflow.operators.listings import FEATURES_CTE_SQL, run_prepare_features
from tests.conftest import folder
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_split_meets_quotas_and_is_stable(spark, scale):
    path = folder(scale)
    got = P.run_stratified_split(spark, path).toPandas()
    con = duck(path)
    usable = con.execute("WITH " + FEATURES_CTE_SQL + " SELECT property_id, landed_at FROM features").df()
    assert len(got) == len(usable)
    assert not got.duplicated(["property_id", "landed_at"]).any()
    quotas = con.execute(P.SPLIT_QUOTAS_SQL).df().set_index("state")
    train = got[got.split == "train"].groupby("state").size()
    for state, row in quotas.iterrows():
        assert train.get(state, 0) == row.train_quota
    n = len(got)
    assert (got.split == "test").sum() == -(-n // 5)
    again = P.run_stratified_split(spark.newSession(), path)
    again = again.repartition(3).toPandas()
    merged = got.merge(again, on=["property_id", "landed_at", "state"])
    assert (merged.split_x == merged.split_y).all()


def test_split_quotas_small_states(spark):
    counts = spark.createDataFrame([("A", 10), ("B", 5)], "state string, n_state long")
    got = {r.state: r.n_state - r.train_quota for r in P.split_quotas(counts).collect()}
    assert got == {"A": 2, "B": 1}


def test_imputer_and_scaler_hand_cases(spark):
    fit = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    apply = spark.createDataFrame([(None,), (100.0,)], "x double")
    imputed = MeanImputer(inputCols=["x"]).fit(fit).transform(apply)
    assert [r.x for r in imputed.collect()] == [2.0, 100.0]
    scaler = PopulationScaler(inputCols=["x"]).fit(spark.createDataFrame([(1.0,), (3.0,)], "x double"))
    assert [r.x for r in scaler.transform(spark.createDataFrame([(1.0,), (3.0,)], "x double")).collect()] == [-1.0, 1.0]
    const = PopulationScaler(inputCols=["x"]).fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"))
    assert [r.x for r in const.transform(spark.createDataFrame([(5.0,), (7.0,)], "x double")).collect()] == [0.0, 2.0]
    with pytest.raises(ValueError, match="x"):
        MeanImputer(inputCols=["x"]).fit(spark.createDataFrame([(None,)], "x double"))


def test_preprocessors_persist_and_reload(spark, small, scratch):
    rows = run_prepare_features(spark, small)
    pipe = Pipeline(stages=[StateCoder(outputCol="code"), MeanImputer(inputCols=list(HOME_FEATURES)),
                            PopulationScaler(inputCols=list(MODEL_FEATURES))])
    model = pipe.fit(rows)
    model.write().overwrite().save(scratch + "/prep")
    again = PipelineModel.load(scratch + "/prep")
    a = model.transform(rows).orderBy("property_id", "landed_at").toPandas()
    b = again.transform(rows).orderBy("property_id", "landed_at").toPandas()
    assert a[list(MODEL_FEATURES) + ["code"]].equals(b[list(MODEL_FEATURES) + ["code"]])
    coded = model.stages[0].transform(rows).toPandas()
    assert (coded.code == coded.state_encoding).all()


def test_split_quotas_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("A", 6_000_000_000), ("B", 4_000_000_001)], "state string, n_state long")
    got = {r.state: r.train_quota for r in P.split_quotas(counts).collect()}
    assert sum(got.values()) == 8_000_000_000
    assert abs(got["A"] - 4_800_000_000) <= 1
