import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from casaflow.models.deep_tree import branch_values, fit_deep_tree, grow_branch


def _rows(spark, x, y):
    cols = [f"x{j}" for j in range(x.shape[1])]
    df = spark.createDataFrame(np.column_stack([x, y, np.arange(len(y))]).tolist(), [*cols, "label", "id"])
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df).select("id", "features", "label")


def _values(model, rows):
    out = model.transform(rows).select("id", "prediction").toPandas().sort_values("id")
    return out.prediction.to_numpy()


def test_branches_complete_the_tree_that_one_fit_grows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, size=(3000, 3)).astype(float)
    y = x[:, 0] * x[:, 1] + np.sin(x[:, 2]) + rng.normal(size=3000)
    rows = _rows(spark, x, y)
    model = fit_deep_tree(rows, branch_rows=200)
    assert model.branches.count() > 8       # grown apart, none in one pass over all rows
    got = _values(model, rows)
    whole = DecisionTreeRegressor(maxDepth=30, maxBins=64, seed=42).fit(rows)
    # a full tree gives equal homes their mean
    _, cell = np.unique(x, axis=0, return_inverse=True)
    cell = cell.ravel()
    means = np.bincount(cell, y) / np.bincount(cell)
    assert np.allclose(got, means[cell]) and np.allclose(got, _values(whole, rows))


def test_new_rows_are_valued_as_well_as_by_one_fit(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(8000, 3))
    y = 2 * x[:, 0] + np.abs(x[:, 1]) + rng.normal(scale=0.3, size=8000)
    train, test = _rows(spark, x[:6000], y[:6000]), _rows(spark, x[6000:], y[6000:])
    whole = DecisionTreeRegressor(maxDepth=30, maxBins=64, seed=42).fit(train)
    errors = [np.mean((_values(m, test) - y[6000:]) ** 2) for m in (fit_deep_tree(train, branch_rows=500), whole)]
    assert errors[0] < 1.1 * errors[1] < 0.1 * np.var(y)


def test_branch_keeps_to_its_depth_and_splits_many_nodes(spark):
    rng = np.random.default_rng(7)
    bins, y = rng.integers(0, 60, size=(9000, 4)), rng.normal(size=9000)
    assert len(grow_branch(bins, y, 2)[0]) == 7
    tree = grow_branch(bins, y, 40)
    _, cell = np.unique(bins, axis=0, return_inverse=True)
    cell = cell.ravel()
    assert np.allclose(branch_values(bins, *tree), (np.bincount(cell, y) / np.bincount(cell))[cell])
