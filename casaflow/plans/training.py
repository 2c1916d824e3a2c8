"""Regressor fits over the prepared sets.

Every fit trains on the prepared train rows and values the prepared test
rows; early stopping watches validation rows held out of train by a seeded
hash (never the test set). Models use the ten features that are not
computed from the price by default.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.models.boosting import BoostParams, BoosterModel, HistogramBooster, bin_edges
from casaflow.models.deep_tree import fit_deep_tree
from casaflow.models.isolation import uniform_hash
from casaflow.models.neural import NetParams, NetworkTrainer, nystroem_features
from casaflow.plans.dataset import NON_LEAKING, load_train_test, prepared_root

SEED = 42
VALIDATION_SHARE = 0.1


def prepared_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Prepared train and test rows as columns (no vector)."""
    sets = spark.read.parquet(f"{prepared_root(spark, folder)}/sets")
    return sets.filter(F.col("split") == "train"), sets.filter(F.col("split") == "test")


def hold_out(train: DataFrame, share: float = VALIDATION_SHARE, seed: int = SEED):
    """(fit rows, validation rows) of the train set by a seeded hash of the row id."""
    u = uniform_hash(seed, F.col("property_id"), F.col("landed_at"))
    return train.filter(u >= share), train.filter(u < share)


def test_predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("property_id", "landed_at", "label", "prediction")


def run_fit_decision_tree(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """A squared-error tree as deep as MLlib allows, valuing the test rows."""
    train, test = load_train_test(spark, prepared_root(spark, folder))
    return test_predictions(fit_deep_tree(train, max_depth, seed=SEED), test)


def run_fit_random_forest(spark: SparkSession, folder: str, trees: int = 100,
                          max_depth: int = 30) -> DataFrame:
    """100 bootstrapped trees over all features, as deep as MLlib allows, averaged."""
    train, test = load_train_test(spark, prepared_root(spark, folder))
    model = RandomForestRegressor(numTrees=trees, featureSubsetStrategy="all", bootstrap=True,
                                  subsamplingRate=1.0, maxDepth=max_depth, maxBins=64,
                                  maxMemoryInMB=1024,
                                  seed=SEED).fit(train)
    return test_predictions(model, test)


def fit_booster(train: DataFrame, params: BoostParams, features=NON_LEAKING,
                valid: DataFrame | None = None) -> BoosterModel:
    return HistogramBooster(list(features), "label", params).fit(train, valid)


# Depth-wise booster settings used when none are given: a middle depth, a
# quick rate, and the booster's usual penalties.
DEFAULT_TREE_PARAMS = dict(max_depth=5, eta=0.3, min_child_weight=1.0, subsample=0.8,
                           colsample=0.8, gamma=0.0, reg_lambda=1.0, reg_alpha=0.0, rounds=999,
                           early_stopping=10)

# Symmetric-tree settings used when none are given.
DEFAULT_OBLIVIOUS_PARAMS = dict(max_depth=5, eta=0.3, reg_lambda=3.0, bagging_temperature=1.0,
                                rounds=999, early_stopping=10, oblivious=True)


def run_fit_boosted_trees(spark: SparkSession, folder: str, **overrides) -> DataFrame:
    """Depth-wise boosted trees with early stopping on held-out train rows."""
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    params = BoostParams(**(DEFAULT_TREE_PARAMS | overrides))
    return test_predictions(fit_booster(fit_rows, params, valid=valid), test)


def run_fit_oblivious_boosting(spark: SparkSession, folder: str, **overrides) -> DataFrame:
    """Symmetric-tree boosting with Bayesian bootstrap weights, valuing the test rows."""
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    params = BoostParams(**(DEFAULT_OBLIVIOUS_PARAMS | overrides))
    return test_predictions(fit_booster(fit_rows, params, valid=valid), test)


# ---------------------------------------------------------------------------
# Cross-validated boosting curves


def hash_folds(rows: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 0..k-1 from a seeded hash of the row id (no ordering needed)."""
    u = uniform_hash(seed, F.col("property_id"), F.col("landed_at"))
    return rows.withColumn("fold", F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def boosting_cv(train: DataFrame, params: BoostParams, features=NON_LEAKING, k: int = 5,
                seed: int = SEED) -> tuple[list[dict], float, int]:
    """Per-round mean and deviation of fold RMSE and MAE; the objective and kept rounds.

    All folds train side by side until their mean RMSE has not improved for
    ``early_stopping`` rounds. The objective is minus the squared mean RMSE of the best round.
    """
    booster = HistogramBooster(list(features), "label", params)
    edges = bin_edges(train, list(features), params.bins)
    rows = booster.prepare(hash_folds(train, k, seed), edges, F.col("fold"))
    _, _, curve, kept = booster.boost(rows, edges, k)
    rounds = []
    for r, scores in enumerate(np.array(curve)):
        (rmse, mae), (rmse_std, mae_std) = scores.mean(axis=0), scores.std(axis=0)
        rounds.append({"round": r + 1, "rmse_mean": float(rmse), "rmse_std": float(rmse_std),
                       "mae_mean": float(mae), "mae_std": float(mae_std)})
    return rounds, -rounds[kept - 1]["rmse_mean"] ** 2, kept


def run_boosting_cv(spark: SparkSession, folder: str, **overrides) -> DataFrame:
    """Five-fold RMSE and MAE per boosting round, with the resulting objective."""
    train, _ = prepared_frames(spark, folder)
    params = BoostParams(**(DEFAULT_TREE_PARAMS | overrides))
    rows, objective, kept = boosting_cv(train, params)
    out = spark.createDataFrame(rows, "round int, rmse_mean double, rmse_std double, "
                                      "mae_mean double, mae_std double")
    return out.withColumn("kept", F.col("round") <= kept).withColumn(
        "objective", F.lit(objective))


# ---------------------------------------------------------------------------
# Support vector regression and networks


def run_fit_svr_linear(spark: SparkSession, folder: str, c: float = 1.0,
                       epochs: int = 30) -> DataFrame:
    """Epsilon-insensitive (0.1) linear SVR, valuing the test rows."""
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    params = NetParams(hidden=[], loss="epsilon_insensitive", epsilon=0.1, c=c,
                       learning_rate=0.01, batch_size=256, epochs=epochs, patience=5)
    model = NetworkTrainer(list(NON_LEAKING), params).fit(fit_rows, valid)
    return test_predictions(model, test)


def run_fit_svr_kernel(spark: SparkSession, folder: str, kernel: str = "rbf", c: float = 1.0,
                       landmarks: int = 100, epochs: int = 30) -> DataFrame:
    """Kernel SVR (RBF, or polynomial of degree 3) through Nyström features."""
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    mapper, cols = nystroem_features(fit_rows, list(NON_LEAKING), landmarks, kernel)
    params = NetParams(hidden=[], loss="epsilon_insensitive", epsilon=0.1, c=c,
                       learning_rate=0.01, batch_size=256, epochs=epochs, patience=5)
    model = NetworkTrainer(cols, params).fit(mapper(fit_rows), mapper(valid))
    return test_predictions(model, mapper(test))


def run_fit_mlp(spark: SparkSession, folder: str, epochs: int = 200) -> DataFrame:
    """One hidden layer of 100 rectified units trained with Adam for up to 200 epochs."""
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    params = NetParams(hidden=[100], learning_rate=1e-3, batch_size=200, epochs=epochs,
                       patience=10)
    model = NetworkTrainer(list(NON_LEAKING), params).fit(fit_rows, valid)
    return test_predictions(model, test)


def run_fit_deep_network(spark: SparkSession, folder: str, epochs: int = 40,
                         learning_rate: float = 1e-5) -> DataFrame:
    """Ten hidden rectified layers as wide as the input, dropout 0.05, Adam, batch 2048.

    Training stops after 200 epochs without a validation gain or at the epoch
    budget, whichever comes first.
    """
    train, test = prepared_frames(spark, folder)
    fit_rows, valid = hold_out(train)
    width = len(NON_LEAKING)
    params = NetParams(hidden=[width] * 10, dropout=0.05, learning_rate=learning_rate,
                       batch_size=2048, epochs=epochs, patience=200)
    model = NetworkTrainer(list(NON_LEAKING), params).fit(fit_rows, valid)
    return test_predictions(model, test)
