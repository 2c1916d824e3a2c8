"""The dataset build: landed listings to written train and test sets.

Order matters and follows the modelling recipe: state codes come from all
usable rows; the split is stratified by state; imputer means come from the
train rows *before* outlier removal; the isolation forest scores imputed,
unscaled train rows and flagged train rows are dropped (test rows never
are); the scaler is fitted on the remaining train rows. The typed, split
rows are written once and every later pass reads that table, so no stage
re-derives the cleaning. The sets are written partitioned by ``split``;
the root folder is the combined set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions.numbers import HOME_FEATURES, MODEL_FEATURES
from casaflow.models.isolation import IsolationForest
from casaflow.models.preprocess import (
    MeanImputer, PopulationScaler, StateCoderModel,
)
from casaflow.operators.listings import (
    features_of, state_dictionary, written_usable_rows,
)
from casaflow.operators.prepare import stratified_split
from casaflow.session import fresh_path
from casaflow.sources.csv_store import read_csv, write_csv_gz
from casaflow.sources.tables import read_table

# Features the regressors use by default: the twelve minus the two ratios
# computed from the price being predicted.
NON_LEAKING = tuple(c for c in MODEL_FEATURES if c not in ("price_per_sqft", "price_per_lot"))

_BUILT: dict[tuple, str] = {}


def build_train_test(landed: DataFrame, out_root: str, seed: int = 42, trees: int = 100,
                     sample_size: int = 256) -> str:
    """Write ``{out_root}/sets`` (partitioned by split) and ``{out_root}/preprocessors``."""
    spark = landed.sparkSession
    root = out_root.rstrip("/")
    usable = written_usable_rows(landed)
    dictionary = state_dictionary(usable)
    coder = StateCoderModel(states=[r.state for r in dictionary.orderBy("code")
                                    .select("state").collect()])
    rows = stratified_split(features_of(usable), seed=seed)
    rows.write.mode("errorifexists").parquet(f"{root}/stage")
    staged = spark.read.parquet(f"{root}/stage")
    train, test = staged.filter(F.col("split") == "train"), staged.filter(F.col("split") == "test")
    imputer = MeanImputer(inputCols=list(HOME_FEATURES)).fit(train)
    train_i, test_i = imputer.transform(train), imputer.transform(test)
    forest = IsolationForest(inputCols=list(MODEL_FEATURES), numTrees=trees,
                             sampleSize=sample_size, seed=seed).fit(train_i)
    forest.transform(train_i).write.parquet(f"{root}/train_scores")
    inliers = spark.read.parquet(f"{root}/train_scores").filter(~F.col("outlier"))
    scaler = PopulationScaler(inputCols=list(MODEL_FEATURES)).fit(inliers)
    keep = ["property_id", "landed_at", "state", *MODEL_FEATURES, "label", "split"]
    sets = scaler.transform(inliers).select(*keep).unionByName(
        scaler.transform(test_i).select(*keep))
    sets.write.partitionBy("split").parquet(f"{root}/sets")
    PipelineModel(stages=[coder, imputer, scaler]).write().save(f"{root}/preprocessors")
    forest.write().save(f"{root}/forest")
    return root


def table_state(table: DataFrame) -> tuple:
    """Rows and file times of a Parquet table; it reads no column."""
    written_at = F.col("_metadata.file_modification_time")
    return tuple(table.agg(F.count(F.lit(1)), F.min(written_at), F.max(written_at)).first())


def prepared_root(spark: SparkSession, folder: str) -> str:
    """The build of ``folder``'s listings, reused until their files change."""
    landed = read_table(spark, folder, "landed_listings")
    key = (spark.sparkContext.applicationId, folder, *table_state(landed))
    if key not in _BUILT:
        _BUILT[key] = build_train_test(landed, fresh_path(spark, "train-test"))
    return _BUILT[key]


def load_train_test(spark: SparkSession, root: str, features=NON_LEAKING,
                    label: str = "label") -> tuple[DataFrame, DataFrame]:
    """Train and test sets with a ``features`` vector and the label; split pruned on read."""
    sets = spark.read.parquet(f"{root.rstrip('/')}/sets")
    assemble = VectorAssembler(inputCols=list(features), outputCol="features")
    pick = ["property_id", "landed_at", "features", label]
    return (assemble.transform(sets.filter(F.col("split") == "train")).select(*pick),
            assemble.transform(sets.filter(F.col("split") == "test")).select(*pick))


def run_build_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """The combined prepared set (train inliers and all test rows) with its split."""
    return spark.read.parquet(f"{prepared_root(spark, folder)}/sets")


def run_isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly scores of the imputed train rows under a 100-tree isolation forest."""
    return spark.read.parquet(f"{prepared_root(spark, folder)}/train_scores").select(
        "property_id", "landed_at", "anomaly_score", "outlier")


def run_drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept after removing flagged train rows; every test row stays."""
    sets = spark.read.parquet(f"{prepared_root(spark, folder)}/sets")
    return sets.select("property_id", "landed_at", "split")


def run_load_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows as a feature vector and label, with the split they belong to."""
    train, test = load_train_test(spark, prepared_root(spark, folder))
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def run_persist_preprocessors(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows prepared again by the reloaded preprocessors, checked against the build."""
    root = prepared_root(spark, folder)
    model = PipelineModel.load(f"{root}/preprocessors")
    staged = spark.read.parquet(f"{root}/stage").filter(F.col("split") == "test")
    again = model.transform(staged.drop("state_encoding")).select(
        "property_id", "landed_at", *MODEL_FEATURES)
    built = spark.read.parquet(f"{root}/sets").filter(F.col("split") == "test").select(
        "property_id", "landed_at", *[F.col(c).alias(f"_b_{c}") for c in MODEL_FEATURES])
    same = F.lit(True)
    for c in MODEL_FEATURES:
        same = same & (F.abs(F.col(c) - F.col(f"_b_{c}")) <= F.lit(1e-12))
    return again.join(built, ["property_id", "landed_at"]).select(
        "property_id", "landed_at", *MODEL_FEATURES, same.alias("reproduced"))


# ---------------------------------------------------------------------------
# Sets for tools outside Spark


def sink_prepared_sets(sets: DataFrame, path: str) -> DataFrame:
    """Write ``train``, ``test`` and ``combined`` below ``path`` as gzip CSV; return train and test as read back.

    ``price`` is the log of the sale price, not scaled. Numbers are written in the shortest form that
    gives the same number again.
    """
    rows = sets.select("property_id", "landed_at", "split", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
                       F.col("label").alias("price"))
    for name in ("train", "test"):
        write_csv_gz(rows.filter(F.col("split") == name), f"{path}/{name}")
    write_csv_gz(rows, f"{path}/combined")
    train, test = (read_csv(sets.sparkSession, f"{path}/{name}", rows.schema) for name in ("train", "test"))
    return train.unionByName(test)


def run_sink_prepared_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared train and test rows after a round trip through compressed CSV."""
    sets = spark.read.parquet(f"{prepared_root(spark, folder)}/sets")
    return sink_prepared_sets(sets, fresh_path(spark, "prepared-csv"))
