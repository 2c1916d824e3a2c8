"""Readers for the Parquet tables a workload folder holds.

Each table is one Parquet dataset named ``{folder}/{name}.parquet``. The
readers select only what a job asks for, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "city_log", "api_pages", "landed_listings", "missed_pages", "accounts",
    "account_changes", "searches", "prediction_requests", "model_runs", "scored_rows",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a workload folder."""
    return spark.read.parquet(table_path(folder, name))
