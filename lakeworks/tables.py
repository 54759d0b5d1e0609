"""Loading the landed tables of a lake folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; later selects prune columns at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
