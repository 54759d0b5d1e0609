"""Writing tables as Parquet folders and registering them in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                  exclude: list[str] | None = None, compression: str = "snappy",
                  max_records_per_file: int | None = None, rebalance: bool = True) -> str:
    """Write ``df`` (minus ``exclude`` columns) as compressed Parquet, optionally partitioned.

    A partitioned write is first rebalanced on the partition columns: the
    adaptive planner gathers each partition value into few tasks and splits
    large ones, so the folder gets about one reasonably sized file per
    value instead of one file per task and value. Pass ``rebalance=False``
    when ``df`` is already arranged for the write.
    """
    if exclude:
        df = df.drop(*exclude)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   partition_by: list[str] | None = None, schema: StructType | None = None) -> str:
    """Drop and re-create an external Parquet table over ``path``; files are not touched.

    Without ``schema`` the columns are read from the files. A partitioned
    folder is declared with its columns (``schema``, or the files' schema)
    so partition values keep their declared types, and its partitions are
    registered.
    """
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not partition_by and schema is None:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        return f"{database}.{table}"
    if schema is None:
        schema = spark.read.parquet(path).schema
    data = [f for f in schema.fields if f.name not in (partition_by or [])]
    parts = [schema[p] for p in (partition_by or [])]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
    part_clause = ""
    if partition_by:
        part_clause = " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part_clause} LOCATION '{path}'")
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(f"`{database}`.`{table}`"))
    if partition_by and partitioned:
        # A folder written by a streaming file sink is listed through its
        # commit log, which knows the partitions; others are discovered here.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return f"{database}.{table}"


def save_as_table(df: DataFrame, spark: SparkSession, database: str, table: str, path: str,
                  partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` and register it as ``database.table``."""
    write_parquet(df, path, mode=mode, partition_by=partition_by)
    return register_table(spark, database, table, path, partition_by, df.schema)


def cached_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view and cache it, replacing (and uncaching) an earlier view of that name.

    For a result that several later queries of one session share. Across
    sessions, or for data larger than executor memory, write a table instead.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.uncacheTable(name)
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    return spark.table(name)
