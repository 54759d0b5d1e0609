"""Database reads over JDBC.

``read_ranges`` reads a table in parallel: Spark splits the numeric
``column`` between ``lower`` and ``upper`` into ``partitions`` ranges, one
query (and task) each, and pushes ``where`` down into every range query.
``read_query`` runs one query inside the database and reads its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, where: str | None = None, properties: dict | None = None) -> DataFrame:
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.filter(where) if where else df


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    r = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
