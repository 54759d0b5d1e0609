"""A stored table that is updated and extended by key, one part of it at a time.

Rows are spread over buckets by a hash of their key. A load rewrites only the
buckets that its own rows fall in, as ``<root>/<name>/load=<n>/bucket=<k>``; the
files of other buckets stay as they are. The newest committed load that has a
bucket holds it, so all buckets of a load change at once for readers, and a load
that failed half-way is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.sources.store import delete_path, folder_names, make_folder, path_exists


class KeyedTable:
    """One row for each key, or what ``combine`` makes of the rows of a key.

    ``combine`` takes a DataFrame with stored and new rows and returns the rows to
    keep. If it gives the same result for any order and number of steps, so does the
    table for any split into loads. ``buckets`` is fixed when the table is first
    written: choose it so that one bucket fits a task. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame] = DataFrame.distinct, buckets: int = 64):
        self.spark, self.keys, self.combine = spark, keys, combine
        self.folder = f"{root.rstrip('/')}/{name}"
        self.schema: StructType | None = None
        self.buckets = buckets
        if path_exists(spark, f"{self.folder}/columns/_SUCCESS"):
            kept = spark.read.parquet(f"{self.folder}/columns")
            self.schema, self.buckets = StructType(kept.schema.fields[1:]), kept.first()[0]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def paths(self) -> dict[int, str]:
        """The folder that holds each bucket; buckets without rows have none."""
        held: dict[int, str] = {}
        for load in (n for n in folder_names(self.spark, self.folder) if n.startswith("load=")):
            names = folder_names(self.spark, f"{self.folder}/{load}")
            if "_SUCCESS" in names:
                held |= {int(n[7:]): f"{self.folder}/{load}/{n}" for n in names if n.startswith("bucket=")}
        return held

    def read(self, only: set[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        if self.schema is None:
            raise ValueError(f"nothing was ever loaded into {self.folder}")
        paths = [p for k, p in sorted(self.paths().items()) if only is None or k in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def load(self, rows: DataFrame) -> set[int]:
        """Merge ``rows`` into the table; returns the buckets that were rewritten.

        The new rows are written aside as they come, so their source is read once and
        stored rows are read only from the buckets they fall in. Both are then combined
        in one step.
        """
        self._declare(self.combine(rows).schema)
        number = self._next_load()
        aside = f"{self.folder}/aside-{number:08d}"
        rows.select(*self.schema.names, self._bucket().alias("bucket")).write.mode("overwrite").parquet(aside)
        fresh = self.spark.read.parquet(aside)
        touched = {r.bucket for r in fresh.select("bucket").distinct().collect()}
        if touched:
            both = self.read(touched).unionByName(fresh.drop("bucket"))
            self._write(self.combine(both).select(*self.schema.names), f"{self.folder}/load={number:08d}")
        delete_path(self.spark, aside)
        return touched

    def replace(self, rows: DataFrame, buckets: set[int]) -> None:
        """Put ``rows`` in place of all that ``buckets`` hold; no row may belong to another bucket.

        Meant for a table derived from another one with the same keys and number of
        buckets: what is derived from a bucket lies in the same bucket.
        """
        self._declare(rows.schema)
        if buckets:
            path = f"{self.folder}/load={self._next_load():08d}"
            for k in buckets:  # a bucket that ends up without rows must hide its older files too
                make_folder(self.spark, f"{path}/bucket={k}")
            self._write(rows.select(*self.schema.names), path, "append")

    def _declare(self, schema: StructType) -> None:
        """Record the columns and the number of buckets with the first write."""
        if self.schema is None:
            self.schema = schema
            (self.spark.range(1).select(F.lit(self.buckets).alias("_buckets"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
             .write.mode("overwrite").parquet(f"{self.folder}/columns"))

    def _next_load(self) -> int:
        return max((int(n[5:]) for n in folder_names(self.spark, self.folder) if n.startswith("load=")), default=0) + 1

    def _write(self, rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        (rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
         .write.mode(mode).partitionBy("bucket").parquet(path))
