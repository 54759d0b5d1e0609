"""Tables over Parquet folders that can be appended to and replaced.

Plain Parquet cannot be rewritten in place while it is read. A replacement is
therefore written to a new version folder. The current version is the newest
one whose write was committed, so what a table holds is decided by storage
alone: a new process continues where the last one ended, a write that failed
half-way is never read, and readers of the table see the old or the new rows.
The catalog entry of the table's name is brought up to date after each write.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeworks.sources.sinks import register_table, write_parquet

#: Files that a committed batch write and a streaming file sink leave in a folder.
COMMITTED = ("_SUCCESS", "_spark_metadata")

UNION_JOINS_PARTITIONS = "spark.sql.unionOutputPartitioning"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path's scheme, and the path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder through the Hadoop file system of its scheme."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder; false for a file and for a missing path."""
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if it is missing."""
    fs, p = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def write_balanced(df: DataFrame, path: str, n: int) -> None:
    """Write ``df`` as ``n`` Parquet files of balanced row counts.

    One task must write each file, whatever its size. So the rows are first
    dealt to ``n`` groups of compressed column files, by as many tasks as
    ``df`` has; the task of a file then reads its columns, which are several
    times smaller than shuffled rows.
    """
    spark, aside = df.sparkSession, f"{path}-{uuid.uuid4().hex[:12]}"
    # Each task deals its rows in turn, from a group of its own on.
    turn = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    write_parquet(df.withColumn("_group", F.pmod(turn, F.lit(n)).cast("int")), aside, partition_by=["_group"],
                  compression="zstd", rebalance=False)
    dealt = spark.read.schema(StructType([*df.schema, StructField("_group", IntegerType())])).parquet(aside)
    groups = [dealt.filter(F.col("_group") == k).drop("_group").coalesce(1) for k in range(n)]
    # Spark may join the single partitions of a union into one; each must stay a task of its own here.
    joining = spark.conf.get(UNION_JOINS_PARTITIONS, None)
    spark.conf.set(UNION_JOINS_PARTITIONS, "false")
    try:
        write_parquet(reduce(DataFrame.unionByName, groups), path, mode="overwrite")
    finally:
        if joining is None:
            spark.conf.unset(UNION_JOINS_PARTITIONS)
        else:
            spark.conf.set(UNION_JOINS_PARTITIONS, joining)
    delete_path(spark, aside)


class FolderTable:
    """A named table stored in ``<root>/<name>/v<NNNN>`` folders."""

    def __init__(self, spark: SparkSession, database: str, name: str, root: str,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.database = database
        self.name = name
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []
        self.path: str | None = None
        self.schema: StructType | None = None
        self._written: list[str] = []
        committed = [v for v in self._versions() if self._committed(v)]
        if committed:
            self.path = f"{self.folder}/{committed[-1]}"
            self.schema = spark.read.parquet(f"{self.folder}/columns").schema

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def qualified(self) -> str:
        return f"{self.database}.{self.name}"

    def _versions(self) -> list[str]:
        return [n for n in folder_names(self.spark, self.folder) if n.startswith("v") and n[1:].isdigit()]

    def _committed(self, version: str) -> bool:
        return any(path_exists(self.spark, f"{self.folder}/{version}/{name}") for name in COMMITTED)

    def exists(self) -> bool:
        return self.path is not None

    def read(self) -> DataFrame:
        """The rows of this table's current version, with its declared columns."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def new_version(self, schema: StructType) -> str:
        """The folder of the next version; the first one also records the table's columns and their types."""
        if self.schema is None:
            self.schema = schema
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.folder}/columns")
        versions = self._versions()
        self._written.append(f"{self.folder}/v{int(versions[-1][1:]) + 1 if versions else 0:04d}")
        return self._written[-1]

    def _register(self) -> None:
        register_table(self.spark, self.database, self.name, self.path, self.partition_by or None, self.schema)

    def append(self, df: DataFrame) -> None:
        """Add rows as new files; the first append creates the table."""
        path = self.path or self.new_version(df.schema)
        write_parquet(df.select(*self.schema.fieldNames()), path, mode="append", partition_by=self.partition_by or None)
        self.path = path
        self._register()

    def replace(self, df: DataFrame, max_records_per_file: int | None = None) -> None:
        """Write ``df`` as the table's next version and switch readers to it."""
        path = self.new_version(df.schema)
        write_parquet(df.select(*self.schema.fieldNames()), path, mode="overwrite",
                      partition_by=self.partition_by or None, max_records_per_file=max_records_per_file,
                      rebalance=max_records_per_file is None)
        self.path = path
        self._register()

    def superseded(self) -> list[str]:
        """Folders of all versions but the current one, whichever run wrote them."""
        return [p for p in (f"{self.folder}/{v}" for v in self._versions()) if p != self.path]

    def purge_superseded(self) -> list[str]:
        """Delete superseded versions that this object wrote; return the folders that earlier runs left.

        Those are for the table's owner to delete: a run removes only what it made itself.
        """
        for path in self.superseded():
            if path in self._written:
                delete_path(self.spark, path)
        return self.superseded()
