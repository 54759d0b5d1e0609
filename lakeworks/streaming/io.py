"""Stream sources and sinks.

Sinks come in three kinds:

* ``start_file_sink`` - Spark's Parquet file sink: append-only, exactly-once
  through its checkpoint and commit log; batch readers of the folder see
  only committed files.
* ``start_keyed_append`` - ``foreachBatch`` append into a catalog table that
  also holds batch rows, inserting only rows whose key the table lacks, so
  a replayed micro-batch adds nothing twice.
* ``start_table_rewrite`` - ``foreachBatch`` that replaces a whole table
  (for example a running aggregate in complete mode) each trigger.

Every query has a name and a checkpoint folder; restarting with the same
checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeworks.sources.store import FolderTable, is_folder
from lakeworks.tables import table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one landed table: ``<name>.parquet`` in ``tables_dir``, a file or a folder of files."""
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_folder_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Stream the files of a folder (a landing folder or an upstream sink)."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str,
                    partition_by: list[str] | None = None, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    w = (df.writeStream.format("parquet").outputMode("append").queryName(name)
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, available_now, processing_time).start()


def start_keyed_append(df: DataFrame, table: FolderTable, keys: list[str], checkpoint: str, name: str,
                       prepare: Callable[[DataFrame], DataFrame] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch to ``table``, inserting only rows whose ``keys`` it lacks.

    ``prepare`` may reduce a micro-batch first (for example to one row per
    key). Because the insert is keyed, a batch replayed after a failure
    finds its rows present and adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        if table.exists():
            present = table.read().select(*keys).distinct()
            rows = rows.join(present, keys, "left_anti")
        table.append(rows)

    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, None).start()


def start_table_rewrite(df: DataFrame, table: FolderTable, checkpoint: str, name: str,
                        output_mode: str = "complete",
                        transform: Callable[[DataFrame, int], DataFrame] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Replace ``table`` with each micro-batch's result (after ``transform``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        table.replace(out)

    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _trigger(w, available_now, None).start()


def start_memory_table(df: DataFrame, name: str, checkpoint: str, output_mode: str = "complete",
                       available_now: bool = True) -> StreamingQuery:
    """Keep the stream's result as an in-memory table queryable by ``name``."""
    w = (df.writeStream.format("memory").queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, None).start()


def run_to_end(q: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface any failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def arrival_order() -> Column:
    """Arrival order of file-source rows: file time, file path, row position."""
    return F.struct(
        F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
