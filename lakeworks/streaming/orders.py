"""Streamed JSON orders appended to the batch-built orders and line-items tables.

The landing folder receives one JSON order per line. Two chained streams bring
them into a table. The first reads the landed files against a declared schema,
one per trigger unless told otherwise, and keeps each micro-batch's lines in a
folder of its own (rewritten if replayed), so a trigger costs the same however
large the table is. The second appends all lines that arrived since its last
run at once, so the table is read once for each run and not for each file.

The first line of an order id is inserted, and only if the table lacks that id;
orders without an id and line items are inserted by source file. So a
restarted or replayed micro-batch adds nothing twice. The audit counts rows and
files of each micro-batch of landed files from the lines kept for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lakeworks.plans import orders as plan
from lakeworks.sources.store import FolderTable, folder_names, make_folder
from lakeworks.streaming import io

DATABASE = "lakeworks_orders"

#: A landed line as it arrived: the order, its file, the split of the file, its place there, and its micro-batch.
ARRIVED_SCHEMA = StructType([
    *plan.ORDER_JSON_SCHEMA, StructField("ingest_file_name", StringType()), StructField("_split", LongType()),
    StructField("_line", LongType()), StructField("batch_id", IntegerType())])


class OrderStreams:
    def __init__(self, spark: SparkSession, root: str, orders: FolderTable, line_items: FolderTable):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders = orders
        self.line_items = line_items

    def _ck(self, name):
        return f"{self.root}/_checkpoints/{name}"

    def _arrived(self, name):
        # Below the checkpoint, because the lines of a batch id belong to the checkpoint that counts the batches.
        return f"{self._ck(name)}/arrived"

    def read_landing(self, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
        return io.read_folder_stream(self.spark, landing, plan.ORDER_JSON_SCHEMA, "json", max_files_per_trigger=files_per_trigger)

    def _read_arrivals(self, landing: str, lineage: Column | None, name: str, files_per_trigger: int | None) -> DataFrame:
        """Take in every landed file, then stream the lines that arrived."""
        lin = lineage if lineage is not None else F.col("_metadata.file_path")
        src = self.read_landing(landing, files_per_trigger).withColumns(
            {"ingest_file_name": lin, "_split": F.col("_metadata.file_block_start")})
        arrived = self._arrived(name)

        def keep(batch: DataFrame, batch_id: int) -> None:
            # A split of a file is read in line order by one task, which numbers its rows upwards.
            lines = batch.withColumn("_line", F.monotonically_increasing_id())
            lines.write.mode("overwrite").parquet(f"{arrived}/batch_id={batch_id}")

        make_folder(self.spark, arrived)
        io.run_to_end(src.writeStream.queryName(f"{name}_arrivals").option("checkpointLocation", self._ck(name))
                      .foreachBatch(keep).trigger(availableNow=True).start())
        return io.read_folder_stream(self.spark, arrived, ARRIVED_SCHEMA)

    def start_orders(self, landing: str, lineage: Column | None = None, name: str = "stream_orders",
                     files_per_trigger: int | None = 1):
        """Take in every landed file, then start the stream that appends their orders."""
        arrivals = self._read_arrivals(landing, lineage, name, files_per_trigger)
        orders = self.orders

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = plan.conform_stream_orders(plan.first_lines(batch, F.struct("ingest_file_name", "_split", "_line")))
            if orders.exists():
                stored = orders.read().select("order_id", "ingest_file_name")
                named = rows.filter("order_id is not null").join(stored.select("order_id"), "order_id", "left_anti")
                unnamed = rows.filter("order_id is null").join(
                    stored.filter("order_id is null"), "ingest_file_name", "left_anti")
                rows = named.unionByName(unnamed)
            orders.append(rows.select(*orders.schema.fieldNames()))

        w = (arrivals.writeStream.queryName(name).option("checkpointLocation", f"{self._ck(name)}/append")
             .foreachBatch(write).trigger(availableNow=True))
        return w.start()

    def start_line_items(self, landing: str, lineage: Column | None = None, name: str = "stream_line_items",
                         files_per_trigger: int | None = 1):
        """Take in every landed file, then start the stream that appends their orders' products."""
        items = plan.conform_stream_line_items(self._read_arrivals(landing, lineage, name, files_per_trigger))
        return io.start_keyed_append(items, self.line_items, ["ingest_file_name"], f"{self._ck(name)}/append", name)

    def audit(self, name: str = "stream_orders") -> DataFrame:
        """Rows and files of each micro-batch in which the stream ``name`` took in landed files."""
        arrived = self._arrived(name)
        batches = [(int(n.removeprefix("batch_id=")),) for n in folder_names(self.spark, arrived)]
        counts = self.spark.read.schema(ARRIVED_SCHEMA).parquet(arrived).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("ingest_file_name").alias("files"))
        # A micro-batch of empty files has a folder, but no rows.
        return self.spark.createDataFrame(batches, "batch_id int").join(counts, "batch_id", "left").na.fill(0, ["rows", "files"])
