"""The order star schema, built and kept current from landed files.

Batch order files are cut into one stored extract, from which sales reps, orders
and line items are made. Streamed orders and their line items are appended to the
same tables, and products come from the XML catalogue. Checkpoints and the tables
themselves remember which files were loaded: a further run takes new files only,
and without any it leaves every table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import orders as plan
from lakeworks.session import use_utc
from lakeworks.sources.landed import TEXT_LINES, name_below
from lakeworks.sources.store import FolderTable
from lakeworks.sources.xml import read_ordered_lines
from lakeworks.streaming import io
from lakeworks.streaming.orders import DATABASE, OrderStreams


class OrderStar:
    """Tables of sales reps, orders, line items and products under ``root``, fed from the folder ``landing``.

    File names are kept as paths below ``landing``; orders lie in its folders for
    each layout, as ``plans.orders`` names them.
    """

    def __init__(self, spark: SparkSession, root: str, landing: str):
        use_utc(spark)
        self.spark, self.root, self.landing = spark, root.rstrip("/"), landing.rstrip("/")
        self.extract = f"{self.root}/orders_raw"
        self.reps = FolderTable(spark, DATABASE, "sales_reps", self.root)
        self.orders = FolderTable(spark, DATABASE, "orders", self.root, ["submitted_yyyy_mm"])
        self.line_items = FolderTable(spark, DATABASE, "line_items", self.root)
        self.products = FolderTable(spark, DATABASE, "products", self.root)

    def load(self, catalogue: str) -> None:
        """Take in all files that landed since the last run, and the catalogue file."""
        self._cut_batch_files()
        self._load_batch_files()
        streams = OrderStreams(self.spark, self.root, self.orders, self.line_items)
        folder = f"{self.landing}/{plan.STREAM_FILES[0]}"
        io.run_to_end(streams.start_orders(folder, name_below(self.landing), files_per_trigger=None))
        io.run_to_end(streams.start_line_items(folder, name_below(self.landing), files_per_trigger=None))
        self.products.replace(plan.product_catalog(read_ordered_lines(self.spark, catalogue)))

    def _cut_batch_files(self) -> None:
        """Append the rows of new batch files to the extract."""
        folders = ",".join(files[0].strip("/") for files in (plan.FIXED_WIDTH_FILES, plan.TAB_FILES, plan.COMMA_FILES))
        lines = io.read_folder_stream(self.spark, f"{self.landing}/{{{folders}}}", TEXT_LINES, "text").select(
            name_below(self.landing).alias("file_name"), F.col("value").alias("line"))
        io.run_to_end(io.start_file_sink(plan.unify_all(lines), self.extract, f"{self.root}/_checkpoints/orders_raw", "orders_raw"))

    def _load_batch_files(self) -> None:
        """Bring the tables up to date with files of the extract whose line items are not stored yet."""
        extract = self.spark.read.parquet(self.extract)
        fresh = extract
        if self.line_items.exists():
            fresh = extract.join(self.line_items.read().select("ingest_file_name").distinct(), "ingest_file_name", "left_anti")
        if fresh.isEmpty():
            return
        self.reps.replace(plan.rep_dimension(extract))
        orders = plan.order_facts(extract, lineage=True)
        if self.orders.exists():
            streamed = self.orders.read().filter(plan.in_files(plan.STREAM_FILES, "ingest_file_name"))
            orders = orders.unionByName(streamed.join(orders.select("order_id"), "order_id", "left_anti"))
        self.orders.replace(orders)
        self.line_items.append(plan.line_items(fresh))  # last, since it marks the files as loaded

    def joined(self) -> DataFrame:
        """Every line item with its order, rep and product."""
        return plan.joined_star(*(t.read() for t in (self.line_items, self.orders, self.reps, self.products)))
