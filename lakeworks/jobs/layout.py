"""Physical-layout jobs over shop_events and shop_purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import layout, quality
from lakeworks.operators.dedup import distinct_rows, one_per_key
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.sinks import write_parquet
from lakeworks.sources.store import write_balanced
from lakeworks.tables import load


def write_events_balanced(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """The distinct shop events written as exactly ``n`` files of balanced row counts."""
    use_utc(spark)
    path = f"{run_folder(spark, 'write_events_balanced')}/events"
    write_balanced(distinct_rows(load(spark, tables_dir, "shop_events")), path, n)
    return spark.read.parquet(path).select("user_id", "event_name", "event_timestamp")


WRITE_EVENTS_BALANCED_SQL = "SELECT user_id, event_name, event_timestamp FROM (SELECT DISTINCT * FROM shop_events)"


def partition_row_counts(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Rows per partition as scanned, and after hash partitioning on user_id (where a hot user shows)."""
    ev = load(spark, tables_dir, "shop_events").select("user_id")
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scan = layout.partition_row_counts(ev).select(F.lit("scan").alias("layout"), "partition_id", "rows")
    hashed = layout.partition_row_counts(ev.repartition(n, "user_id")).select(
        F.lit("hash_user_id").alias("layout"), "partition_id", "rows")
    return scan.unionByName(hashed)


def cluster_zorder(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Shop events rewritten along a Z-curve of user_id and event_timestamp, in as many files as their number asks for."""
    path = f"{run_folder(spark, 'cluster_zorder')}/events"
    ev = load(spark, tables_dir, "shop_events")
    write_parquet(layout.zorder(ev, "user_id", "event_timestamp", rows_per_file), path, mode="overwrite")
    return spark.read.parquet(path).select("user_id", "event_name", "event_timestamp")


CLUSTER_ZORDER_SQL = "SELECT user_id, event_name, event_timestamp FROM shop_events"


def compare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw purchases that their per-order deduplication does not hold, and the reverse."""
    p = load(spark, tables_dir, "shop_purchases")
    return quality.table_difference(p, one_per_key(p, ["order_id"]))


COMPARE_TABLES_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM shop_purchases GROUP BY ALL)
SELECT 'left_only' AS side, order_id, email, transaction_timestamp, total_item_quantity,
       purchase_revenue_in_usd, unique_items, items
FROM d, range(n - 1)
"""
