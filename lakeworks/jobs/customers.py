"""A stored history of customers' shipping addresses, corrected when order files arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans import customers as plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.keyed import KeyedTable
from lakeworks.tables import load

#: Order lines whose customers fit one bucket of the stored tables, about.
BUCKET_LINES = 5_000_000


class AddressHistory:
    """Two stored tables under ``root``: customers' orders, and the periods of their addresses made from them.

    A load merges its orders into the first and makes the periods of the touched
    buckets anew. The orders stay stored because a late one may fall between two
    others of the same address. Repeating a load, also one that failed half-way,
    leads to the same periods. An order is taken to name the same customer in every load.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.orders = KeyedTable(spark, root, "customer_orders", ["customer_id"], plan.one_row_per_order, buckets)
        self.periods = KeyedTable(spark, root, "customer_addresses", ["customer_id"], buckets=self.orders.buckets)

    def load(self, lines: DataFrame) -> set[int]:
        """Take in landed order lines; returns the buckets that were rewritten."""
        touched = self.orders.load(plan.landed_orders(lines))
        self.periods.replace(plan.address_periods(self.orders.read(touched)), touched)
        return touched

    def read(self) -> DataFrame:
        return self.periods.read()


def customer_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated address history of every customer, first from the landed order files, then corrected by late ones."""
    use_utc(spark)
    lines = load(spark, tables_dir, "order_landing")
    history = AddressHistory(spark, run_folder(spark, "customer_address_history"), buckets=8 + lines.count() // BUCKET_LINES)
    history.load(lines)
    history.load(load(spark, tables_dir, "late_order_landing"))
    return history.read()
