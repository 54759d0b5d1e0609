"""Where customers had their orders shipped, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.timeseries import neighbours
from lakeworks.plans import orders as plan

PLACE = ["address", "city", "state", "zip"]


def shipped_orders(orders: DataFrame, streamed: bool) -> DataFrame:
    """Typed orders as (customer, order, time, address); those without a customer or an id are left out.

    ``streamed_in`` names the file of a streamed order and is null for batch files.
    """
    file = F.col("ingest_file_name") if streamed else F.lit(None).cast("string")
    return orders.filter("customer_id is not null and order_id is not null").select(
        "customer_id", "order_id", file.alias("streamed_in"), "submitted_at",
        *(F.col(f"shipping_address_{c}").alias(c) for c in PLACE))


def landed_orders(lines: DataFrame) -> DataFrame:
    """Orders of landed batch and stream files; an order in both is taken from the batch files."""
    batch = plan.order_facts(plan.unify_all(lines))
    first = plan.first_lines(plan.stream_order_lines(lines), F.struct("ingest_file_name", "line_no"))
    streamed = plan.conform_stream_orders(first).join(batch.select("order_id"), "order_id", "left_anti")
    return shipped_orders(batch, False).unionByName(shipped_orders(streamed, True))


def one_row_per_order(rows: DataFrame) -> DataFrame:
    """Merge what several loads say about an order of a customer, the same for any order and repeats of loads.

    Batch files outdo streamed ones. Of batch files each field takes its largest
    value, of streamed ones the first file by name counts.
    """
    fields = ["submitted_at", *PLACE]
    batch = F.col("streamed_in").isNull()
    merged = rows.groupBy("customer_id", "order_id").agg(
        F.bool_or(batch).alias("_batch"), F.min("streamed_in").alias("_file"),
        F.min_by(F.struct(*fields), "streamed_in").alias("_streamed"), *(F.max(F.when(batch, F.col(c))).alias(c) for c in fields))
    return merged.select("customer_id", "order_id", F.when(~F.col("_batch"), F.col("_file")).alias("streamed_in"),
                         *(F.when(F.col("_batch"), F.col(c)).otherwise(F.col("_streamed")[c]).alias(c) for c in fields))


def address_periods(orders: DataFrame) -> DataFrame:
    """One row for each stretch of a customer's orders that went to the same address, without gaps or overlaps.

    Orders without a time are left out. Of a customer's orders at one time the one
    with the largest id counts. Addresses are compared as written; a missing part
    equals a missing part.
    """
    at = (orders.filter("submitted_at is not null").groupBy("customer_id", "submitted_at")
          .agg(F.max_by(F.struct(*PLACE), "order_id").alias("place")))
    moved = neighbours(at, "customer_id", ["submitted_at"], {"place": ("before", None)}).filter(
        F.col("before").isNull() | ~F.col("place").eqNullSafe(F.col("before"))).drop("before")
    return neighbours(moved, "customer_id", ["submitted_at"], {"submitted_at": (None, "valid_to")}).select(
        "customer_id", F.col("submitted_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *(F.col("place")[c].alias(c) for c in PLACE))
