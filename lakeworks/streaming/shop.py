"""Web-shop streams over click events and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.sketches import distinct_estimate

from lakeworks.functions.time import from_micros

MOBILE_DEVICES = ["iOS", "Android"]


def email_traffic(events: DataFrame) -> DataFrame:
    """Email-sourced events flagged as mobile (null when the device is unknown)."""
    return events.filter(F.col("traffic_source") == "email").select(
        "user_id", "event_timestamp", F.col("device").isin(*MOBILE_DEVICES).alias("mobile"))


def coupon_items(purchases: DataFrame) -> DataFrame:
    """One row per purchased item that carried a coupon."""
    return (
        purchases.select("order_id", "email", "transaction_timestamp", F.explode("items").alias("item"))
        .filter(F.col("item.coupon").isNotNull())
    )


def active_users_by_source(events: DataFrame, rsd: float = 0.02, exact: bool = False) -> DataFrame:
    """Running distinct users per traffic source, ordered by source."""
    n = F.size(F.collect_set("user_id")) if exact else distinct_estimate("user_id", rsd)
    return events.groupBy("traffic_source").agg(n.cast("bigint").alias("active_users")).orderBy("traffic_source")


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", from_micros("event_timestamp"))


def hourly_active_users(events: DataFrame, rsd: float = 0.02, watermark: str = "2 hours") -> DataFrame:
    """Distinct users per source and one-hour event-time window (complete mode re-emits all)."""
    ev = with_event_time(events).withWatermark("event_time", watermark)
    return ev.groupBy("traffic_source", F.window("event_time", "1 hour")).agg(
        distinct_estimate("user_id", rsd).alias("active_users"))


def shape_hourly(agg: DataFrame) -> DataFrame:
    return agg.select(
        "traffic_source", F.col("window.start").alias("window_start"),
        F.hour("window.start").alias("hour"), "active_users").orderBy("hour", "traffic_source", "window_start")


def late_hourly_counts(events: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Events per one-hour window, emitted once the watermark passes the window end;
    events later than the watermark are dropped."""
    ev = with_event_time(events).withWatermark("event_time", watermark)
    return ev.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events")
