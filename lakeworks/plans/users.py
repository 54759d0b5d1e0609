"""What shop users do over time: their latest state, sessions, steps to a purchase, and weeks of activity.

Every plan aggregates by user and a span of time, or to one row for each user,
before rows of one user meet. A user with a large share of all events is spread
over as many tasks as there are spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.numbers import percent_cut
from lakeworks.functions.time import from_micros
from lakeworks.operators.dedup import distinct_rows
from lakeworks.sources.files import inline_dimension

PROFILE_TEXTS = ["event_name", "device", "traffic_source", "city", "state"]


def event_states(events: DataFrame) -> DataFrame:
    """Each event as the state of its user at that time."""
    return events.select("user_id", F.col("event_timestamp").alias("last_event_timestamp"), "event_name", "device",
                         "traffic_source", F.col("geo.city").alias("city"), F.col("geo.state").alias("state"))


def latest_states(states: DataFrame) -> DataFrame:
    """One row for each user: the latest time, and of its rows the largest text in each column.

    Older rows never fill a null. The result is the same in whatever order, parts
    and repeats the rows come.
    """
    at = F.col("last_event_timestamp")
    return states.groupBy("user_id").agg(
        F.max(at).alias("last_event_timestamp"), *(F.max(F.struct(at, c))[c].alias(c) for c in PROFILE_TEXTS))


def sessions(events: DataFrame, gap_minutes: int = 30, span_hours: int = 24) -> DataFrame:
    """Events of each user cut where more than ``gap_minutes`` pass without one.

    Sessions are first built inside spans of ``span_hours``. Their number there is
    bounded by the gap, so joining them over the borders of spans is light work even
    for the busiest user.
    """
    gap, span = gap_minutes * 60_000_000, span_hours * 3_600_000_000
    marked = events.withColumn("purchased", F.coalesce(F.col("event_name") == "purchase", F.lit(False)))
    rows = distinct_rows(marked, keep=["user_id", "event_timestamp", "purchased"]).select(
        "user_id", F.expr(f"event_timestamp div {span}").alias("span"), F.col("event_timestamp").alias("first"),
        F.col("event_timestamp").alias("last"), F.lit(1).cast("bigint").alias("events"), "purchased")
    parts = _join_close(rows, ["user_id", "span"], gap)
    return _join_close(parts, ["user_id"], gap).select(
        "user_id", from_micros("first").alias("session_start"), from_micros("last").alias("session_end"), "events", "purchased")


def _join_close(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join parts of sessions that follow one another within ``gap``, inside each value of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    return (parts.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_session").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                            F.sum("events").alias("events"), F.bool_or("purchased").alias("purchased")))


DEVICE_FAMILIES = [("iOS", "mobile"), ("Android", "mobile"), ("macOS", "desktop"), ("Windows", "desktop"),
                   ("Linux", "desktop"), ("ChromeOS", "desktop")]
OTHER_DEVICES = "other"
FUNNEL = ["product_view", "add_to_cart", "checkout", "purchase"]


def funnel(spark: SparkSession, events: DataFrame, steps: list[str] = FUNNEL) -> DataFrame:
    """Users who reach each step after the one before, by device family; a row for every family and step.

    A step is reached at the first event of its name that is not earlier than the
    step before. Each step reads only events of its own name and joins them with one
    row for each user who came this far.
    """
    families = inline_dimension(spark, DEVICE_FAMILIES, "device string, device_family string")
    known = events.filter(F.col("event_name").isin(steps)).select("user_id", "device", "event_name", "event_timestamp").join(
        families, "device", "left").withColumn("device_family", F.coalesce("device_family", F.lit(OTHER_DEVICES)))
    keys, reached, counts = ["user_id", "device_family"], None, None
    for step, name in enumerate(steps, 1):
        at = known.filter(F.col("event_name") == name).select(*keys, "event_timestamp")
        if reached is not None:
            at = at.join(reached, keys).filter("event_timestamp >= reached")
        reached = at.groupBy(*keys).agg(F.min("event_timestamp").alias("reached"))
        users = reached.groupBy("device_family").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(step))
        counts = users if counts is None else counts.unionByName(users)
    names = sorted({f for _, f in DEVICE_FAMILIES} | {OTHER_DEVICES})
    every = inline_dimension(spark, [(f, k, s) for f in names for k, s in enumerate(steps, 1)],
                             "device_family string, step int, event_name string")
    return every.join(counts, ["device_family", "step"], "left").select(
        "device_family", "step", "event_name", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def monday(time: Column) -> Column:
    return F.trunc(F.to_date(time), "week")


def retention(events: DataFrame) -> DataFrame:
    """Of the users who first came in a week, how many are active in each week from then on."""
    active = events.select("user_id", monday(from_micros("event_timestamp")).alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    counts = active.join(first, "user_id").groupBy(
        "cohort_week", F.expr("cast(datediff(week, cohort_week) div 7 as int)").alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = counts.filter("weeks_later = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(cohort, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        percent_cut("active_users", "cohort_users").alias("retention_pct"))
