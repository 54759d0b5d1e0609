"""Stream jobs over the shop and game tables.

Each job streams a landed table to the end of its available input, into
checkpointed sinks in a new run folder, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.jobs.heart import HEART_REPAIRED_SQL
from lakeworks.session import run_folder, use_utc
from lakeworks.streaming import io
from lakeworks.streaming import shop as shop_streams
from lakeworks.streaming.game import GameStreams
from lakeworks.streaming.wearables import ActivityStream, feed_lines
from lakeworks.tables import load


def _root(spark, job):
    use_utc(spark)
    return run_folder(spark, job)


def _name(root: str, base: str) -> str:
    return f"{base}_{root.rsplit('-', 1)[-1]}"


def stream_email_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email events flagged mobile, appended on a timed trigger with bounded files per trigger."""
    root = _root(spark, "stream_email_traffic")
    src = io.read_table_stream(spark, tables_dir, "shop_events", max_files_per_trigger=1)
    q = io.start_file_sink(shop_streams.email_traffic(src), f"{root}/email_traffic", f"{root}/_ck",
                           _name(root, "email_traffic"), processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{root}/email_traffic")


STREAM_EMAIL_TRAFFIC_SQL = """
SELECT user_id, event_timestamp, device IN ('iOS', 'Android') AS mobile
FROM shop_events WHERE traffic_source = 'email'
"""


def stream_coupon_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "stream_coupon_sales")
    src = io.read_table_stream(spark, tables_dir, "shop_purchases", max_files_per_trigger=1)
    io.run_to_end(io.start_file_sink(shop_streams.coupon_items(src), f"{root}/coupon_sales", f"{root}/_ck",
                                     _name(root, "coupon_sales")))
    return spark.read.parquet(f"{root}/coupon_sales")


STREAM_COUPON_SALES_SQL = """
SELECT order_id, email, transaction_timestamp, item
FROM (SELECT order_id, email, transaction_timestamp, unnest(items) AS item FROM shop_purchases)
WHERE item.coupon IS NOT NULL
"""


def stream_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running active users per source, held as a named in-memory table replaced each trigger."""
    root = _root(spark, "stream_active_users")
    name = _name(root, "active_users")
    src = io.read_table_stream(spark, tables_dir, "shop_events")
    io.run_to_end(io.start_memory_table(shop_streams.active_users_by_source(src), name, f"{root}/_ck"))
    return spark.sql(f"SELECT traffic_source, active_users FROM {name} ORDER BY traffic_source")


ACTIVE_USERS_EXACT_SQL = """
SELECT traffic_source, count(DISTINCT user_id) AS active_users FROM shop_events GROUP BY 1
"""


def stream_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "stream_hourly_active_users")
    name = _name(root, "hourly_active_users")
    src = io.read_table_stream(spark, tables_dir, "shop_events")
    io.run_to_end(io.start_memory_table(shop_streams.hourly_active_users(src), name, f"{root}/_ck"))
    return shop_streams.shape_hourly(spark.table(name))


HOURLY_ACTIVE_USERS_EXACT_SQL = """
SELECT traffic_source, time_bucket(INTERVAL 1 HOUR, make_timestamp(event_timestamp)) AS window_start,
       CAST(hour(time_bucket(INTERVAL 1 HOUR, make_timestamp(event_timestamp))) AS INTEGER) AS hour,
       count(DISTINCT user_id) AS active_users
FROM shop_events GROUP BY 1, 2
"""


def stream_late_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final one-hour event counts, appended once each window closes under a two-hour watermark."""
    root = _root(spark, "stream_late_hourly_counts")
    src = io.read_table_stream(spark, tables_dir, "shop_events")
    io.run_to_end(io.start_file_sink(shop_streams.late_hourly_counts(src), f"{root}/hourly_counts",
                                     f"{root}/_ck", _name(root, "late_hourly_counts")))
    return spark.read.parquet(f"{root}/hourly_counts")


def _game(spark, tables_dir, job) -> GameStreams:
    return GameStreams(spark, _root(spark, job))


def game_stream_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _game(spark, tables_dir, "game_stream_valid_events")
    io.run_to_end(g.start_bronze(io.read_table_stream(spark, tables_dir, "game_events")))
    g.register()
    return spark.table("lakeworks_game.game_bronze").select("eventName", "eventParams", "eventDate")


GAME_VALID_EVENTS_SQL = """
SELECT eventName, eventParams, CAST(eventParams.client_event_time AS DATE) AS eventDate
FROM game_events WHERE eventParams.client_event_time IS NOT NULL
"""


def game_stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _game(spark, tables_dir, "game_stream_enrich")
    io.run_to_end(g.start_bronze(io.read_table_stream(spark, tables_dir, "game_events")))
    io.run_to_end(g.start_silver(load(spark, tables_dir, "game_devices")))
    g.register(silver=True)
    return spark.table("lakeworks_game.game_silver").select(
        "device_id", "eventName", "client_event_time", "eventDate", "deviceType")


GAME_ENRICH_SQL = """
SELECT e.eventParams.device_id AS device_id, e.eventName, e.eventParams.client_event_time AS client_event_time,
       CAST(e.eventParams.client_event_time AS DATE) AS eventDate, d.deviceType
FROM game_events e JOIN game_devices d ON e.eventParams.device_id = d.device_id
WHERE e.eventParams.client_event_time IS NOT NULL
"""


def _weekly_gold(spark, tables_dir, job, **options):
    g = _game(spark, tables_dir, job)
    io.run_to_end(g.start_bronze(io.read_table_stream(spark, tables_dir, "game_events")))
    io.run_to_end(g.start_silver(load(spark, tables_dir, "game_devices")))
    io.run_to_end(g.start_gold(**options))
    return g.gold.read()


def game_weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weekly_gold(spark, tables_dir, "game_weekly_active_users").select("week", "WAU")


def game_weekly_active_users_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per week, with equal week numbers of different years apart."""
    gold = _weekly_gold(spark, tables_dir, "game_weekly_active_users_by_year", by_iso_year=True)
    return gold.select(F.col("iso_year").cast("int").alias("year"), "week", "WAU")


GAME_WEEKLY_BY_YEAR_EXACT_SQL = f"""
SELECT CAST(isoyear(eventDate) AS INTEGER) AS year, CAST(weekofyear(eventDate) AS INTEGER) AS week, count(DISTINCT device_id) AS WAU
FROM ({GAME_ENRICH_SQL}) GROUP BY 1, 2
"""


GAME_WEEKLY_EXACT_SQL = f"""
SELECT CAST(weekofyear(eventDate) AS INTEGER) AS week, count(DISTINCT device_id) AS WAU
FROM ({GAME_ENRICH_SQL}) GROUP BY 1
"""


def stream_activity_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps taken and average heart rate per device and hour, from the streams of both wearable feeds."""
    root = _root(spark, "stream_activity_heart_rate")
    activity = ActivityStream(spark, root)
    lines = feed_lines(*(io.read_table_stream(spark, tables_dir, t) for t in ("step_lines", "heart_lines")))
    io.run_to_end(activity.start(lines, load(spark, tables_dir, "wearers"), _name(root, "activity_heart_rate")))
    return activity.read()


ACTIVITY_HEART_RATE_SQL = f"""
WITH v AS (SELECT DISTINCT value FROM step_lines WHERE json_valid(value)),
p AS (SELECT json_extract_string(value, '$.device_id') AS sent, TRY_CAST(json_extract(value, '$.steps') AS INTEGER) AS steps,
             CAST(json_extract_string(value, '$.time') AS TIMESTAMP) AS eventtime FROM v),
s AS (SELECT coalesce(TRY_CAST(sent AS INTEGER), CAST(w.device_id AS INTEGER)) AS device_id, date_trunc('hour', eventtime) AS hour,
             sum(steps) AS total_steps FROM p LEFT JOIN wearers w ON sent = w.user_id GROUP BY ALL),
h AS (SELECT device_id, date_trunc('hour', eventtime) AS hour, avg(heartrate) AS avg_heartrate
      FROM ({HEART_REPAIRED_SQL}) WHERE heartrate IS NOT NULL GROUP BY ALL)
SELECT device_id, hour, CAST(total_steps AS BIGINT) AS total_steps, avg_heartrate FROM s JOIN h USING (device_id, hour)
"""
