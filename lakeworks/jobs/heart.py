"""Heart-rate jobs over heart_lines.

Batch jobs compute each stage directly from the landed lines; stream jobs
run the chained queries of ``lakeworks.streaming.heart`` to the end of the
available input and return the final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.quality import keyed_difference
from lakeworks.plans import heart as plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.store import FolderTable
from lakeworks.streaming import io
from lakeworks.streaming.heart import HeartStreams, running_count
from lakeworks.tables import load


def _lines(spark, tables_dir):
    use_utc(spark)
    return load(spark, tables_dir, "heart_lines")


def _silver(spark, tables_dir) -> DataFrame:
    return plan.bronze_to_silver(_lines(spark, tables_dir).select("value").distinct())


def heart_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as its stream writes it from the bronze table."""
    return _streamed_silver(spark, tables_dir, "heart_bronze_to_silver").read_silver().select(*plan.SILVER_COLUMNS)


HEART_SILVER_SQL = """
WITH v AS (SELECT DISTINCT value FROM heart_lines),
p AS (
  SELECT TRY_CAST(json_extract(value, '$.device_id') AS INTEGER) AS device_id,
         TRY_CAST(json_extract(value, '$.heartrate') AS DOUBLE) AS heartrate,
         json_extract_string(value, '$.name') AS name,
         TRY_CAST(json_extract(value, '$.time') AS DOUBLE) AS t
  FROM v WHERE json_valid(value))
SELECT device_id, heartrate, name, make_timestamp(CAST(round(t * 1000000) AS BIGINT)) AS eventtime,
       CAST(make_timestamp(CAST(round(t * 1000000) AS BIGINT)) AS DATE) AS p_eventdate
FROM p WHERE device_id IS NOT NULL AND t IS NOT NULL
"""


def _repaired(spark, tables_dir) -> DataFrame:
    return plan.repair(_silver(spark, tables_dir))


def heart_repair_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver readings after negative ones were updated from their neighbours."""
    s = _streamed_silver(spark, tables_dir, "heart_repair_negative")
    io.run_to_end(s.start_gold())
    return s.read_repaired()


HEART_REPAIRED_SQL = f"""
WITH s AS ({HEART_SILVER_SQL}),
n AS (
  SELECT *, lag(heartrate) OVER w AS pv, lead(heartrate) OVER w AS nv FROM s
  WINDOW w AS (PARTITION BY device_id ORDER BY eventtime, heartrate NULLS FIRST))
SELECT device_id, CASE WHEN heartrate < 0 THEN (pv + nv) / 2 ELSE heartrate END AS heartrate,
       name, eventtime, p_eventdate FROM n
"""


def heart_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table of statistics per device that the stream keeps."""
    return heart_stream_medallion(spark, tables_dir)


HEART_DEVICE_STATS_SQL = f"""
SELECT device_id, avg(heartrate) AS mean_heartrate, stddev_samp(heartrate) AS std_heartrate,
       max(heartrate) AS max_heartrate
FROM ({HEART_REPAIRED_SQL}) GROUP BY device_id
"""


def heart_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakeworks.operators.quality import completeness

    return completeness(_silver(spark, tables_dir), "device_id", "eventtime")


HEART_COMPLETENESS_SQL = f"""
WITH a AS (
  SELECT device_id, min(eventtime) AS first_reading, max(eventtime) AS last_reading,
         count(DISTINCT eventtime) AS readings
  FROM ({HEART_SILVER_SQL}) GROUP BY device_id)
SELECT *, CAST(floor(epoch(last_reading - first_reading) / 3600) + 1 AS BIGINT) AS expected,
       CAST(floor(epoch(last_reading - first_reading) / 3600) + 1 AS BIGINT) - readings AS missing
FROM a
"""


def heart_invalid_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.invalid_by_day(_silver(spark, tables_dir))


HEART_INVALID_BY_DAY_SQL = f"""
SELECT p_eventdate, count(*) AS broken_readings FROM ({HEART_SILVER_SQL}) WHERE heartrate < 0 GROUP BY 1
"""


def heart_recent_with_stats(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-02") -> DataFrame:
    repaired = _repaired(spark, tables_dir)
    return plan.recent_with_stats(repaired, plan.device_stats(repaired), as_of)


HEART_RECENT_WITH_STATS_SQL = f"""
WITH r AS ({HEART_REPAIRED_SQL}),
s AS (SELECT device_id, avg(heartrate) AS mean_heartrate, stddev_samp(heartrate) AS std_heartrate,
             max(heartrate) AS max_heartrate FROM r GROUP BY device_id)
SELECT r.*, s.mean_heartrate, s.std_heartrate, s.max_heartrate
FROM r JOIN s USING (device_id) WHERE r.p_eventdate > DATE '2025-03-02' - INTERVAL 30 DAY
"""


def heart_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.hourly_profile(_repaired(spark, tables_dir))


HEART_HOURLY_PROFILE_SQL = f"""
WITH r AS ({HEART_REPAIRED_SQL}),
n AS (SELECT device_id, max(name) AS name FROM r GROUP BY device_id)
SELECT r.device_id, n.name, CAST(hour(eventtime) AS INTEGER) AS hour, count(*) AS readings,
       avg(heartrate) AS avg_heartrate
FROM r JOIN n USING (device_id) GROUP BY r.device_id, n.name, hour(eventtime)
"""


def unpivot_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.unpivot_stats(plan.device_stats(_repaired(spark, tables_dir)))


UNPIVOT_DEVICE_STATS_SQL = f"""
WITH s AS ({HEART_DEVICE_STATS_SQL})
SELECT device_id, 'mean_heartrate' AS statistic, mean_heartrate AS value FROM s
UNION ALL SELECT device_id, 'std_heartrate', std_heartrate FROM s
UNION ALL SELECT device_id, 'max_heartrate', max_heartrate FROM s
"""


def heart_repair_effect(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Device statistics that the repair of negative readings changes by more than ``tolerance``."""
    before = plan.unpivot_stats(plan.device_stats(_silver(spark, tables_dir)))
    return keyed_difference(before, unpivot_device_stats(spark, tables_dir), ["device_id", "statistic"], "value", tolerance)


HEART_REPAIR_EFFECT_SQL = f"""
WITH a AS ({UNPIVOT_DEVICE_STATS_SQL}),
s AS (SELECT device_id, avg(heartrate) AS mean_heartrate, stddev_samp(heartrate) AS std_heartrate, max(heartrate) AS max_heartrate
      FROM ({HEART_SILVER_SQL}) GROUP BY device_id),
b AS (SELECT device_id, 'mean_heartrate' AS statistic, mean_heartrate AS value FROM s
      UNION ALL SELECT device_id, 'std_heartrate', std_heartrate FROM s
      UNION ALL SELECT device_id, 'max_heartrate', max_heartrate FROM s)
SELECT device_id, statistic, b.value AS before_value, a.value AS after_value
FROM b FULL JOIN a USING (device_id, statistic)
WHERE (b.value IS NULL) <> (a.value IS NULL) OR abs(b.value - a.value) > 0.01
"""


def heart_backfill_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the re-delivered files into bronze (only payloads it lacks) and on into silver."""
    lines = _lines(spark, tables_dir)
    root = run_folder(spark, "heart_backfill_late")
    bronze = FolderTable(spark, "lakeworks_heart", "heart_bronze", root, ["p_ingestdate"])
    on_time = lines.filter(~F.col("source_file").startswith(plan.LATE_PREFIX))
    bronze.append(plan.raw_to_bronze(
        plan.first_arrivals(on_time, F.col("source_file"), "source_file")).select(*plan.BRONZE_COLUMNS))
    silver = FolderTable(spark, "lakeworks_heart", "heart_silver", root, ["p_eventdate"])
    silver.append(plan.bronze_to_silver(bronze.read()))
    new = plan.late_payloads(lines, bronze.read())
    added = f"{root}/backfill"
    new.write.mode("overwrite").parquet(added)
    new = spark.read.parquet(added)
    bronze.append(plan.raw_to_bronze(new).select(*plan.BRONZE_COLUMNS))
    silver.append(plan.bronze_to_silver(new))
    return new


HEART_BACKFILL_LATE_SQL = """
SELECT min(source_file) AS source_file, value FROM heart_lines
WHERE starts_with(source_file, 'heart/late/')
  AND value NOT IN (SELECT value FROM heart_lines WHERE NOT starts_with(source_file, 'heart/late/'))
GROUP BY value
"""


def _streams(spark, tables_dir, job) -> HeartStreams:
    use_utc(spark)
    return HeartStreams(spark, run_folder(spark, job))


def _streamed_silver(spark, tables_dir, job) -> HeartStreams:
    """Bronze and silver streamed to the end of the landed lines."""
    s = _streams(spark, tables_dir, job)
    io.run_to_end(s.start_bronze(io.read_table_stream(spark, tables_dir, "heart_lines")))
    io.run_to_end(s.start_silver())
    return s


def heart_stream_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _streams(spark, tables_dir, "heart_stream_to_bronze")
    io.run_to_end(s.start_bronze(io.read_table_stream(spark, tables_dir, "heart_lines")))
    return s.bronze.read().select(*plan.BRONZE_COLUMNS)


def heart_bronze_state_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with each payload once, from a stream that remembers payloads in its state and never reads bronze."""
    s = _streams(spark, tables_dir, "heart_bronze_state_dedup")
    io.run_to_end(s.start_bronze(io.read_table_stream(spark, tables_dir, "heart_lines"), dedup="state"))
    return s.read_bronze()


def heart_stream_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "heart_stream_running_count")
    name = "heart_bronze_rows_" + root.rsplit("-", 1)[-1]
    q = io.start_memory_table(running_count(io.read_table_stream(spark, tables_dir, "heart_lines")),
                              name, f"{root}/_checkpoints/count")
    io.run_to_end(q)
    return spark.table(name).select("rows")


def heart_stream_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _streamed_silver(spark, tables_dir, "heart_stream_medallion")
    io.run_to_end(s.start_gold())
    return s.read_gold()


def heart_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver first written with the v1 payload schema, then restarted from its
    checkpoint with the wider v2 schema; old rows read ``device_type`` as null."""
    s = _streams(spark, tables_dir, "heart_schema_evolution")
    lines = _lines(spark, tables_dir)
    is_v2 = F.col("value").contains('"device_type"')
    first = plan.first_arrivals(lines.filter(~is_v2), F.col("source_file"), "source_file")
    s.bronze.append(plan.raw_to_bronze(first).select(*plan.BRONZE_COLUMNS))
    io.run_to_end(s.start_silver(plan.HEART_PAYLOAD_V1, "heart_silver"))
    later = plan.first_arrivals(lines.filter(is_v2), F.col("source_file"), "source_file")
    later = later.join(s.bronze.read().select("value"), "value", "left_anti")
    s.bronze.append(plan.raw_to_bronze(later).select(*plan.BRONZE_COLUMNS))
    io.run_to_end(s.start_silver(plan.HEART_PAYLOAD_V2, "heart_silver", allow_new_columns=True))
    return s.read_silver().select(*plan.SILVER_V2_COLUMNS)
