"""Heart-rate batch stages against SQL, and the streams against the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.jobs import heart as jobs
from lakeworks.operators.timeseries import repair_negative
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

EXACT = [
    ("heart_bronze_to_silver", jobs.HEART_SILVER_SQL),
    ("heart_repair_negative", jobs.HEART_REPAIRED_SQL),
    ("heart_device_stats", jobs.HEART_DEVICE_STATS_SQL),
    ("heart_completeness", jobs.HEART_COMPLETENESS_SQL),
    ("heart_invalid_by_day", jobs.HEART_INVALID_BY_DAY_SQL),
    ("heart_recent_with_stats", jobs.HEART_RECENT_WITH_STATS_SQL),
    ("heart_hourly_profile", jobs.HEART_HOURLY_PROFILE_SQL),
    ("unpivot_device_stats", jobs.UNPIVOT_DEVICE_STATS_SQL),
    ("heart_repair_effect", jobs.HEART_REPAIR_EFFECT_SQL),
    ("heart_backfill_late", jobs.HEART_BACKFILL_LATE_SQL),
]

FIRST_ARRIVALS_SQL = """
SELECT value, source_file FROM (
  SELECT value, source_file, row_number() OVER (PARTITION BY value ORDER BY rn) AS k
  FROM (SELECT *, row_number() OVER () AS rn FROM heart_lines)) WHERE k = 1
"""


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_sql(spark, duck, sf_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_repair_is_the_same_for_any_length_of_spans(spark, sf_dir):
    silver = jobs.heart_bronze_to_silver(spark, sf_dir)
    by_day, by_month, whole = (
        sorted(map(tuple, repair_negative(silver, "device_id", "eventtime", "heartrate", ["heartrate"], span=span).collect()), key=repr)
        for span in (None, F.trunc("eventtime", "month"), F.lit(0)))
    assert by_day == by_month == whole


@pytest.mark.parametrize("name", ["heart_stream_to_bronze", "heart_bronze_state_dedup"])
def test_stream_bronze_keeps_first_arrival(spark, duck, sf_dir, name):
    got = getattr(jobs, name)(spark, sf_dir)
    assert got.count() == got.select("value").distinct().count()
    assert rows_of_spark(got.select("value", "datasource")) == rows_of_duck(duck, FIRST_ARRIVALS_SQL)


def test_running_count(spark, duck, sf_dir):
    (n,), = jobs.heart_stream_running_count(spark, sf_dir).collect()
    assert n == duck.execute("SELECT count(*) FROM heart_lines").fetchall()[0][0]


def test_medallion_equals_batch(spark, duck, sf_dir):
    assert_same_rows(jobs.heart_stream_medallion(spark, sf_dir), duck, jobs.HEART_DEVICE_STATS_SQL)


def test_schema_evolution(spark, duck, sf_dir):
    got = jobs.heart_schema_evolution(spark, sf_dir)
    assert got.columns[2] == "device_type"
    assert_same_rows(got.drop("device_type"), duck, jobs.HEART_SILVER_SQL)
    typed = got.filter("device_type IS NOT NULL").count()
    want = duck.execute("SELECT count(DISTINCT value) FROM heart_lines WHERE value LIKE '%device_type%' "
                        "AND json_valid(value)").fetchall()[0][0]
    assert 0 < typed <= want


def test_unknown_column_refused(spark, sf_dir):
    from lakeworks.plans import heart as plan
    from lakeworks.streaming.heart import enforce_columns

    with pytest.raises(ValueError):
        enforce_columns(plan.HEART_PAYLOAD_V2, plan.HEART_PAYLOAD_V1, allow_new_columns=False)
    enforce_columns(plan.HEART_PAYLOAD_V2, plan.HEART_PAYLOAD_V1, allow_new_columns=True)


def test_medallion_over_batches_and_restart(spark, duck, sf_dir, tmp_path):
    """Lines staged as four files; two land, all stages run, two more land, all stages restart."""
    import os
    import time

    from pyspark.sql import Window

    from lakeworks.streaming import io
    from lakeworks.streaming.heart import HeartStreams

    lines = spark.read.parquet(f"{sf_dir}/heart_lines.parquet").withColumn(
        "_pos", F.monotonically_increasing_id())
    quarter = F.ntile(4).over(Window.orderBy("_pos"))
    staged = lines.withColumn("_q", quarter).cache()
    land = str(tmp_path / "land")
    schema = "source_file string, value string"

    def land_part(q):
        staged.filter(F.col("_q") == q).orderBy("_pos").select("source_file", "value").coalesce(1).write.mode(
            "append").parquet(land)
        time.sleep(1.1)

    s = HeartStreams(spark, str(tmp_path / "lake"))

    def run_all():
        raw = io.read_folder_stream(spark, land, spark.read.schema(schema).parquet(land).schema,
                                    max_files_per_trigger=1)
        io.run_to_end(s.start_bronze(raw))
        io.run_to_end(s.start_silver(max_files_per_trigger=1))
        io.run_to_end(s.start_gold(max_files_per_trigger=40))

    land_part(1)
    land_part(2)
    run_all()
    land_part(3)
    land_part(4)
    run_all()
    assert len(os.listdir(land)) >= 4
    assert_same_rows(s.read_gold(), duck, jobs.HEART_DEVICE_STATS_SQL)
    assert_same_rows(s.read_repaired(), duck, jobs.HEART_REPAIRED_SQL)
    bronze = s.bronze.read()
    assert bronze.count() == bronze.select("value").distinct().count()


def test_state_store_bronze_over_batches_and_restart(spark, duck, sf_dir, tmp_path):
    """The state-store mode keeps each payload once across batches and a restart."""
    import time

    from pyspark.sql import Window

    from lakeworks.streaming import io
    from lakeworks.streaming.heart import HeartStreams

    lines = spark.read.parquet(f"{sf_dir}/heart_lines.parquet").withColumn("_pos", F.monotonically_increasing_id())
    staged = lines.withColumn("_q", F.ntile(3).over(Window.orderBy("_pos"))).cache()
    land = str(tmp_path / "land")
    s = HeartStreams(spark, str(tmp_path / "lake"))

    def land_and_run(q):
        staged.filter(F.col("_q") == q).select("source_file", "value").coalesce(1).write.mode("append").parquet(land)
        time.sleep(1.1)
        raw = io.read_folder_stream(spark, land, spark.read.parquet(land).schema, max_files_per_trigger=1)
        io.run_to_end(s.start_bronze(raw, dedup="state"))

    for q in (1, 2, 3):
        land_and_run(q)
    assert rows_of_spark(s.read_bronze().select("value", "datasource")) == rows_of_duck(duck, FIRST_ARRIVALS_SQL)
    io.run_to_end(s.start_silver())
    assert_same_rows(s.read_silver().select("device_id", "heartrate", "name", "eventtime", "p_eventdate"),
                     duck, jobs.HEART_SILVER_SQL)
