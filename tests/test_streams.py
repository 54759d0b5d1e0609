"""Shop and game streams: final results against SQL over the whole input, and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.jobs import streams as jobs
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name,sql", [
    ("stream_email_traffic", jobs.STREAM_EMAIL_TRAFFIC_SQL),
    ("stream_coupon_sales", jobs.STREAM_COUPON_SALES_SQL),
    ("game_stream_valid_events", jobs.GAME_VALID_EVENTS_SQL),
    ("game_stream_enrich", jobs.GAME_ENRICH_SQL),
])
def test_stream_equals_batch(spark, duck, sf_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,sql,keys,tol", [
    ("stream_active_users", jobs.ACTIVE_USERS_EXACT_SQL, 1, 0.15),
    ("stream_hourly_active_users", jobs.HOURLY_ACTIVE_USERS_EXACT_SQL, 3, 0.15),
    ("game_weekly_active_users", jobs.GAME_WEEKLY_EXACT_SQL, 1, 0.03),
    ("game_weekly_active_users_by_year", jobs.GAME_WEEKLY_BY_YEAR_EXACT_SQL, 2, 0.03),
])
def test_estimates(spark, duck, sf_dir, name, sql, keys, tol):
    got = {tuple(r[:keys]): r[-1] for r in rows_of_spark(getattr(jobs, name)(spark, sf_dir))}
    want = {tuple(r[:keys]): r[-1] for r in rows_of_duck(duck, sql)}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= tol * v + 1e-9, (k, got[k], v)


def test_active_users_ordered(spark, sf_dir):
    srcs = [r[0] for r in jobs.stream_active_users(spark, sf_dir).collect()]
    assert srcs == sorted(srcs, key=lambda s: (s is not None, s or ""))


def test_late_counts_drop_only_late_rows(spark, duck, sf_dir):
    got = {r[0]: r[2] for r in jobs.stream_late_hourly_counts(spark, sf_dir).collect()}
    want = dict(rows_of_duck(duck, """
        SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(event_timestamp)), count(*) FROM shop_events GROUP BY 1"""))
    assert got and set(got) <= set(want)
    assert all(got[k] <= want[k] for k in got)


def test_file_stream_restart_adds_nothing_twice(spark, tmp_path):
    """Three batches of staged files, a stop and a restart from the checkpoint."""
    from lakeworks.streaming import io
    from lakeworks.streaming.shop import email_traffic

    land = str(tmp_path / "land")
    # Made-up events for the test.
    rows = [(f"u{i}", i, "email" if i % 2 else "search", ["iOS", "Linux", None][i % 3]) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id string, event_timestamp long, traffic_source string, device string")
    for k in range(3):
        df.filter(F.col("event_timestamp") % 3 == k).coalesce(1).write.mode("append").parquet(land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = io.start_file_sink(email_traffic(io.read_folder_stream(spark, land, df.schema, max_files_per_trigger=1)),
                           out, ck, "restart_test")
    io.run_to_end(q)
    first = rows_of_spark(spark.read.parquet(out))
    spark.createDataFrame([("u99", 99, "email", "Android")], df.schema).write.mode("append").parquet(land)
    q = io.start_file_sink(email_traffic(io.read_folder_stream(spark, land, df.schema, max_files_per_trigger=1)),
                           out, ck, "restart_test")
    io.run_to_end(q)
    second = rows_of_spark(spark.read.parquet(out))
    assert len(first) == 15 and len(second) == 16
    assert set(first) < set(second)


def test_late_rows_behind_watermark_are_dropped(spark, tmp_path):
    """Two landed batches; the second holds a row more than two hours behind the watermark."""
    import datetime as dt
    import time

    from lakeworks.streaming import io
    from lakeworks.streaming.shop import late_hourly_counts

    def micros(h, m=0):
        return int(dt.datetime(2025, 1, 1, h, m, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    schema = "user_id string, event_timestamp long"
    land = str(tmp_path / "land")
    # Made-up events.
    first = [("u1", micros(9, 10)), ("u2", micros(9, 50)), ("u3", micros(12, 30))]
    second = [("u4", micros(7, 5)), ("u5", micros(11, 15)), ("u6", micros(15, 0))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(land)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        src = io.read_folder_stream(spark, land, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        io.run_to_end(io.start_file_sink(late_hourly_counts(src), out, ck, "late_counts_test"))

    run()
    time.sleep(1.1)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(land)
    run()
    got = {r.window_start.hour: r.events for r in spark.read.parquet(out).collect()}
    assert got.get(9) == 2          # final once the watermark passed 10:00
    assert 7 not in got             # 07:05 arrived behind the 10:30 watermark: dropped
    assert got.get(11) == 1         # late but within the watermark
    assert 15 not in got            # still open at the end: not emitted in append mode


def test_a_table_of_several_files_streams_like_one_file(spark, small_dir, tmp_path):
    from lakeworks.streaming import io

    events = spark.read.parquet(f"{small_dir}/game_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/game_events.parquet")
    for k, folder in enumerate((small_dir, str(tmp_path))):
        q = io.start_memory_table(io.read_table_stream(spark, folder, "game_events").groupBy().count(),
                                  f"files_{k}", f"{tmp_path}/checkpoint{k}")
        io.run_to_end(q)
        assert spark.table(f"files_{k}").first()[0] == events.count()
