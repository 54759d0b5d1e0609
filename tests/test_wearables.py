"""The stream over both wearable feeds, and ads before purchases, against SQL. Lines written here are parts of the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.jobs import game, streams
from lakeworks.session import use_utc
from lakeworks.streaming import io
from lakeworks.streaming.wearables import ActivityStream, feed_lines, one_per_payload
from lakeworks.tables import load
from tests.conftest import assert_same_rows
from tests.test_plans import plan_text


def test_activity_equals_sql(spark, duck, sf_dir):
    assert_same_rows(streams.stream_activity_heart_rate(spark, sf_dir), duck, streams.ACTIVITY_HEART_RATE_SQL)


def test_purchase_ads_equal_sql(spark, duck, sf_dir):
    found = game.game_purchase_ads(spark, sf_dir)
    assert found.filter("ad_time is not null").count() > 0
    assert_same_rows(found, duck, game.PURCHASE_ADS_SQL)


def test_payloads_are_shuffled_as_bytes_and_kept_as_text(spark):
    rows = spark.sql("select id % 2 as device_id, 'heart' as feed, sha2(cast(id % 5 as string), 256) as payload, id % 5 as heartrate from range(40)")
    found = one_per_payload(rows)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.distinct().collect()))
    assert "unhex(" in plan_text(found)


def test_late_lines_and_restarts(spark, small_dir, tmp_path):
    """Lines that land in several parts, in another order and partly twice, give the hours of a single load."""
    use_utc(spark)
    wearers = load(spark, small_dir, "wearers")
    tables = {"steps": load(spark, small_dir, "step_lines"), "heart": load(spark, small_dir, "heart_lines")}
    for name, lines in tables.items():
        lines.limit(0).write.parquet(str(tmp_path / name))

    def run(root: str) -> list:
        activity = ActivityStream(spark, str(tmp_path / root), buckets=4)
        lines = feed_lines(*(io.read_folder_stream(spark, str(tmp_path / name), t.schema) for name, t in tables.items()))
        io.run_to_end(activity.start(lines, wearers, f"activity_{root}"))
        return sorted(map(tuple, activity.read().collect())) if activity.hours.schema else []

    part = F.pmod(F.xxhash64("value"), F.lit(3))
    for name, keep in [("heart", part == 1), ("steps", part != 1), ("heart", part != 2), ("steps", part >= 0), ("heart", part == 2)]:
        tables[name].filter(keep).write.mode("append").parquet(str(tmp_path / name))
        parts = run("parts")
    assert run("parts") == parts
    once = run("once")
    assert len(once) > 0
    assert [r[:3] for r in parts] == [r[:3] for r in once]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(parts, once, strict=True))
