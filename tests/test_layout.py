"""Layout jobs: file counts and balance, skew report, clustering, table differences."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeworks.jobs import layout as jobs
from lakeworks.operators.layout import zorder
from lakeworks.sources import store
from tests.conftest import assert_same_rows


def test_write_events_balanced(spark, duck, sf_dir):
    df = jobs.write_events_balanced(spark, sf_dir, 8)
    assert_same_rows(df, duck, jobs.WRITE_EVENTS_BALANCED_SQL)
    counts = [r[1] for r in df.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(counts) == 8
    mean = sum(counts) / 8
    assert all(abs(c - mean) <= max(1, 0.1 * mean) for c in counts)


def test_balanced_files_are_not_written_from_shuffled_rows(spark, tmp_path, monkeypatch):
    plans, write = {}, store.write_parquet

    def note_plan(df, path, **options):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, **options)

    monkeypatch.setattr(store, "write_parquet", note_plan)
    rows = spark.range(1000, numPartitions=7).select("id", F.struct(F.col("id").cast("string").alias("name")).alias("nested"))
    path = f"{tmp_path}/rows"
    store.write_balanced(rows, path, 5)
    assert "Exchange" not in plans[path]
    assert sorted(spark.read.parquet(path).collect()) == sorted(rows.collect())
    counts = [r[1] for r in spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(counts) == 5 and all(180 <= c <= 220 for c in counts)
    assert os.listdir(tmp_path) == ["rows"]


def test_partition_row_counts(spark, duck, sf_dir):
    df = jobs.partition_row_counts(spark, sf_dir, 8)
    total = duck.execute("SELECT count(*) FROM shop_events").fetchall()[0][0]
    for layout in ("scan", "hash_user_id"):
        assert df.filter(F.col("layout") == layout).agg(F.sum("rows")).first()[0] == total
    top = df.filter("layout = 'hash_user_id'").agg(F.max("rows")).first()[0]
    hot = duck.execute("SELECT max(c) FROM (SELECT count(*) c FROM shop_events GROUP BY user_id)").fetchall()[0][0]
    assert top >= hot


def test_cluster_zorder(spark, duck, sf_dir):
    df = jobs.cluster_zorder(spark, sf_dir)
    assert_same_rows(df, duck, jobs.CLUSTER_ZORDER_SQL)
    stats = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"),
        F.min("user_id").alias("ulo"), F.max("user_id").alias("uhi")).collect()
    assert len(stats) == 8
    # A point filter on either column touches fewer than all files.
    ts = duck.execute("SELECT median(event_timestamp)::BIGINT FROM shop_events").fetchall()[0][0]
    assert sum(1 for s in stats if s.lo <= ts <= s.hi) < 8
    uid = duck.execute("SELECT quantile_disc(user_id, 0.3) FROM shop_events").fetchall()[0][0]
    assert sum(1 for s in stats if s.ulo <= uid <= s.uhi) < 8
    assert all(os.path.basename(s.f).endswith(".parquet") for s in stats)


def test_number_of_clustered_files_follows_the_rows(spark):
    rows = spark.range(1000).select("id", (F.col("id") * 7 % 1000).alias("other"))
    assert zorder(rows, "id", "other", rows_per_file=60).rdd.getNumPartitions() == 17
    assert zorder(rows, "id", "other", rows_per_file=5000).rdd.getNumPartitions() == 8


def test_compare_tables(spark, duck, sf_dir):
    assert_same_rows(jobs.compare_tables(spark, sf_dir), duck, jobs.COMPARE_TABLES_SQL)


def test_table_difference_both_sides(spark):
    from lakeworks.operators.quality import table_difference

    # Made-up rows with repeats and nulls on both sides.
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "w")], "k int, v string")
    got = sorted(tuple(r) for r in table_difference(a, b).collect())
    assert got == sorted([("left_only", 1, "x"), ("left_only", 3, "z"), ("right_only", 2, None),
                          ("right_only", 4, "w")], key=repr)
