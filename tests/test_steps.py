"""Step-count pipeline: SQL statements of each stage, re-run safety and erasure."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeworks.jobs import steps as jobs
from lakeworks.plans import steps as plan
from tests.conftest import assert_same_rows, rows_of_spark

PARSED_SQL = """
WITH p AS (
  SELECT value, try_cast(json_extract_string(value, '$.device_id') AS VARCHAR) AS dev,
         json_extract_string(value, '$.time') AS t, json_extract_string(value, '$.name') AS name,
         TRY_CAST(json_extract(value, '$.steps') AS INTEGER) AS steps
  FROM step_lines)
"""

CLEAN_SQL = PARSED_SQL + """
SELECT value, CAST(dev AS INTEGER) AS device_id, steps, CAST(t AS TIMESTAMP) AS eventtime, name,
       CAST(CAST(t AS TIMESTAMP) AS DATE) AS p_eventdate
FROM p WHERE regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL
"""

REPAIRED_SQL = PARSED_SQL + """
SELECT value, CAST(w.device_id AS INTEGER) AS device_id, steps, CAST(t AS TIMESTAMP) AS eventtime, p.name,
       CAST(CAST(t AS TIMESTAMP) AS DATE) AS p_eventdate
FROM p JOIN wearers w ON p.dev = w.user_id
WHERE NOT coalesce(regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL, false)
"""


def _valid_json(duck):
    bad = duck.execute("SELECT count(*) FROM step_lines WHERE NOT json_valid(value)").fetchall()[0][0]
    return bad


def test_bronze_keeps_every_line(spark, sf_dir, duck):
    b = jobs.steps_raw_to_bronze(spark, sf_dir)
    assert b.columns == plan.BRONZE_COLUMNS
    assert b.count() == duck.execute("SELECT count(*) FROM step_lines").fetchall()[0][0]
    assert b.select("ingesttime").distinct().count() == 1
    assert b.filter("status <> 'new'").count() == 0


def test_bronze_to_silver(spark, sf_dir, duck):
    assert _valid_json(duck) > 0
    # Malformed lines parse to nulls in both engines only when DuckDB skips them.
    sql = CLEAN_SQL.replace("FROM step_lines", "FROM step_lines WHERE json_valid(value)")
    assert_same_rows(jobs.steps_bronze_to_silver(spark, sf_dir), duck, sql)


def test_repair_quarantined(spark, sf_dir, duck):
    sql = REPAIRED_SQL.replace("FROM step_lines", "FROM step_lines WHERE json_valid(value)")
    assert_same_rows(jobs.steps_repair_quarantined(spark, sf_dir), duck, sql)


def test_medallion_and_rerun(spark, sf_dir, duck):
    p = jobs._pipeline(spark, "test_rerun")
    lines, wearers = spark.read.parquet(f"{sf_dir}/step_lines.parquet"), spark.read.parquet(f"{sf_dir}/wearers.parquet")
    clock = F.lit(dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)).cast("timestamp")
    p.run(lines, wearers, clock)
    silver1 = rows_of_spark(p.silver.read().select(*plan.SILVER_COLUMNS))
    bronze1 = rows_of_spark(p.bronze.read().select(*plan.BRONZE_COLUMNS))
    sql = ("(" + CLEAN_SQL + ") UNION ALL (" + REPAIRED_SQL + ")").replace(
        "FROM step_lines", "FROM step_lines WHERE json_valid(value)")
    assert_same_rows(p.silver.read().select(*plan.SILVER_COLUMNS), duck, sql)
    statuses = {r[0] for r in p.bronze.read().select("status").distinct().collect()}
    assert statuses == {"loaded", "quarantined"}
    # A second run, by a new process that finds the stored tables, changes nothing.
    p = plan.StepPipeline(spark, p.bronze.root)
    p.run(lines, wearers, clock)
    assert rows_of_spark(p.silver.read().select(*plan.SILVER_COLUMNS)) == silver1
    assert rows_of_spark(p.bronze.read().select(*plan.BRONZE_COLUMNS)) == bronze1
    # Resuming after a failure between load and mark loads nothing twice.
    p2 = jobs._pipeline(spark, "test_resume")
    p2.ingest(lines, clock)
    clean, _ = plan.split_clean_quarantine(p2.bronze.read().filter("status = 'new'"))
    p2.load(clean)
    p2 = plan.StepPipeline(spark, p2.bronze.root)
    p2.run(lines, wearers, clock)
    assert rows_of_spark(p2.silver.read().select(*plan.SILVER_COLUMNS)) == silver1


def test_daily_totals(spark, sf_dir, duck):
    sql = f"""
    WITH s AS (({CLEAN_SQL}) UNION ALL ({REPAIRED_SQL})),
    d AS (SELECT DISTINCT ON (value) * FROM s)
    SELECT d.device_id, p_eventdate, w.name, count(*) AS readings, sum(steps) AS total_steps
    FROM d LEFT JOIN wearers w ON d.device_id = w.device_id GROUP BY 1, 2, 3
    """.replace("FROM step_lines", "FROM step_lines WHERE json_valid(value)")
    assert_same_rows(jobs.steps_daily_totals(spark, sf_dir), duck, sql)


def test_erase_subjects(spark, sf_dir, duck):
    p = jobs._run(spark, sf_dir, "test_erase")
    from lakeworks.sources.store import FolderTable
    wearers = FolderTable(spark, "lakeworks_steps", "wearers_t", p.bronze.root)
    wearers.append(spark.read.parquet(f"{sf_dir}/wearers.parquet"))
    erased = duck.execute(
        "SELECT user_id, device_id FROM wearers "
        "WHERE lower(user_id) IN (SELECT lower(trim(user_id)) FROM erasure_requests)").fetchall()
    ids = {r[0] for r in erased}
    devices = [str(r[1]) for r in erased]
    assert ids
    assert p.erase(wearers, spark.read.parquet(f"{sf_dir}/erasure_requests.parquet")) == len(ids)
    # No file under the run folder holds an erased id any more.
    root = p.bronze.root.replace("file:", "")
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                t = spark.read.parquet(os.path.join(dirpath, f))
                text = " ".join(str(tuple(r)) for r in t.collect())
                for i in ids:
                    assert i not in text and i.upper() not in text
    left = {r[0] for r in wearers.read().collect()}
    assert not (left & ids)
    assert p.silver.read().filter(F.col("device_id").cast("string").isin(devices)).count() == 0


def test_erase_job_output(spark, sf_dir, duck):
    sql = "SELECT * FROM wearers WHERE lower(user_id) NOT IN (SELECT lower(trim(user_id)) FROM erasure_requests)"
    assert_same_rows(jobs.erase_subjects(spark, sf_dir), duck, sql)


def test_layout_profile_and_compaction(spark, sf_dir):
    prof = jobs.table_layout_profile(spark, sf_dir)
    silver = jobs.steps_batch_medallion(spark, sf_dir)
    want = {r[0]: r[1] for r in silver.groupBy("p_eventdate").count().collect()}
    got = {r[0]: r[3] for r in prof.collect()}
    assert got == want
    compacted = jobs.compact_files(spark, sf_dir, max_rows=30)
    assert rows_of_spark(compacted) == rows_of_spark(silver)
    per_file = compacted.groupBy("p_eventdate", F.col("_metadata.file_path")).count().collect()
    assert max(r[2] for r in per_file) <= 30


def test_repeated_payloads_in_later_files_are_kept(spark):
    line = '{"time":"2025-01-01T05:00:00.000Z","name":"A","device_id":"031","steps":5,"day":1,"month":1,"hour":5}'
    wearers = spark.createDataFrame([("u-1", 31)], "user_id string, device_id long")
    clock = F.lit(dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)).cast("timestamp")
    root = jobs._pipeline(spark, "test_repeats").bronze.root
    for files in (["a"], ["a", "b"], ["a", "b"]):
        lines = spark.createDataFrame([(f, v) for f in files for v in (line, line.replace('"031"', '"u-1"'))],
                                      "source_file string, value string")
        plan.StepPipeline(spark, root).run(lines, wearers, clock)
        stored = plan.StepPipeline(spark, root)
        assert stored.silver.read().count() == stored.bronze.read().count() == 2 * len(files)
        assert {r.device_id for r in stored.silver.read().collect()} == {31}
