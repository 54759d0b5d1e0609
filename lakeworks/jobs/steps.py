"""Step-count jobs over step_lines, wearers and erasure_requests.

Each job runs the batch pipeline in a new folder under the shared root and
returns the table it is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import layout
from lakeworks.plans import steps as plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.store import FolderTable
from lakeworks.tables import load


def _clock():
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def _pipeline(spark: SparkSession, job: str) -> plan.StepPipeline:
    use_utc(spark)
    return plan.StepPipeline(spark, run_folder(spark, job))


def steps_raw_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, "steps_raw_to_bronze")
    p.ingest(load(spark, tables_dir, "step_lines"), _clock())
    return p.bronze.read().select(*plan.BRONZE_COLUMNS)


def steps_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, "steps_bronze_to_silver")
    p.ingest(load(spark, tables_dir, "step_lines"), _clock())
    clean, _ = plan.split_clean_quarantine(p.bronze.read().filter("status = 'new'"))
    p.silver.append(clean.select(*plan.SILVER_COLUMNS))
    return p.silver.read().select(*plan.SILVER_COLUMNS)


def steps_repair_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipeline(spark, "steps_repair_quarantined")
    p.ingest(load(spark, tables_dir, "step_lines"), _clock())
    clean, quarantined = plan.split_clean_quarantine(p.bronze.read().filter("status = 'new'"))
    p.load(clean)
    repaired = f"{p.bronze.root}/repaired"
    plan.repair_quarantined(quarantined, load(spark, tables_dir, "wearers")).select(*plan.SILVER_COLUMNS).write.parquet(repaired)
    rows = spark.read.parquet(repaired)
    p.load(rows)
    return rows


def _run(spark, tables_dir, job) -> plan.StepPipeline:
    p = _pipeline(spark, job)
    p.run(load(spark, tables_dir, "step_lines"), load(spark, tables_dir, "wearers"), _clock())
    return p


def steps_update_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "steps_update_status").bronze.read().select(*plan.BRONZE_COLUMNS)


def steps_batch_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "steps_batch_medallion").silver.read().select(*plan.SILVER_COLUMNS)


def steps_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _run(spark, tables_dir, "steps_daily_totals")
    return plan.daily_totals(p.silver.read(), load(spark, tables_dir, "wearers"))


def erase_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _run(spark, tables_dir, "erase_subjects")
    wearers = FolderTable(spark, "lakeworks_steps", "wearers", p.bronze.root)
    wearers.append(load(spark, tables_dir, "wearers"))
    p.erase(wearers, load(spark, tables_dir, "erasure_requests"))
    return wearers.read()


def table_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and rows per event date of the step silver folder."""
    p = _run(spark, tables_dir, "table_layout_profile")
    return layout.file_profile(spark.read.parquet(p.silver.path), "p_eventdate")


def _incremental_runs(spark, tables_dir, job) -> plan.StepPipeline:
    """Run the pipeline once per landing month, as the files arrived."""
    p = _pipeline(spark, job)
    lines = load(spark, tables_dir, "step_lines")
    wearers = load(spark, tables_dir, "wearers")
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})-\d{2}", 1)
    months = [r[0] for r in lines.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        p.run(lines.filter(month == m), wearers, _clock())
    return p


def compact_files(spark: SparkSession, tables_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Rewrite the step silver table, grown by several runs, as few files per event date."""
    p = _incremental_runs(spark, tables_dir, "compact_files")
    silver = p.silver.read().select(*plan.SILVER_COLUMNS)
    p.silver.replace(layout.compacted(silver, "p_eventdate", max_rows), max_records_per_file=max_rows)
    return p.silver.read().select(*plan.SILVER_COLUMNS)
