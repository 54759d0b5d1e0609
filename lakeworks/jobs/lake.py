"""Registering the written bronze, silver and gold folders as catalog tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import steps as step_plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.sinks import register_table
from lakeworks.streaming import io
from lakeworks.streaming.game import GameStreams
from lakeworks.streaming.heart import HeartStreams
from lakeworks.tables import load

DATABASE = "lakeworks_lake"


def register_folders(spark: SparkSession, folders: dict[str, tuple[str, list[str]]],
                     database: str = DATABASE) -> DataFrame:
    """Create ``database`` if missing and (re-)register one external table per folder.

    ``folders`` maps a table name to (path, partition columns). Re-registering
    drops and re-creates the catalog entry only; files are not touched.
    Returns each table's row count read through its catalog name.
    """
    counts = []
    for name, (path, parts) in folders.items():
        schema = spark.read.parquet(path).schema if parts else None
        qualified = register_table(spark, database, name, path, parts or None, schema)
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def register_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the step, heart and game pipelines, then register their folders by feed and layer."""
    use_utc(spark)
    root = run_folder(spark, "register_lake_tables")
    steps = step_plan.StepPipeline(spark, f"{root}/steps")
    steps.run(load(spark, tables_dir, "step_lines"), load(spark, tables_dir, "wearers"),
              F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    heart = HeartStreams(spark, f"{root}/heart")
    io.run_to_end(heart.start_bronze(io.read_table_stream(spark, tables_dir, "heart_lines")))
    io.run_to_end(heart.start_silver())
    io.run_to_end(heart.start_gold())
    game = GameStreams(spark, f"{root}/game")
    io.run_to_end(game.start_bronze(io.read_table_stream(spark, tables_dir, "game_events")))
    io.run_to_end(game.start_silver(load(spark, tables_dir, "game_devices")))
    io.run_to_end(game.start_gold())
    return register_folders(spark, {
        "steps_bronze": (steps.bronze.path, ["p_ingestdate"]),
        "steps_silver": (steps.silver.path, ["p_eventdate"]),
        "heart_bronze": (heart.bronze.path, ["p_ingestdate"]),
        "heart_silver": (heart.silver_path, ["p_eventdate"]),
        "heart_gold": (heart.gold_path, ["device_bucket"]),
        "game_bronze": (game.bronze_path, ["eventDate"]),
        "game_silver": (game.silver_path, ["eventDate"]),
        "game_gold": (game.gold.path, []),
    })
