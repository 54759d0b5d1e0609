"""Copies of everything held on the wearers who asked for erasure, to be handed to them before it is erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import run_folder, use_utc
from lakeworks.sources.files import read_json, write_json
from lakeworks.tables import load


def _owner(lines: DataFrame, kind: str) -> DataFrame:
    """Distinct payloads with the text that names their owner: a device number or a lower-case user id."""
    named = F.from_json("value", "device_id string")["device_id"]
    owner = F.coalesce(named.try_cast("bigint").cast("string"), F.lower(named))
    return lines.select(F.lit(kind).alias("kind"), "value", owner.alias("owner")).filter("owner is not null").distinct()


def _payloads(kind: str) -> Column:
    own = F.collect_set(F.when(F.col("kind") == kind, F.col("value")))
    return F.array_sort(own).alias(f"{kind}_payloads")


def subject_data(requests: DataFrame, wearers: DataFrame, steps: DataFrame, hearts: DataFrame) -> DataFrame:
    """One row for each wearer who asked: the wearer's data and all payloads that name the device or the user."""
    asked = requests.groupBy(F.lower("user_id").alias("_id")).agg(F.min("requested_at").alias("requested_at"))
    subjects = wearers.join(asked, F.lower("user_id") == F.col("_id")).select(
        "user_id", "requested_at", "name", "address", "phone_number", "device_id")
    names = F.explode(F.array(F.col("device_id").cast("string"), F.lower("user_id")))
    held = (subjects.select("user_id", names.alias("owner")).join(_owner(steps, "step").unionByName(_owner(hearts, "heart")), "owner")
            .groupBy("user_id").agg(_payloads("step"), _payloads("heart")))
    none = F.array().cast("array<string>")
    return subjects.join(held, "user_id", "left").select(
        *subjects.columns, *(F.coalesce(c, none).alias(c) for c in ("step_payloads", "heart_payloads")))


def export_subject_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies as JSON lines, one for each wearer, read back from the written files."""
    use_utc(spark)
    data = subject_data(*(load(spark, tables_dir, t) for t in ("erasure_requests", "wearers", "step_lines", "heart_lines")))
    path = f"{run_folder(spark, 'export_subject_data')}/subjects"
    write_json(data, path)
    return read_json(spark, path, data.schema)
