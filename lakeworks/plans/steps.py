"""Step-count batch pipeline: raw lines -> bronze -> silver, with quarantine and repair.

Bronze keeps every landed line unparsed, with its source, ingest time,
ingest date and a status (``new``, ``loaded`` or ``quarantined``). Silver
holds typed readings partitioned by event date. A payload whose device id
is not an integer is quarantined; when that text is a wearer's user id it
is repaired with the wearer's device.

A run is safe to repeat or resume after a failure at any step: files
already in bronze are not ingested again, and bronze rows already in silver
are not loaded again, while payloads delivered repeatedly stay repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from lakeworks.operators.merge import delete_matched
from lakeworks.sources.store import FolderTable, delete_path

# The step payload as it lands: one JSON object per line.
STEP_PAYLOAD_SCHEMA = StructType([
    StructField("time", TimestampType()),
    StructField("name", StringType()),
    StructField("device_id", StringType()),
    StructField("steps", IntegerType()),
    StructField("day", IntegerType()),
    StructField("month", IntegerType()),
    StructField("hour", IntegerType()),
])

SILVER_COLUMNS = ["value", "device_id", "steps", "eventtime", "name", "p_eventdate"]
BRONZE_COLUMNS = ["datasource", "ingesttime", "status", "value", "p_ingestdate"]


def raw_to_bronze(raw: DataFrame, clock: Column, source_col: str = "source_file",
                  value_col: str = "value") -> DataFrame:
    """Stamp raw lines with source, ingest time and date, and status ``new``."""
    return raw.select(
        F.col(source_col).alias("datasource"), clock.cast("timestamp").alias("ingesttime"),
        F.lit("new").alias("status"), F.col(value_col).alias("value"),
        F.to_date(clock.cast("timestamp")).alias("p_ingestdate"),
    )


def parse_payload(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the payload parsed; a line that is not a JSON object parses to nulls."""
    return bronze.withColumn("_p", F.from_json("value", STEP_PAYLOAD_SCHEMA))


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def is_clean(parsed: DataFrame) -> Column:
    d = F.col("_p.device_id")
    return F.coalesce(d.rlike(_INTEGER_TEXT) & d.try_cast("int").isNotNull(), F.lit(False))


def to_silver(parsed: DataFrame, device: Column | None = None) -> DataFrame:
    t = F.col("_p.time")
    return parsed.select(
        "value", (device if device is not None else F.col("_p.device_id").try_cast("int")).alias("device_id"),
        F.col("_p.steps").alias("steps"), t.alias("eventtime"), F.col("_p.name").alias("name"),
        F.to_date(t).alias("p_eventdate"),
    )


def split_clean_quarantine(bronze_new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean silver rows, quarantined parsed bronze rows) of new bronze rows."""
    parsed = parse_payload(bronze_new)
    clean = is_clean(parsed)
    return to_silver(parsed.filter(clean)), parsed.filter(~clean)


def repair_quarantined(quarantined: DataFrame, wearers: DataFrame) -> DataFrame:
    """Silver rows for quarantined payloads whose device id text is a wearer's user id."""
    parsed = quarantined if "_p" in quarantined.columns else parse_payload(quarantined)
    w = wearers.select(F.col("user_id").alias("_uid"), F.col("device_id").cast("int").alias("_dev"))
    joined = parsed.join(w, F.col("_p.device_id") == F.col("_uid"), "inner")
    return to_silver(joined, F.col("_dev"))


def statuses(bronze: DataFrame, wearers: DataFrame) -> DataFrame:
    """Bronze with its final status: ``loaded`` if loaded before, clean or repairable, else ``quarantined``."""
    known = wearers.select(F.col("user_id").alias("_uid")).distinct()
    parsed = parse_payload(bronze).join(known, F.col("_p.device_id") == F.col("_uid"), "left")
    done = (F.col("status") == "loaded") | is_clean(parsed) | F.col("_uid").isNotNull()
    return parsed.select("datasource", "ingesttime", F.when(done, "loaded").otherwise("quarantined").alias("status"),
                         "value", "p_ingestdate")


class StepPipeline:
    """Bronze and silver tables of the step feed and the incremental run over them."""

    def __init__(self, spark, root: str, database: str = "lakeworks_steps"):
        self.spark = spark
        self.bronze = FolderTable(spark, database, "steps_bronze", root, ["p_ingestdate"])
        self.silver = FolderTable(spark, database, "steps_silver", root, ["p_eventdate"])

    def ingest(self, raw: DataFrame, clock: Column) -> None:
        """Append raw lines of files not yet in bronze."""
        fresh = raw_to_bronze(raw, clock)
        if self.bronze.exists():
            seen = self.bronze.read().select("datasource").distinct()
            fresh = fresh.join(seen, "datasource", "left_anti")
        self.bronze.append(fresh.select(*BRONZE_COLUMNS))

    def load(self, rows: DataFrame) -> None:
        """Append silver rows of bronze rows that are not marked as loaded.

        A payload that was delivered again is loaded again. Only rows that an
        interrupted run has appended without marking them are passed over:
        silver then has more rows of a payload than bronze has loaded ones.
        """
        if self.silver.exists():
            held = self.silver.read().groupBy("value").agg(F.count(F.lit(1)).alias("_held"))
            marked = (self.bronze.read().filter("status = 'loaded'").groupBy("value")
                      .agg(F.count(F.lit(1)).alias("_marked")))
            ahead = (held.join(marked, "value", "left")
                     .select("value", (F.col("_held") - F.coalesce("_marked", F.lit(0))).alias("_ahead")).filter("_ahead > 0"))
            copy = F.row_number().over(Window.partitionBy("value").orderBy("value"))
            rows = (rows.withColumn("_copy", copy).join(ahead, "value", "left")
                    .filter(F.col("_copy") > F.coalesce("_ahead", F.lit(0))))
        self.silver.append(rows.select(*SILVER_COLUMNS))

    def run(self, raw: DataFrame, wearers: DataFrame, clock: Column) -> None:
        """Ingest, parse, split, repair, load, and mark what was loaded."""
        self.ingest(raw, clock)
        clean, quarantined = split_clean_quarantine(self.bronze.read().filter("status <> 'loaded'"))
        self.load(clean.unionByName(repair_quarantined(quarantined, wearers)))
        self.bronze.replace(statuses(self.bronze.read(), wearers).select(*BRONZE_COLUMNS))

    def erase(self, wearers: FolderTable, requests: DataFrame) -> DataFrame:
        """Erase requested wearers from bronze, silver and the wearer table, then purge old files.

        Request ids match wearer ids ignoring case. Bronze rows go when the
        payload's device id is an erased wearer's user id or device id.
        Returns the number of wearers erased.
        """
        req = requests.select(F.lower(F.trim("user_id")).alias("_rid")).distinct()
        found = (
            wearers.read().join(req, F.lower("user_id") == F.col("_rid"), "left_semi")
            .select("user_id", "device_id")
        )
        # The ids to erase are written once (ids only) so the later steps do
        # not depend on files about to be purged; the list is removed at the end.
        log = f"{self.bronze.root}/erasure_ids-{uuid.uuid4().hex[:12]}"
        found.write.mode("overwrite").parquet(log)
        erased = self.spark.read.parquet(log)
        keys = erased.select(F.lower("user_id").alias("_k")).unionByName(
            erased.select(F.col("device_id").cast("string").alias("_k"))).distinct()
        # Device ids are compared as numbers ("031" is device 31), user ids as text.
        sent = F.col("_p.device_id")
        bronze = parse_payload(self.bronze.read()).withColumn(
            "_k", F.coalesce(sent.try_cast("int").cast("string"), F.lower(sent)))
        self.bronze.replace(delete_matched(bronze, keys, ["_k"]).select(*BRONZE_COLUMNS))
        devices = erased.select(F.col("device_id").cast("int").alias("device_id"))
        self.silver.replace(delete_matched(self.silver.read(), devices, ["device_id"]).select(*SILVER_COLUMNS))
        wearers.replace(delete_matched(wearers.read(), erased, ["user_id"]))
        for t in (self.bronze, self.silver, wearers):
            t.purge_superseded()
        n = erased.count()
        delete_path(self.spark, log)
        return n


def daily_totals(silver: DataFrame, wearers: DataFrame) -> DataFrame:
    """Steps per wearer device and day, each distinct payload counted once."""
    distinct = silver.dropDuplicates(["value"])
    agg = distinct.groupBy("device_id", "p_eventdate").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("steps").alias("total_steps"))
    names = wearers.select(F.col("device_id").cast("int").alias("device_id"), "name")
    return agg.join(names, "device_id", "left").select(
        "device_id", "p_eventdate", "name", "readings", F.col("total_steps").cast("bigint").alias("total_steps"))
