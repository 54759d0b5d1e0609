"""Game-event streams: raw events -> bronze (valid events) -> silver (with device type) -> weekly actives.

Bronze keeps events that have a client time, stamped with their event date.
Silver joins each event to the static device lookup (an inner join: events
of unknown devices are dropped); the lookup is a fixed-size table, so the
stream-static join needs no shuffle of the stream. Gold estimates distinct
devices per ISO week number and is rewritten with the complete aggregate
each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.sketches import distinct_estimate

from lakeworks.sources.sinks import register_table
from lakeworks.sources.store import FolderTable
from lakeworks.streaming import io

DATABASE = "lakeworks_game"


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a client time, with their UTC event date."""
    t = F.col("eventParams.client_event_time")
    return events.filter(t.isNotNull()).select("eventName", "eventParams", F.to_date(t).alias("eventDate"))


def enrich(bronze: DataFrame, devices: DataFrame) -> DataFrame:
    """Each event with its device's type; events of devices missing from the lookup are dropped."""
    ev = bronze.select(
        F.col("eventParams.device_id").alias("device_id"), "eventName",
        F.col("eventParams.client_event_time").alias("client_event_time"), "eventDate")
    return ev.join(devices.select("device_id", "deviceType"), "device_id", "inner")


def iso_year(day: str) -> F.Column:
    """ISO week-numbering year: the year of the Thursday of the day's week."""
    return F.year(F.date_add(F.col(day), F.lit(3) - F.weekday(F.col(day))))


def weekly_active(silver: DataFrame, rsd: float = 0.01, exact: bool = False, by_iso_year: bool = False) -> DataFrame:
    """Distinct devices per ISO week number.

    By default weeks of different years share a number, as the weekly
    report counts them; ``by_iso_year`` keeps them apart with an ``iso_year``
    key.
    """
    n = F.count_distinct("device_id") if exact else distinct_estimate("device_id", rsd)
    keys = ([iso_year("eventDate").alias("iso_year")] if by_iso_year else []) + [
        F.weekofyear("eventDate").alias("week")]
    return silver.groupBy(*keys).agg(n.alias("WAU"))


class GameStreams:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_path = f"{self.root}/game_bronze"
        self.silver_path = f"{self.root}/game_silver"
        self.gold = FolderTable(spark, DATABASE, "game_gold", self.root)

    def _ck(self, name):
        return f"{self.root}/_checkpoints/{name}"

    def start_bronze(self, events: DataFrame, name: str = "game_events_to_bronze"):
        return io.start_file_sink(valid_events(events), self.bronze_path, self._ck(name), name, ["eventDate"])

    def start_silver(self, devices: DataFrame, name: str = "game_bronze_to_silver"):
        bronze = io.read_folder_stream(self.spark, self.bronze_path, self.spark.read.parquet(self.bronze_path).schema)
        return io.start_file_sink(enrich(bronze, devices), self.silver_path, self._ck(name), name, ["eventDate"])

    def start_gold(self, name: str = "game_silver_to_gold", by_iso_year: bool = False):
        silver = io.read_folder_stream(self.spark, self.silver_path, self.spark.read.parquet(self.silver_path).schema)
        return io.start_table_rewrite(weekly_active(silver, by_iso_year=by_iso_year), self.gold, self._ck(name), name, "complete")

    def register(self, silver: bool = False) -> None:
        """Register the bronze (and silver) folders as catalog tables."""
        register_table(self.spark, DATABASE, "game_bronze", self.bronze_path)
        if silver:
            register_table(self.spark, DATABASE, "game_silver", self.silver_path)
