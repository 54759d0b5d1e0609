"""Heart-rate streams: raw lines -> bronze -> silver -> repaired silver and gold.

Stage by stage:

* bronze: each micro-batch is reduced to one row per distinct payload (the
  earliest arrival's source kept) and only payloads bronze lacks are
  appended, so re-delivered lines and replayed batches add nothing;
* silver: bronze files are streamed, parsed and appended with the
  exactly-once file sink, partitioned by event date;
* gold: each silver micro-batch names the device buckets it touched; for
  those buckets readings are repaired again from silver (a new reading
  changes its neighbours' repair) and the repaired table and per-device
  statistics are overwritten bucket by bucket.

Each stage is a named query with its own checkpoint, so any stage can be
stopped and restarted without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators.schema import check_append
from lakeworks.plans import heart as plan
from lakeworks.sources.store import FolderTable, folder_names, path_exists
from lakeworks.streaming import io

DATABASE = "lakeworks_heart"


class HeartStreams:
    """The folders, tables and queries of the heart-rate stream pipeline under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = FolderTable(spark, DATABASE, "heart_bronze", self.root, ["p_ingestdate"])
        self.state_bronze_path = f"{self.root}/heart_bronze_by_trigger"
        self.silver_path = f"{self.root}/heart_silver"
        self.repaired_path = f"{self.root}/heart_silver_repaired"
        self.gold_path = f"{self.root}/heart_gold"

    def _ck(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def start_bronze(self, raw: DataFrame, name: str = "heart_raw_to_bronze", dedup: str = "table"):
        """``raw`` is a stream of (source_file, value) rows.

        Of several copies of a payload the earliest arrival is kept.
        ``dedup="table"`` (default) reduces each micro-batch to one row per
        payload and compares it with the payloads of bronze, which costs a scan
        of bronze's ``value`` column per trigger. ``dedup="state"`` keeps
        payloads in the streaming state store for the stream's whole life (use
        the RocksDB provider for large key sets), so a trigger costs what its own
        rows cost; see ``first_in_state``.
        """
        if dedup == "state":
            return self._start_bronze_from_state(raw, name)
        staged = raw.select("source_file", "value", io.arrival_order().alias("_arrival"))

        def first_per_value(batch: DataFrame) -> DataFrame:
            firsts = plan.first_arrivals(
                batch.withColumnRenamed("source_file", "datasource"), F.col("_arrival"))
            return plan.raw_to_bronze(firsts.withColumnRenamed("datasource", "source_file")).select(
                *plan.BRONZE_COLUMNS)

        return io.start_keyed_append(staged, self.bronze, ["value"], self._ck(name), name,
                                     prepare=first_per_value)

    def _start_bronze_from_state(self, raw: DataFrame, name: str):
        """Write the new payloads of each trigger to a folder of its own, once: a replay finds it complete."""
        def write(batch: DataFrame, batch_id: int) -> None:
            folder = f"{self.state_bronze_path}/p_trigger={batch_id}"
            if not path_exists(self.spark, f"{folder}/_SUCCESS"):
                rows = plan.raw_to_bronze(batch.filter("first_seen = last_seen"))
                rows.write.mode("overwrite").partitionBy("p_ingestdate").parquet(folder)

        return (first_in_state(raw).writeStream.queryName(name).outputMode("update")
                .option("checkpointLocation", self._ck(name)).foreachBatch(write).trigger(availableNow=True)).start()

    def read_bronze(self) -> DataFrame:
        """Bronze rows by path (both dedup modes)."""
        return self.spark.read.parquet(self.bronze_path).select(*plan.BRONZE_COLUMNS)

    @property
    def bronze_path(self) -> str:
        """Where the bronze rows lie, whichever mode wrote them."""
        return self.bronze.path or self.state_bronze_path

    def start_silver(self, schema: StructType = plan.HEART_PAYLOAD_V1, name: str = "heart_bronze_to_silver",
                     allow_new_columns: bool = False, max_files_per_trigger: int | None = None):
        """Parse bronze into silver; a wider payload schema needs ``allow_new_columns``."""
        bronze = io.read_folder_stream(self.spark, self.bronze_path, self.read_bronze().schema, "parquet",
                                       max_files_per_trigger)
        parsed = plan.bronze_to_silver(bronze, schema)
        existing = self.silver_schema()
        if existing is not None:
            enforce_columns(parsed.schema, existing, allow_new_columns)
        return io.start_file_sink(parsed, self.silver_path, self._ck(name), name, ["p_eventdate"])

    def silver_schema(self) -> StructType | None:
        """The silver table's columns; none before anything was written."""
        written = [n for n in folder_names(self.spark, self.silver_path) if n.startswith("p_eventdate=")]
        return self.read_silver().schema if written else None

    def read_silver(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.silver_path)

    def start_gold(self, name: str = "heart_silver_to_gold", max_files_per_trigger: int | None = None):
        """Keep the repaired silver and gold tables current, one device bucket at a time.

        Both tables are partitioned by a hash bucket of the device. A
        micro-batch names the buckets of the devices it brought; for those
        buckets only, readings are repaired again from the whole silver table
        (a new reading changes its neighbours' repair), statistics are
        recomputed, and the buckets are overwritten in place (dynamic
        partition overwrite). The result depends only on silver, so a
        replayed batch rewrites the same rows.
        """
        silver_stream = io.read_folder_stream(
            self.spark, self.silver_path, self.read_silver().schema, "parquet", max_files_per_trigger)
        spark = self.spark

        def merge(batch: DataFrame, batch_id: int) -> None:
            touched = batch.select(device_bucket("device_id").alias("device_bucket")).distinct()
            silver = (self.read_silver().select(*plan.SILVER_COLUMNS)
                      .withColumn("device_bucket", device_bucket("device_id"))
                      .join(touched, "device_bucket", "left_semi"))
            _overwrite_buckets(spark, plan.repair(silver), self.repaired_path)
            repaired = spark.read.parquet(self.repaired_path).join(touched, "device_bucket", "left_semi")
            stats = plan.device_stats(repaired).withColumn("device_bucket", device_bucket("device_id"))
            _overwrite_buckets(spark, stats, self.gold_path)

        w = (silver_stream.writeStream.queryName(name).option("checkpointLocation", self._ck(name))
             .foreachBatch(merge).trigger(availableNow=True))
        return w.start()

    def read_repaired(self) -> DataFrame:
        return self.spark.read.parquet(self.repaired_path).select(*plan.SILVER_COLUMNS)

    def read_gold(self) -> DataFrame:
        return self.spark.read.parquet(self.gold_path).select(
            "device_id", "mean_heartrate", "std_heartrate", "max_heartrate")


def first_in_state(raw: DataFrame) -> DataFrame:
    """Distinct payloads with the source of their earliest arrival, and when they were first and last seen.

    A stream emits the payloads that a trigger brought. All its rows carry the
    trigger's time, so a payload is new if it was first and last seen at once.
    """
    return (raw.select("source_file", "value", io.arrival_order().alias("_arrival"), F.current_timestamp().alias("_seen"))
            .groupBy("value").agg(F.min_by("source_file", "_arrival").alias("source_file"),
                                  F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen")))


# Devices are spread over this many buckets in the repaired and gold tables.
DEVICE_BUCKETS = 64


def device_bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(DEVICE_BUCKETS)).cast("int")


def _overwrite_buckets(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace just the device buckets present in ``df`` under ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("device_bucket").parquet(path))


def enforce_columns(incoming: StructType, table: StructType, allow_new_columns: bool) -> None:
    """Refuse an append whose columns the table lacks unless evolution is allowed."""
    check_append(incoming, table, allow_new_columns)


def running_count(stream: DataFrame) -> DataFrame:
    """One row holding the number of rows read so far."""
    return stream.groupBy().agg(F.count(F.lit(1)).alias("rows"))
