"""Heart-rate pipeline: raw payload lines -> bronze -> silver -> repaired silver -> gold.

Payloads are JSON objects with an integer device id, a heart rate, the
wearer's name and the time in epoch seconds (often in exponent notation);
newer payloads also carry a device type. One reading per device and hour
is expected. Negative readings are sensor faults and are repaired from the
device's neighbouring readings before statistics are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from lakeworks.functions.time import from_seconds
from lakeworks.operators.timeseries import repair_negative

HEART_PAYLOAD_V1 = StructType([
    StructField("device_id", IntegerType()),
    StructField("heartrate", DoubleType()),
    StructField("name", StringType()),
    StructField("time", DoubleType()),
])

HEART_PAYLOAD_V2 = StructType([
    StructField("device_id", IntegerType()),
    StructField("heartrate", DoubleType()),
    StructField("device_type", StringType()),
    StructField("name", StringType()),
    StructField("time", DoubleType()),
])

BRONZE_COLUMNS = ["datasource", "ingesttime", "value", "p_ingestdate"]
SILVER_COLUMNS = ["device_id", "heartrate", "name", "eventtime", "p_eventdate"]
SILVER_V2_COLUMNS = ["device_id", "heartrate", "device_type", "name", "eventtime", "p_eventdate"]
LATE_PREFIX = "heart/late/"


def raw_to_bronze(raw: DataFrame, clock: Column | None = None, source_col: str = "source_file") -> DataFrame:
    """Stamp raw lines with their source, the ingest time and the ingest date."""
    t = clock if clock is not None else F.current_timestamp()
    return raw.select(
        F.col(source_col).alias("datasource"), t.alias("ingesttime"), "value",
        F.to_date(t).alias("p_ingestdate"),
    )


def first_arrivals(rows: DataFrame, arrival: Column, source_col: str = "datasource") -> DataFrame:
    """One row per distinct value, keeping the source of its earliest arrival."""
    return rows.groupBy("value").agg(F.min_by(F.col(source_col), arrival).alias(source_col))


def bronze_to_silver(bronze: DataFrame, schema: StructType = HEART_PAYLOAD_V1, keep: list[str] | None = None) -> DataFrame:
    """Typed readings of payloads that parse with a device id and a time, after the bronze columns named in ``keep``."""
    keep = keep or []
    p = bronze.select(*keep, F.from_json("value", schema).alias("_p")).filter(
        F.col("_p.device_id").isNotNull() & F.col("_p.time").isNotNull())
    t = from_seconds(F.col("_p.time"))
    cols = [F.col("_p.device_id").alias("device_id"), F.col("_p.heartrate").alias("heartrate")]
    if "device_type" in schema.fieldNames():
        cols.append(F.col("_p.device_type").alias("device_type"))
    cols += [F.col("_p.name").alias("name"), t.alias("eventtime"), F.to_date(t).alias("p_eventdate")]
    return p.select(*keep, *cols)


def repair(silver: DataFrame) -> DataFrame:
    """Negative heart rates replaced by the mean of the device's raw neighbours."""
    # Readings at one time follow by heart rate, nulls first.
    return repair_negative(silver, "device_id", "eventtime", "heartrate", order_extra=["heartrate"]).select(*silver.columns)


def device_stats(readings: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and maximum heart rate per device."""
    return readings.groupBy("device_id").agg(
        F.avg("heartrate").alias("mean_heartrate"),
        F.stddev_samp("heartrate").alias("std_heartrate"),
        F.max("heartrate").alias("max_heartrate"),
    )


def invalid_by_day(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("heartrate") < 0).groupBy("p_eventdate").agg(
        F.count(F.lit(1)).alias("broken_readings"))


def recent_with_stats(readings: DataFrame, stats: DataFrame, as_of: str = "2025-03-02", days: int = 30) -> DataFrame:
    """Readings dated after ``as_of`` minus ``days``, each with its device's all-time statistics."""
    recent = readings.filter(F.col("p_eventdate") > F.date_sub(F.lit(as_of).cast("date"), days))
    return recent.join(stats, "device_id", "inner").select(
        *SILVER_COLUMNS, "mean_heartrate", "std_heartrate", "max_heartrate")


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Readings and mean heart rate per device and UTC hour of day, with the device's name."""
    by_hour = readings.groupBy("device_id", F.hour("eventtime").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("heartrate").alias("avg_heartrate"), F.max("name").alias("name"))
    # The largest name of at most 24 rows for each device, so readings are repaired and read once.
    name = F.max("name").over(Window.partitionBy("device_id")).alias("name")
    return by_hour.select("device_id", name, "hour", "readings", "avg_heartrate")


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """One row per device and statistic, nulls kept."""
    return stats.unpivot(
        "device_id", ["mean_heartrate", "std_heartrate", "max_heartrate"], "statistic", "value")


def late_payloads(lines: DataFrame, bronze_values: DataFrame) -> DataFrame:
    """Distinct values of re-delivered files that bronze does not hold, with their smallest file."""
    late = lines.filter(F.col("source_file").startswith(LATE_PREFIX))
    return (
        late.groupBy("value").agg(F.min("source_file").alias("source_file"))
        .join(bronze_values.select("value").distinct(), "value", "left_anti")
        .select("source_file", "value")
    )
