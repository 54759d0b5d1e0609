"""Steps and heart rate of each device and hour, kept current from both feeds.

One stream reads the landed lines of both feeds. Each trigger merges its readings
into a stored table, where a payload counts once, and computes the hours of the
touched device buckets anew. So a late line corrects hours already written, also as
a neighbour in the repair of negative heart rates, and a replayed trigger or a
re-delivered line changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.plans import heart, steps
from lakeworks.sources.keyed import KeyedTable

STEPS, HEART = "steps", "heart"


def feed_lines(step_lines: DataFrame, heart_lines: DataFrame) -> DataFrame:
    """Lines of both feeds, named by ``feed``."""
    return step_lines.select(F.lit(STEPS).alias("feed"), "value").unionByName(heart_lines.select(F.lit(HEART).alias("feed"), "value"))


def readings(lines: DataFrame, wearers: DataFrame) -> DataFrame:
    """Typed readings with a device and a time; ``payload`` tells texts apart.

    A step payload that names the wearer in place of the device gets that wearer's device.
    """
    owners = wearers.select(F.col("user_id").alias("_uid"), F.col("device_id").cast("int").alias("_dev"))
    parsed = steps.parse_payload(lines.filter(F.col("feed") == STEPS)).join(owners, F.col("_p.device_id") == F.col("_uid"), "left")
    device = F.when(steps.is_clean(parsed), F.col("_p.device_id").try_cast("int")).otherwise(F.col("_dev"))
    walked = steps.to_silver(parsed, device).select(
        "device_id", F.lit(STEPS).alias("feed"), F.sha2("value", 256).alias("payload"), "eventtime", "steps",
        F.lit(None).cast("double").alias("heartrate"))
    texts = lines.filter(F.col("feed") == HEART)
    beats = heart.bronze_to_silver(texts, keep=["value"]).select(
        "device_id", F.lit(HEART).alias("feed"), F.sha2("value", 256).alias("payload"), "eventtime",
        F.lit(None).cast("int").alias("steps"), "heartrate")
    return walked.unionByName(beats).filter("device_id is not null and eventtime is not null")


def one_per_payload(rows: DataFrame) -> DataFrame:
    """Rows are compared by the bytes of the payload's hash, half as long to shuffle as its text."""
    short = rows.withColumn("payload", F.unhex("payload"))
    return short.dropDuplicates(["device_id", "feed", "payload"]).withColumn("payload", F.lower(F.hex("payload")))


def hourly_activity(rows: DataFrame) -> DataFrame:
    """Total steps and mean repaired heart rate of each device and hour that has both."""
    hour = F.date_trunc("hour", "eventtime").alias("hour")
    walked = rows.filter(F.col("feed") == STEPS).groupBy("device_id", hour).agg(F.sum("steps").alias("total_steps"))
    beats = heart.repair(rows.filter(F.col("feed") == HEART).select("device_id", "eventtime", "heartrate"))
    rates = beats.filter("heartrate is not null").groupBy("device_id", hour).agg(F.avg("heartrate").alias("avg_heartrate"))
    return walked.join(rates, ["device_id", "hour"])


class ActivityStream:
    """The stored readings and hours under ``root``, and the stream that feeds them."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.root = root.rstrip("/")
        self.readings = KeyedTable(spark, self.root, "device_readings", ["device_id"], one_per_payload, buckets)
        self.hours = KeyedTable(spark, self.root, "activity_heart_rate", ["device_id"], buckets=self.readings.buckets)

    def start(self, lines: DataFrame, wearers: DataFrame, name: str = "activity_heart_rate") -> StreamingQuery:
        """``lines`` is a stream of ``feed_lines``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            touched = self.readings.load(readings(batch, wearers))
            self.hours.replace(hourly_activity(self.readings.read(touched)), touched)

        return (lines.writeStream.queryName(name).option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                .foreachBatch(write).trigger(availableNow=True).start())

    def read(self) -> DataFrame:
        return self.hours.read()
