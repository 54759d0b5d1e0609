"""In-game purchases and the ads shown before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.dedup import distinct_rows
from lakeworks.operators.timeseries import join_latest


def purchase_ads(events: DataFrame) -> DataFrame:
    """Each purchase with the last ad shown on its device in the 24 hours before, if there is one.

    Exact repeats of an event count once. Purchases and ads need a device and a client time.
    """
    def timed(rows: DataFrame, value: str) -> DataFrame:
        return rows.select("eventParams.device_id", F.col("eventParams.client_event_time").alias("purchase_time"), f"eventParams.{value}")

    known = F.col("eventParams.device_id").isNotNull() & F.col("eventParams.client_event_time").isNotNull()
    bought = distinct_rows(events.filter((F.col("eventName") == "purchase") & known))
    shown = events.filter((F.col("eventName") == "adView") & known)
    return join_latest(timed(bought, "amount"), timed(shown, "app_name"),
                       "device_id", "purchase_time", "app_name", ("ad_time", "ad_app")).select(
        "device_id", "purchase_time", "amount", "ad_time", "ad_app")
