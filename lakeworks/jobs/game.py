"""Batch jobs over game_events. ``PURCHASE_ADS_SQL`` states the same result in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans import game as plan
from lakeworks.session import use_utc
from lakeworks.tables import load


def game_purchase_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-game purchases, each credited to the last ad shown on the same device in the day before."""
    use_utc(spark)
    return plan.purchase_ads(load(spark, tables_dir, "game_events"))


PURCHASE_ADS_SQL = """
WITH e AS (SELECT DISTINCT * FROM game_events WHERE eventParams.device_id IS NOT NULL AND eventParams.client_event_time IS NOT NULL),
p AS (SELECT eventParams.device_id AS device_id, eventParams.client_event_time AS purchase_time, eventParams.amount AS amount
      FROM e WHERE eventName = 'purchase'),
a AS (SELECT eventParams.device_id AS device_id, eventParams.client_event_time AS shown, max(eventParams.app_name) AS app
      FROM e WHERE eventName = 'adView' GROUP BY ALL)
SELECT p.device_id, purchase_time, amount, CASE WHEN shown >= purchase_time - INTERVAL 24 HOUR THEN shown END AS ad_time,
       CASE WHEN shown >= purchase_time - INTERVAL 24 HOUR THEN app END AS ad_app
FROM p ASOF LEFT JOIN a ON p.device_id = a.device_id AND purchase_time >= shown
"""
