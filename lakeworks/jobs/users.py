"""Jobs on shop users over shop_events: stored profiles, sessions, the way to a purchase, weekly retention.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
by name; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import users as plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.keyed import KeyedTable
from lakeworks.tables import load

#: Events whose users fit one bucket of the stored profiles, about.
BUCKET_EVENTS = 2_000_000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "shop_events")


def upsert_user_profiles(spark: SparkSession, tables_dir: str, loads: int = 3) -> DataFrame:
    """Each user's latest known state, kept in a stored table that several loads of events update and extend."""
    events = _events(spark, tables_dir)
    place = F.col("_metadata.row_index")
    count, last = events.agg(F.count(F.lit(1)), F.max(place)).first()
    profiles = KeyedTable(spark, run_folder(spark, "upsert_user_profiles"), "user_profiles", ["user_id"], plan.latest_states,
                          buckets=8 + count // BUCKET_EVENTS)
    cuts = [(last or 0) * k // loads for k in range(1, loads)]
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = events if low is None else events.filter(place >= low)
        profiles.load(plan.event_states(part if high is None else part.filter(place < high)))
    return profiles.read()


UPSERT_USER_PROFILES_SQL = """
SELECT user_id, max(event_timestamp) AS last_event_timestamp, max(event_name) AS event_name, max(device) AS device,
       max(traffic_source) AS traffic_source, max(geo.city) AS city, max(geo.state) AS state
FROM (SELECT *, max(event_timestamp) OVER (PARTITION BY user_id) AS latest FROM shop_events)
WHERE event_timestamp = latest GROUP BY user_id
"""


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each user, ended by more than thirty minutes without an event."""
    return plan.sessions(_events(spark, tables_dir))


USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_events),
g AS (SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS gap FROM d),
s AS (SELECT *, sum(CASE WHEN gap <= 1800000000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, make_timestamp(min(event_timestamp)) AS session_start, make_timestamp(max(event_timestamp)) AS session_end,
       count(*) AS events, coalesce(bool_or(event_name = 'purchase'), false) AS purchased
FROM s GROUP BY user_id, session
"""


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who view a product, put it into the cart, go to the checkout and buy, in this order, by device family."""
    return plan.funnel(spark, _events(spark, tables_dir))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_name, event_timestamp AS t, CASE WHEN device IN ('iOS', 'Android') THEN 'mobile'
               WHEN device IN ('macOS', 'Windows', 'Linux', 'ChromeOS') THEN 'desktop' ELSE 'other' END AS device_family FROM shop_events),
a AS (SELECT user_id, device_family, min(t) AS t FROM e WHERE event_name = 'product_view' GROUP BY ALL),
b AS (SELECT user_id, device_family, min(e.t) AS t FROM e JOIN a USING (user_id, device_family)
      WHERE event_name = 'add_to_cart' AND e.t >= a.t GROUP BY ALL),
c AS (SELECT user_id, device_family, min(e.t) AS t FROM e JOIN b USING (user_id, device_family)
      WHERE event_name = 'checkout' AND e.t >= b.t GROUP BY ALL),
d AS (SELECT user_id, device_family, min(e.t) AS t FROM e JOIN c USING (user_id, device_family)
      WHERE event_name = 'purchase' AND e.t >= c.t GROUP BY ALL),
reached AS (SELECT 1 AS step, * FROM a UNION ALL SELECT 2, * FROM b UNION ALL SELECT 3, * FROM c UNION ALL SELECT 4, * FROM d)
SELECT f.device_family, s.step, s.event_name, count(user_id) AS users
FROM (VALUES ('mobile'), ('desktop'), ('other')) f(device_family)
CROSS JOIN (VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')) s(step, event_name)
LEFT JOIN reached USING (device_family, step) GROUP BY ALL
"""


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new users who are active in the weeks after."""
    return plan.retention(_events(spark, tables_dir))


WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(event_timestamp)) AS DATE) AS week FROM shop_events),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users FROM c GROUP BY ALL),
m AS (SELECT *, max(active_users) OVER (PARTITION BY cohort_week) AS cohort_users FROM n)
SELECT cohort_week, weeks_later, cohort_users, active_users,
       CAST((active_users * 10000 // cohort_users) / 100 AS DECIMAL(5,2)) AS retention_pct FROM m
"""
