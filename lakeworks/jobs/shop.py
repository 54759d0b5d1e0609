"""Web-shop jobs over shop_events, shop_users, shop_purchases and shop_products.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
by name; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans import shop
from lakeworks.session import use_utc
from lakeworks.tables import load


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "shop_events")


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.purchase_events(_events(spark, tables_dir))


PURCHASE_EVENTS_SQL = """
SELECT user_id, event_name, event_timestamp, traffic_source,
       ecommerce.purchase_revenue_in_usd AS revenue
FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
"""


def revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.revenue_by_source(_events(spark, tables_dir))


REVENUE_BY_SOURCE_SQL = """
SELECT traffic_source,
       CAST(round(sum(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_rev,
       CAST(round(avg(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2))), 2) AS DOUBLE) AS avg_rev
FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
GROUP BY traffic_source
ORDER BY sum(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2))) DESC, traffic_source ASC NULLS LAST
LIMIT 3
"""


def revenue_by_day_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.revenue_by_day_source(_events(spark, tables_dir))


REVENUE_BY_DAY_SOURCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_events)
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, traffic_source,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(round(sum(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM d WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
GROUP BY 1, 2
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.daily_active_users(_events(spark, tables_dir))


DAILY_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, count(DISTINCT user_id) AS active_users
FROM shop_events GROUP BY 1
"""


def weekday_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.weekday_active_users(_events(spark, tables_dir))


WEEKDAY_ACTIVE_USERS_EXACT_SQL = """
WITH d AS (
  SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, count(DISTINCT user_id) AS n
  FROM shop_events GROUP BY 1)
SELECT ['1-Mon','2-Tue','3-Wed','4-Thu','5-Fri','6-Sat','7-Sun'][isodow(day)] AS day_label,
       avg(n) AS avg_users
FROM d GROUP BY 1
"""


def distinct_users_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.distinct_users_estimate(_events(spark, tables_dir))


DISTINCT_USERS_EXACT_SQL = """
SELECT count(DISTINCT user_id) AS users_default, count(DISTINCT user_id) AS users_precise FROM shop_events
"""


def event_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.event_time_parts(_events(spark, tables_dir))


EVENT_TIME_PARTS_SQL = """
SELECT user_id, event_timestamp, make_timestamp(event_timestamp) AS ts,
       strftime(make_timestamp(event_timestamp), '%B %d, %Y') AS date_string,
       strftime(make_timestamp(event_timestamp), '%H:%M:%S.%f') AS time_string,
       CAST(year(make_timestamp(event_timestamp)) AS INT) AS year,
       CAST(month(make_timestamp(event_timestamp)) AS INT) AS month,
       CAST(dayofweek(make_timestamp(event_timestamp)) + 1 AS INT) AS day_of_week,
       CAST(weekofyear(make_timestamp(event_timestamp)) AS INT) AS week,
       CAST(hour(make_timestamp(event_timestamp)) AS INT) AS hour,
       CAST(minute(make_timestamp(event_timestamp)) AS INT) AS minute,
       CAST(second(make_timestamp(event_timestamp)) AS INT) AS second
FROM shop_events
"""


def purchases_by_state_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.purchases_by_state_city(_events(spark, tables_dir))


PURCHASES_BY_STATE_CITY_SQL = """
SELECT geo.state AS state, geo.city AS city, count(*) AS events,
       sum(ecommerce.total_item_quantity) AS total_quantity,
       CAST(sum(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM shop_events GROUP BY 1, 2
"""


def events_for_source(spark: SparkSession, tables_dir: str, source: str = "email") -> DataFrame:
    return shop.events_for_source(spark, _events(spark, tables_dir), source)


EVENTS_FOR_SOURCE_SQL = """
SELECT user_id, event_name, event_timestamp FROM shop_events WHERE traffic_source = 'email'
"""


def events_with_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.events_with_email(_events(spark, tables_dir), load(spark, tables_dir, "shop_users"))


EVENTS_WITH_EMAIL_SQL = """
SELECT e.user_id, e.event_name, e.event_timestamp, u.email
FROM shop_events e LEFT JOIN shop_users u ON e.user_id = u.user_id
"""


def user_event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.user_event_gaps(_events(spark, tables_dir))


USER_EVENT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_events),
n AS (
  SELECT user_id, event_name, event_timestamp,
         lag(event_timestamp) OVER w AS prev_timestamp,
         lead(event_timestamp) OVER w AS next_timestamp
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_name))
SELECT *, (event_timestamp - prev_timestamp) / 1000000.0 AS gap_seconds FROM n
"""


def dedup_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows, written as compressed Parquet (replacing earlier output) and read back."""
    from lakeworks.session import run_folder
    from lakeworks.sources.sinks import write_parquet

    out = f"{run_folder(spark, 'dedup_shop_events')}/shop_events_distinct"
    write_parquet(shop.distinct_rows(_events(spark, tables_dir)), out, mode="overwrite")
    return spark.read.parquet(out)


DEDUP_SHOP_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"


def dedup_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.dedup_purchases(load(spark, tables_dir, "shop_purchases"))


DEDUP_PURCHASES_SQL = "SELECT DISTINCT * FROM shop_purchases"


def coupon_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.coupon_revenue_by_product(
        load(spark, tables_dir, "shop_purchases"), load(spark, tables_dir, "shop_products")
    )


COUPON_REVENUE_BY_PRODUCT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_purchases),
i AS (SELECT order_id, unnest(items) AS it FROM o),
g AS (
  SELECT it.item_id AS item_id, it.coupon AS coupon, count(DISTINCT order_id) AS orders,
         sum(it.quantity) AS units,
         CAST(round(sum(CAST(it.item_revenue_in_usd AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
  FROM i GROUP BY 1, 2)
SELECT g.item_id, p.name, g.coupon, g.orders, g.units, g.revenue
FROM g LEFT JOIN shop_products p ON g.item_id = p.item_id
"""


def purchase_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.purchase_options(load(spark, tables_dir, "shop_purchases"))


PURCHASE_OPTIONS_SQL = """
WITH w AS (
  SELECT email, string_split(it.item_name, ' ') AS w
  FROM (SELECT email, unnest(items) AS it FROM shop_purchases WHERE email IS NOT NULL)),
o AS (
  SELECT email,
         CASE WHEN list_contains(w, 'Mattress') THEN w[2] WHEN list_contains(w, 'Pillow') THEN w[1] END AS size,
         CASE WHEN list_contains(w, 'Mattress') THEN w[1] WHEN list_contains(w, 'Pillow') THEN w[2] END AS quality
  FROM w WHERE list_contains(w, 'Mattress') OR list_contains(w, 'Pillow'))
SELECT email,
       list_sort(list_distinct(list(size) FILTER (WHERE size IS NOT NULL))) AS size_options,
       list_sort(list_distinct(list(quality) FILTER (WHERE quality IS NOT NULL))) AS quality_options
FROM o GROUP BY email
"""


def user_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.user_conversion(load(spark, tables_dir, "shop_users"), load(spark, tables_dir, "shop_purchases"))


USER_CONVERSION_SQL = """
WITH b AS (SELECT DISTINCT email FROM shop_purchases WHERE email IS NOT NULL)
SELECT coalesce(u.email, b.email) AS email, u.user_id, u.user_first_touch_timestamp,
       b.email IS NOT NULL AS converted
FROM shop_users u FULL OUTER JOIN b ON u.email = b.email
WHERE coalesce(u.email, b.email) IS NOT NULL
"""


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = user_conversion(spark, tables_dir)
    return shop.abandoned_carts(conv, _events(spark, tables_dir))


ABANDONED_CARTS_SQL = f"""
WITH c AS ({USER_CONVERSION_SQL}),
k AS (
  SELECT user_id, list_sort(list_distinct(list(item_id))) AS cart
  FROM (SELECT user_id, unnest(items).item_id AS item_id FROM shop_events)
  WHERE item_id IS NOT NULL GROUP BY user_id)
SELECT c.email, c.user_id, c.user_first_touch_timestamp, c.converted, k.cart
FROM c JOIN k ON c.user_id = k.user_id
WHERE NOT c.converted
"""


def abandoned_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.abandoned_items(abandoned_carts(spark, tables_dir))


ABANDONED_ITEMS_SQL = f"""
WITH a AS ({ABANDONED_CARTS_SQL})
SELECT items, count(*) AS count FROM (SELECT unnest(cart) AS items FROM a) GROUP BY items
"""


def describe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.describe_numeric(
        load(spark, tables_dir, "shop_purchases"),
        ["total_item_quantity", "purchase_revenue_in_usd", "unique_items"],
    )


DESCRIBE_PURCHASES_SQL = """
SELECT 'total_item_quantity' AS column_name, count(total_item_quantity) AS count,
       avg(total_item_quantity::DOUBLE) AS mean, stddev_samp(total_item_quantity::DOUBLE) AS stddev,
       min(total_item_quantity)::DOUBLE AS min, max(total_item_quantity)::DOUBLE AS max FROM shop_purchases
UNION ALL
SELECT 'purchase_revenue_in_usd', count(purchase_revenue_in_usd), avg(purchase_revenue_in_usd),
       stddev_samp(purchase_revenue_in_usd), min(purchase_revenue_in_usd), max(purchase_revenue_in_usd)
FROM shop_purchases
UNION ALL
SELECT 'unique_items', count(unique_items), avg(unique_items::DOUBLE), stddev_samp(unique_items::DOUBLE),
       min(unique_items)::DOUBLE, max(unique_items)::DOUBLE FROM shop_purchases
"""


def email_first_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First character of each buyer email through the SQL-registered function."""
    from lakeworks.functions.udfs import register_first_char

    name = register_first_char(spark)
    p = load(spark, tables_dir, "shop_purchases").filter("email IS NOT NULL")
    return spark.sql(
        f"SELECT order_id, email, {name}(email) AS first_letter FROM {{p}}", p=p
    )


EMAIL_FIRST_LETTER_SQL = """
SELECT order_id, email, substring(email, 1, 1) AS first_letter FROM shop_purchases WHERE email IS NOT NULL
"""


def flatten_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf of the nested events as a column; item fields become parallel lists."""
    from lakeworks.operators.reshape import flatten

    return flatten(_events(spark, tables_dir))


FLATTEN_SHOP_EVENTS_SQL = """
SELECT device, ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd,
       ecommerce.total_item_quantity AS total_item_quantity, ecommerce.unique_items AS unique_items,
       event_name, event_previous_timestamp, event_timestamp, geo.city AS city, geo.state AS state,
       list_transform(items, lambda x: x.coupon) AS coupon, list_transform(items, lambda x: x.item_id) AS item_id,
       list_transform(items, lambda x: x.item_name) AS item_name,
       list_transform(items, lambda x: x.item_revenue_in_usd) AS item_revenue_in_usd,
       list_transform(items, lambda x: x.price_in_usd) AS price_in_usd,
       list_transform(items, lambda x: x.quantity) AS quantity,
       traffic_source, user_first_touch_timestamp, user_id
FROM shop_events
"""

# Sort keys of the event export, with their null placement.
EVENT_SORT = [("device", "asc_nulls_last"), ("user_first_touch_timestamp", "desc_nulls_last"),
              ("event_timestamp", "desc_nulls_last"), ("user_id", "asc_nulls_first")]


def sort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events globally sorted on four keys and written so that file-name order follows the sort.

    The sort range-partitions the rows; each task writes one file whose
    part number is its range, so reading the files by name gives the
    order. The returned DataFrame reads the files back in that order.
    """
    from pyspark.sql import functions as F

    from lakeworks.session import run_folder
    from lakeworks.sources.sinks import write_parquet

    order = [getattr(F.col(c), how)() for c, how in EVENT_SORT]
    cols = ["device", "user_first_touch_timestamp", "event_timestamp", "user_id", "event_name"]
    path = f"{run_folder(spark, 'sort_events')}/events_sorted"
    write_parquet(_events(spark, tables_dir).select(*cols).orderBy(*order), path, mode="overwrite")
    return spark.read.parquet(path).orderBy(*order)


SORT_EVENTS_SQL = """
SELECT device, user_first_touch_timestamp, event_timestamp, user_id, event_name FROM shop_events
ORDER BY device ASC NULLS LAST, user_first_touch_timestamp DESC NULLS LAST, event_timestamp DESC, user_id ASC
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought in one order, and how much more often than by chance."""
    return shop.items_bought_together(load(spark, tables_dir, "shop_purchases"), load(spark, tables_dir, "shop_products"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT order_id, any_value(items) AS items FROM shop_purchases GROUP BY order_id),
i AS (SELECT DISTINCT order_id, x.item_id AS item FROM (SELECT order_id, unnest(items) AS x FROM p) WHERE x.item_id IS NOT NULL),
c AS (SELECT item, count(*) AS orders, any_value(name) AS name FROM i LEFT JOIN shop_products ON item = item_id GROUP BY item)
SELECT ca.item AS item_a, cb.item AS item_b, ca.name AS name_a, cb.name AS name_b, ca.orders AS orders_a, cb.orders AS orders_b,
       orders_both, orders_both::DOUBLE * (SELECT count(*) FROM p) / (ca.orders::DOUBLE * cb.orders) AS lift
FROM (SELECT a.item AS a, b.item AS b, count(*) AS orders_both
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL)
JOIN c ca ON ca.item = a JOIN c cb ON cb.item = b
"""
