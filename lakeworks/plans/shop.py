"""Web-shop analytics over click events, users and purchases.

Events carry epoch-microsecond times, a nested ``ecommerce`` struct on
purchases and a list of item structs on cart-type events. Money is summed
as two-place decimals so totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.sketches import distinct_estimate

from lakeworks.functions.time import from_micros, weekday_label
from lakeworks.operators.dedup import distinct_rows, one_per_key
from lakeworks.operators.timeseries import DAY_MICROS, neighbours

MONEY = "decimal(18,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(F.col(col).cast(MONEY))


def _round2(c: F.Column) -> F.Column:
    """Half-up rounding to two places, returned as a double."""
    return F.round(c, 2).cast("double")


def event_day(df: DataFrame, ts_col: str = "event_timestamp") -> F.Column:
    return F.to_date(from_micros(ts_col))


def purchase_events(events: DataFrame) -> DataFrame:
    """Events that carry purchase revenue, with revenue as a top-level column."""
    return events.filter(F.col("ecommerce.purchase_revenue_in_usd").isNotNull()).select(
        "user_id", "event_name", "event_timestamp", "traffic_source",
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
    )


def revenue_by_source(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` traffic sources with the largest revenue, with average revenue."""
    agg = purchase_events(events).groupBy("traffic_source").agg(
        _money_sum("revenue").alias("_total"),
        F.avg(F.col("revenue").cast(MONEY)).alias("_avg"),
    )
    top = agg.orderBy(F.col("_total").desc(), F.col("traffic_source").asc_nulls_last()).limit(k)
    return top.select(
        "traffic_source",
        _round2(F.col("_total")).alias("total_rev"),
        _round2(F.col("_avg")).alias("avg_rev"),
    )


def revenue_by_day_source(events: DataFrame) -> DataFrame:
    """Daily purchases, buyers and revenue per traffic source, exact repeats removed."""
    p = distinct_rows(events).filter(F.col("ecommerce.purchase_revenue_in_usd").isNotNull())
    return (
        p.select(
            event_day(p).alias("day"), "traffic_source", "user_id",
            F.col("ecommerce.purchase_revenue_in_usd").cast(MONEY).alias("rev"),
        )
        .groupBy("day", "traffic_source")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("rev").alias("_rev"),
        )
        .select("day", "traffic_source", "purchases", "buyers", _round2(F.col("_rev")).alias("revenue"))
    )


def daily_active_users(events: DataFrame, rsd: float = 0.02, exact: bool = False) -> DataFrame:
    """Distinct users per UTC day, as an estimate (or exactly, for checking)."""
    users = F.count_distinct("user_id") if exact else distinct_estimate("user_id", rsd)
    return (
        events.select(event_day(events).alias("day"), "user_id")
        .groupBy("day").agg(users.alias("active_users"))
    )


def weekday_active_users(events: DataFrame, rsd: float = 0.02, exact: bool = False) -> DataFrame:
    """Average daily active users per weekday, labelled 1-Mon .. 7-Sun."""
    daily = daily_active_users(events, rsd, exact)
    return (
        daily.groupBy(weekday_label("day").alias("day_label"))
        .agg(F.avg("active_users").alias("avg_users"))
    )


def distinct_users_estimate(events: DataFrame) -> DataFrame:
    """Distinct users of the whole table at 5% and at 1% relative error."""
    return events.agg(
        distinct_estimate("user_id", 0.05).alias("users_default"),
        distinct_estimate("user_id", 0.01).alias("users_precise"),
    )


def event_time_parts(events: DataFrame) -> DataFrame:
    """Each event's time as a timestamp, formatted, and split into calendar parts."""
    ts = from_micros("event_timestamp")
    return events.select(
        "user_id", "event_timestamp", ts.alias("ts"),
        F.date_format(ts, "MMMM dd, yyyy").alias("date_string"),
        F.date_format(ts, "HH:mm:ss.SSSSSS").alias("time_string"),
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofweek(ts).alias("day_of_week"), F.weekofyear(ts).alias("week"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
    )


def purchases_by_state_city(events: DataFrame) -> DataFrame:
    """Events, purchased quantity and revenue per state and city as stored."""
    return (
        events.select(
            F.col("geo.state").alias("state"), F.col("geo.city").alias("city"),
            F.col("ecommerce.total_item_quantity").alias("q"),
            F.col("ecommerce.purchase_revenue_in_usd").cast(MONEY).alias("r"),
        )
        .groupBy("state", "city")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("q").alias("total_quantity"),
            F.sum("r").cast("double").alias("total_revenue"),
        )
    )


def events_for_source(spark, events: DataFrame, source: str = "email") -> DataFrame:
    """Events of one traffic source, bound as a SQL parameter (never spliced into text)."""
    return spark.sql(
        "SELECT user_id, event_name, event_timestamp FROM {events} WHERE traffic_source = :source",
        args={"source": source}, events=events,
    )


def events_with_email(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each event with its user's email.

    The busiest user's events stay one partition of the shuffle only until
    Spark's adaptive skew join splits them, at whatever size that is needed.
    """
    ev = events.select("user_id", "event_name", "event_timestamp")
    return ev.join(users.select("user_id", "email"), "user_id", "left").select(
        "user_id", "event_name", "event_timestamp", "email"
    )


def user_event_gaps(events: DataFrame) -> DataFrame:
    """Previous and next event time of the same user, and the gap to the previous one."""
    ev = distinct_rows(events, keep=["user_id", "event_name", "event_timestamp"])
    out = neighbours(ev, "user_id", ["event_timestamp", "event_name"],
                     {"event_timestamp": ("prev_timestamp", "next_timestamp")},
                     span=F.expr(f"event_timestamp div {DAY_MICROS}"))
    return out.select(
        "user_id", "event_name", "event_timestamp", "prev_timestamp", "next_timestamp",
        ((F.col("event_timestamp") - F.col("prev_timestamp")) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per order id."""
    return one_per_key(purchases, ["order_id"])


def coupon_revenue_by_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per product and coupon over distinct orders."""
    items = dedup_purchases(purchases).select("order_id", F.explode("items").alias("i"))
    agg = (
        items.select(
            "order_id", F.col("i.item_id").alias("item_id"), F.col("i.coupon").alias("coupon"),
            F.col("i.quantity").alias("q"), F.col("i.item_revenue_in_usd").cast(MONEY).alias("r"),
        )
        .groupBy("item_id", "coupon")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("q").alias("units"),
            F.sum("r").alias("_rev"),
        )
    )
    names = products.select("item_id", "name")
    return agg.join(names, "item_id", "left").select(
        "item_id", "name", "coupon", "orders", "units", _round2(F.col("_rev")).alias("revenue")
    )


def purchase_options(purchases: DataFrame) -> DataFrame:
    """Per buyer email, the sorted sets of sizes and qualities read from item names.

    Mattress names read "quality size Mattress", pillow names "size quality Pillow".
    """
    words = (
        purchases.filter(F.col("email").isNotNull())
        .select("email", F.explode("items").alias("i"))
        .select("email", F.split(F.col("i.item_name"), " ").alias("w"))
    )
    is_mattress = F.array_contains("w", "Mattress")
    is_pillow = F.array_contains("w", "Pillow")
    size = F.when(is_mattress, F.try_element_at("w", F.lit(2))).when(is_pillow, F.try_element_at("w", F.lit(1)))
    quality = F.when(is_mattress, F.try_element_at("w", F.lit(1))).when(is_pillow, F.try_element_at("w", F.lit(2)))
    return (
        words.filter(is_mattress | is_pillow)
        .select("email", size.alias("size"), quality.alias("quality"))
        .groupBy("email")
        .agg(
            F.sort_array(F.collect_set("size")).alias("size_options"),
            F.sort_array(F.collect_set("quality")).alias("quality_options"),
        )
    )


def user_conversion(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """For every known email, whether it ever appears on a purchase."""
    buyers = (
        purchases.filter(F.col("email").isNotNull()).select("email").distinct()
        .withColumn("_bought", F.lit(True))
    )
    # Users without an email cannot appear in the result; dropping them
    # before the join keeps their null keys from meeting in one task.
    u = users.filter(F.col("email").isNotNull()).select("user_id", "user_first_touch_timestamp", "email")
    return (
        u.join(buyers, "email", "full")
        .filter(F.col("email").isNotNull())
        .select(
            "email", "user_id", "user_first_touch_timestamp",
            F.coalesce(F.col("_bought"), F.lit(False)).alias("converted"),
        )
    )


def carts_by_user(events: DataFrame) -> DataFrame:
    """Per user, the sorted distinct item ids over all events' items.

    The item ids are de-duplicated per task before the shuffle, so a very
    active user sends at most one row per item per task.
    """
    return (
        events.select("user_id", F.explode("items.item_id").alias("item_id"))
        .filter(F.col("item_id").isNotNull())
        .distinct()
        .groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("cart"))
    )


def abandoned_carts(conversion: DataFrame, events: DataFrame) -> DataFrame:
    """Users who never bought, with the items they had in any event."""
    carts = carts_by_user(events)
    return (
        conversion.filter((~F.col("converted")) & F.col("user_id").isNotNull())
        .join(carts, "user_id", "inner")
        .select("email", "user_id", "user_first_touch_timestamp", "converted", "cart")
    )


def abandoned_items(carts: DataFrame) -> DataFrame:
    """Number of abandoned carts holding each item."""
    return (
        carts.select(F.explode("cart").alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("count"))
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns, one row per column.

    One aggregation pass computes every statistic; the result is then
    turned into rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


def items_bought_together(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that one order contains, with the orders of each and how much more often than by chance (lift).

    An order holds at most as many different items as the shop has products, so
    its pairs are few.
    """
    baskets = one_per_key(purchases, ["order_id"]).select(
        F.array_sort(F.array_distinct(F.filter("items.item_id", lambda i: i.isNotNull()))).alias("basket"))
    count = baskets.agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("basket").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.select("basket", F.explode("basket").alias("item_a")).select("item_a", F.explode("basket").alias("item_b"))
             .filter("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both")))
    names = products.select(F.col("item_id").alias("item"), "name")
    for side in ("a", "b"):
        known = single.join(names, "item", "left").select(F.col("item").alias(f"item_{side}"), F.col("name").alias(f"name_{side}"),
                                                          F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(known, f"item_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.crossJoin(F.broadcast(count)).select("item_a", "item_b", "name_a", "name_b", "orders_a", "orders_b", "orders_both",
                                                      (F.col("orders_both").cast("double") * F.col("n") / chance).alias("lift"))
