"""Order processing: landed order batches -> unified raw table -> star schema -> answers.

Order gateways land three layouts per year (fixed-width ``.txt`` in 2022,
tab-separated ``.tsv`` in 2023, comma-separated ``.csv`` with camelCase
headers in 2024) and a stream of nested JSON orders. All are brought to
one all-string table with file lineage, then typed into sales reps,
orders, line items and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeworks.functions.time import from_seconds
from lakeworks.operators.dedup import one_per_key_by
from lakeworks.sources.landed import (clean_fields, cut_fixed_width, parse_json_lines,
                                      split_quoted_csv, split_tabbed)
from lakeworks.sources.xml import parse_xml_elements

# The 19 order fields, in file order.
ORDER_FIELDS = [
    "submitted_at", "order_id", "customer_id", "sales_rep_id", "sales_rep_ssn",
    "sales_rep_first_name", "sales_rep_last_name", "sales_rep_address", "sales_rep_city",
    "sales_rep_state", "sales_rep_zip", "shipping_address_attention", "shipping_address_address",
    "shipping_address_city", "shipping_address_state", "shipping_address_zip", "product_id",
    "product_quantity", "product_sold_price",
]

# Fixed-width layout of the 2022 files: (field, 1-based start, length).
FIXED_WIDTH_LAYOUT = [
    ("submitted_at", 1, 15), ("order_id", 16, 40), ("customer_id", 56, 40),
    ("sales_rep_id", 96, 40), ("sales_rep_ssn", 136, 15), ("sales_rep_first_name", 151, 15),
    ("sales_rep_last_name", 166, 15), ("sales_rep_address", 181, 40), ("sales_rep_city", 221, 20),
    ("sales_rep_state", 241, 2), ("sales_rep_zip", 243, 5), ("shipping_address_attention", 248, 30),
    ("shipping_address_address", 278, 40), ("shipping_address_city", 318, 20),
    ("shipping_address_state", 338, 2), ("shipping_address_zip", 340, 5), ("product_id", 345, 40),
    ("product_quantity", 385, 5), ("product_sold_price", 390, 20),
]

# Which files hold which layout: folder and name ending.
FIXED_WIDTH_FILES = ("orders/2022/", ".txt")
TAB_FILES = ("orders/2023/", ".tsv")
COMMA_FILES = ("orders/2024/", ".csv")
STREAM_FILES = ("orders/stream/", ".json")

LINEAGE = ["ingest_file_name", "ingested_at"]


# First field of the header line of each header layout.
HEADER_FIRST_FIELD = {"tab": "submitted_at\t", "comma": "submittedAt,"}


def in_files(files: tuple[str, str], column: str = "file_name") -> Column:
    """Whether a row comes from these files; the Parquet reader can skip row groups by it."""
    folder, ending = files
    return F.col(column).startswith(folder) & F.col(column).endswith(ending)


def _data_lines(lines: DataFrame, files: tuple[str, str], header: str | None) -> DataFrame:
    """Lines of the matching files without their header: the first line when
    positions are known, else the line that starts like the header."""
    sel = lines.filter(in_files(files))
    if header is None:
        return sel
    if "line_no" in lines.columns:
        return sel.filter(F.col("line_no") != 1)
    return sel.filter(~F.col("line").startswith(HEADER_FIRST_FIELD[header]))


def raw_fields(lines: DataFrame, layout: str) -> DataFrame:
    """The 19 untrimmed fields of one layout's data lines, with ``file_name``.

    ``layout`` is ``fixed``, ``tab`` or ``comma``; header lines are dropped.
    """
    keep = ["file_name"]
    if layout == "fixed":
        return cut_fixed_width(_data_lines(lines, FIXED_WIDTH_FILES, None), FIXED_WIDTH_LAYOUT, keep=keep)
    if layout == "tab":
        return split_tabbed(_data_lines(lines, TAB_FILES, "tab"), ORDER_FIELDS, keep=keep)
    if layout == "comma":
        return split_quoted_csv(_data_lines(lines, COMMA_FILES, "comma"), ORDER_FIELDS, keep=keep)
    raise ValueError(f"unknown layout {layout!r}")


def unify_layout(lines: DataFrame, layout: str, clock: Column | None = None) -> DataFrame:
    """One layout's rows as the unified all-string schema with lineage."""
    raw = raw_fields(lines, layout)
    clean = clean_fields(raw, ORDER_FIELDS)
    return clean.select(
        *ORDER_FIELDS,
        F.col("file_name").alias("ingest_file_name"),
        (clock if clock is not None else F.current_timestamp()).alias("ingested_at"),
    )


LAYOUTS = ["fixed", "tab", "comma"]


def all_raw_fields(lines: DataFrame) -> DataFrame:
    out = None
    for layout in LAYOUTS:
        part = raw_fields(lines, layout)
        out = part if out is None else out.unionByName(part)
    return out


def unify_all(lines: DataFrame, clock: Column | None = None) -> DataFrame:
    out = None
    for layout in LAYOUTS:
        part = unify_layout(lines, layout, clock)
        out = part if out is None else out.unionByName(part)
    return out


def rep_dimension(unified: DataFrame) -> DataFrame:
    """One typed row per sales rep, flagging reps who ever sent a hyphenated SSN."""
    reps = unified.filter(F.col("sales_rep_id").isNotNull())
    text_cols = ["sales_rep_first_name", "sales_rep_last_name", "sales_rep_address",
                 "sales_rep_city", "sales_rep_state"]
    agg = reps.groupBy("sales_rep_id").agg(
        F.max(F.regexp_replace("sales_rep_ssn", "-", "")).alias("_ssn"),
        *[F.max(c).alias(c) for c in text_cols],
        F.max("sales_rep_zip").alias("_zip"),
        F.bool_or(F.coalesce(F.col("sales_rep_ssn").contains("-"), F.lit(False))).alias("_error_ssn_format"),
    )
    return agg.select(
        "sales_rep_id", F.col("_ssn").try_cast("bigint").alias("sales_rep_ssn"), *text_cols,
        F.col("_zip").try_cast("int").alias("sales_rep_zip"), "_error_ssn_format",
    )


ORDER_COLUMNS = [
    "submitted_at", "submitted_yyyy_mm", "order_id", "customer_id", "sales_rep_id",
    "shipping_address_attention", "shipping_address_address", "shipping_address_city",
    "shipping_address_state", "shipping_address_zip",
]


def order_facts(unified: DataFrame, lineage: bool = False) -> DataFrame:
    """One typed row per order; each field takes its largest non-null text among the order's rows.

    With ``lineage`` the largest source file name is kept as ``ingest_file_name``.
    """
    text_cols = ["customer_id", "sales_rep_id", "shipping_address_attention", "shipping_address_address",
                 "shipping_address_city", "shipping_address_state"]
    extra = [F.max("ingest_file_name").alias("ingest_file_name")] if lineage else []
    agg = unified.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("submitted_at").alias("_sub"), *[F.max(c).alias(c) for c in text_cols],
        F.max("shipping_address_zip").alias("_zip"), *extra,
    )
    ts = from_seconds(F.col("_sub").try_cast("bigint"))
    return agg.select(
        ts.alias("submitted_at"), F.date_format(ts, "yyyy-MM").alias("submitted_yyyy_mm"),
        "order_id", *text_cols, F.col("_zip").try_cast("int").alias("shipping_address_zip"),
        *(["ingest_file_name"] if lineage else []),
    )


def line_items(unified: DataFrame) -> DataFrame:
    """Typed line items; the sold price becomes decimal(10,2), rounded half-up."""
    return unified.select(
        "order_id", "product_id",
        F.col("product_quantity").try_cast("int").alias("product_quantity"),
        F.col("product_sold_price").try_cast("decimal(10,2)").alias("product_sold_price"),
        "ingest_file_name",
    )


PRODUCT_XML_SCHEMA = (
    "_product_id string, _base_price double, _color_adj double, _size_adj double, color string, "
    "model_name string, model_number string, price struct<usd:double>, size string"
)


def product_catalog(xml_lines: DataFrame) -> DataFrame:
    """Products from the XML catalogue; products without a price are dropped."""
    p = parse_xml_elements(xml_lines, "product", PRODUCT_XML_SCHEMA)
    return p.filter(F.col("price.usd").isNotNull()).select(
        F.col("_product_id").alias("product_id"), "color", "model_name", "model_number",
        F.col("_base_price").alias("base_price"), F.col("_color_adj").alias("color_adj"),
        F.col("_size_adj").alias("size_adj"), F.col("price.usd").alias("price"), "size",
    )


# Declared schema of a streamed order (one JSON object per line).
ORDER_JSON_SCHEMA = StructType([
    StructField("customerId", StringType()),
    StructField("orderId", StringType()),
    StructField("products", ArrayType(StructType([
        StructField("productId", StringType()),
        StructField("quantity", LongType()),
        # Read as written, so the two-place rounding is half-up on the digits.
        StructField("soldPrice", StringType()),
    ]))),
    StructField("salesRepId", StringType()),
    StructField("shippingAddress", StructType([
        StructField("address", StringType()),
        StructField("attention", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", LongType()),
    ])),
    StructField("submittedAt", StringType()),
])


def conform_stream_orders(orders: DataFrame, file_col: str = "ingest_file_name") -> DataFrame:
    """Streamed JSON orders in the orders table's shape, with their file as lineage."""
    ts = F.try_to_timestamp(F.col("submittedAt"))
    att = F.col("shippingAddress.attention")
    return orders.select(
        ts.alias("submitted_at"), F.date_format(ts, "yyyy-MM").alias("submitted_yyyy_mm"),
        F.col("orderId").alias("order_id"), F.col("customerId").alias("customer_id"),
        F.col("salesRepId").alias("sales_rep_id"),
        F.when(att == "", None).otherwise(att).alias("shipping_address_attention"),
        F.col("shippingAddress.address").alias("shipping_address_address"),
        F.col("shippingAddress.city").alias("shipping_address_city"),
        F.col("shippingAddress.state").alias("shipping_address_state"),
        F.col("shippingAddress.zip").try_cast("int").alias("shipping_address_zip"),
        F.col(file_col).alias("ingest_file_name"),
    )


def conform_stream_line_items(orders: DataFrame, file_col: str = "ingest_file_name") -> DataFrame:
    """One line item per product of each streamed order."""
    return orders.select(
        F.col("orderId").alias("order_id"), F.explode("products").alias("p"), F.col(file_col).alias("_f")
    ).select(
        "order_id", F.col("p.productId").alias("product_id"),
        F.col("p.quantity").try_cast("int").alias("product_quantity"),
        F.col("p.soldPrice").try_cast("decimal(10,2)").alias("product_sold_price"),
        F.col("_f").alias("ingest_file_name"),
    )


def stream_order_lines(lines: DataFrame) -> DataFrame:
    """Landed JSON order lines parsed with the declared schema (batch form of the stream)."""
    return parse_json_lines(
        lines.filter(in_files(STREAM_FILES)).withColumnRenamed("file_name", "ingest_file_name"),
        ORDER_JSON_SCHEMA, keep=["ingest_file_name", "line_no"],
    )


def first_lines(orders: DataFrame, arrival: Column) -> DataFrame:
    """Of parsed JSON orders with one id the first to arrive; orders without an id all stay."""
    firsts = one_per_key_by(orders.filter("orderId is not null"), ["orderId"], arrival, largest=False)
    return firsts.unionByName(orders.filter("orderId is null"))


def orders_table(facts: DataFrame, streamed_lines: DataFrame) -> DataFrame:
    """Batch orders plus the first line of each streamed order whose id the batch does not hold."""
    streamed = conform_stream_orders(first_lines(streamed_lines, F.struct("ingest_file_name", "line_no")))
    new = streamed.join(facts.select("order_id"), "order_id", "left_anti")
    return facts.select(*ORDER_COLUMNS).unionByName(new.select(*ORDER_COLUMNS))


def orders_by_state(orders: DataFrame) -> DataFrame:
    """Orders per shipping state, most first."""
    return (
        orders.groupBy("shipping_address_state").agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("shipping_address_state").asc_nulls_first())
    )


def monthly_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and shipping state, per month, and in total, each with the month before.

    Line items are summed by order first, so orders are counted once and the
    subtotals are built from one small row for each order.
    """
    sold = items.groupBy("order_id").agg(F.sum("product_quantity").alias("units"),
                                         F.sum(F.col("product_quantity") * F.col("product_sold_price")).alias("revenue"))
    month, state = "submitted_yyyy_mm", "shipping_address_state"
    report = sold.join(orders.select("order_id", month, state), "order_id").rollup(month, state).agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    report = report.withColumn("level", F.when(F.col("_level") == 0, "state").when(F.col("_level") == 1, "month").otherwise("total"))
    following = F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), "yyyy-MM")
    before = report.select(F.col("level").alias("_l"), following.alias("_m"), F.col(state).alias("_s"), F.col("revenue").alias("previous_revenue"))
    same = (F.col("level") == F.col("_l")) & (F.col(month) == F.col("_m")) & F.col(state).eqNullSafe(F.col("_s"))
    return report.join(before, same, "left").select("level", month, state, "order_count", "units", "revenue", "previous_revenue")


def rep_profit(items: DataFrame, orders: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Profit over list price per sales rep: sum of (sold - list price) * quantity, exactly."""
    price = F.col("price").cast("decimal(10,2)")
    lines = (
        items.select("order_id", "product_id", "product_quantity", "product_sold_price")
        .join(orders.select("order_id", "sales_rep_id"), "order_id")
        .join(products.select("product_id", price.alias("list_price")), "product_id")
        .join(reps.select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name"), "sales_rep_id")
    )
    profit = (F.col("product_sold_price") - F.col("list_price")) * F.col("product_quantity")
    return lines.groupBy("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name").agg(
        F.sum(profit).cast("decimal(38,2)").alias("profit")
    )


def top_rep_by_profit(items: DataFrame, orders: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    return rep_profit(items, orders, reps, products).orderBy(
        F.col("profit").desc_nulls_last(), F.col("sales_rep_id").asc()
    ).limit(1)


def joined_star(items: DataFrame, orders: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Every line item that finds its order, the order's rep and its product; repeated ones are kept."""
    return (
        items.join(orders.select("order_id", "submitted_at", "customer_id", "sales_rep_id", "shipping_address_state"), "order_id")
        .join(reps.select("sales_rep_id", "_error_ssn_format"), "sales_rep_id")
        .join(products.select("product_id", "color", "price"), "product_id")
        .select("order_id", "submitted_at", "customer_id", "sales_rep_id", "_error_ssn_format", "shipping_address_state",
                "product_id", "color", "price", "product_quantity", "product_sold_price")
    )


def sale_price_stats(items: DataFrame, orders: DataFrame, reps: DataFrame, products: DataFrame,
                     color: str, state: str) -> DataFrame:
    """Average, minimum and maximum sold price of one colour shipped to one state by flagged reps."""
    lines = (
        items.select("order_id", "product_id", "product_sold_price")
        .join(orders.filter(F.col("shipping_address_state") == state).select("order_id", "sales_rep_id"), "order_id")
        .join(products.filter(F.col("color") == color).select("product_id"), "product_id")
        .join(reps.filter(F.col("_error_ssn_format")).select("sales_rep_id"), "sales_rep_id")
    )
    return lines.agg(
        F.avg("product_sold_price").cast("decimal(12,2)").alias("avg_price"),
        F.min("product_sold_price").alias("min_price"),
        F.max("product_sold_price").alias("max_price"),
    )


def with_text_zip(orders: DataFrame) -> DataFrame:
    """The zip code as five-character text, left-padded with zeros."""
    s = F.col("shipping_address_zip").cast("string")
    return orders.withColumn(
        "shipping_address_zip", F.when(F.length(s) >= 5, s).otherwise(F.lpad(s, 5, "0"))
    )


def submitted_between(raw: DataFrame, low: str, high: str) -> DataFrame:
    """Rows whose UTC submission date lies in (low, high]."""
    d = F.to_date(from_seconds(F.col("submitted_at").try_cast("bigint")))
    return raw.filter((d > F.lit(low).cast("date")) & (d <= F.lit(high).cast("date")))
