"""Order-processing jobs over order_landing (landed order files) and product_xml.

Batch layouts are unified into one raw table, typed into a star schema
(sales reps, orders, line items, products) saved as catalog tables, and
queried. Streamed JSON orders are conformed with the same code; here they
are read in batch form from the landed lines, which equals the stream's
final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from lakeworks.functions.time import from_seconds
from lakeworks.operators import quality
from lakeworks.plans import orders as plan
from lakeworks.session import run_folder, use_utc
from lakeworks.sources.sinks import register_table, write_parquet
from lakeworks.tables import load

DATABASE = "lakeworks_orders"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "order_landing")


def unify_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each layout's rows to one raw table (never rewriting the union) and read it back."""
    lines = _lines(spark, tables_dir)
    path = f"{run_folder(spark, 'unify_order_batches')}/orders_raw"
    clock = F.lit(spark.range(1).select(F.current_timestamp()).first()[0]).cast("timestamp")
    for layout in plan.LAYOUTS:
        write_parquet(plan.unify_layout(lines, layout, clock), path, mode="append")
    return spark.read.parquet(path)


def _unified(spark, tables_dir):
    return plan.unify_all(_lines(spark, tables_dir))


def check_string_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.string_hygiene(plan.all_raw_fields(_lines(spark, tables_dir)), plan.ORDER_FIELDS)


# Allowed text lengths of the unified order fields.
VALUE_LENGTH_RULES = {
    "submitted_at": [10], "order_id": [36], "customer_id": [36], "sales_rep_id": [36],
    "product_id": [36], "sales_rep_ssn": [9, 11], "sales_rep_state": [2],
    "sales_rep_zip": [5], "shipping_address_zip": [5],
}


def check_value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.length_rules(_unified(spark, tables_dir), VALUE_LENGTH_RULES)


# The orders table as its readers expect it.
EXPECTED_ORDER_SCHEMA = [
    ("submitted_at", TimestampType()), ("submitted_yyyy_mm", StringType()), ("order_id", StringType()),
    ("customer_id", StringType()), ("sales_rep_id", StringType()),
    ("shipping_address_attention", StringType()), ("shipping_address_address", StringType()),
    ("shipping_address_city", StringType()), ("shipping_address_state", StringType()),
    ("shipping_address_zip", IntegerType()),
]


def check_column_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_contract(plan.order_facts(_unified(spark, tables_dir)), EXPECTED_ORDER_SCHEMA)


def check_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per submission year and how many did not come from that year's folder.

    The rows are ingested first; the run fails if a stored ingest time is not on the run date.
    """
    unified = unify_order_batches(spark, tables_dir)
    off = quality.ingested_on(unified, F.current_date()).first()[0]
    if off:
        raise ValueError(f"{off} rows were not ingested on the run date")
    year = F.year(from_seconds(F.col("submitted_at").try_cast("bigint"))).cast("int")
    return quality.year_lineage(unified, year)


def _save(spark, df, job, table, partition_by=None):
    path = f"{run_folder(spark, job)}/{table}"
    write_parquet(df, path, mode="overwrite", partition_by=partition_by)
    register_table(spark, DATABASE, table, path, partition_by, df.schema)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def extract_rep_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _save(spark, plan.rep_dimension(_unified(spark, tables_dir)), "extract_rep_dimension", "sales_reps")


def extract_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _save(spark, plan.order_facts(_unified(spark, tables_dir)), "extract_order_facts", "orders",
                 ["submitted_yyyy_mm"])


def extract_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _save(spark, plan.line_items(_unified(spark, tables_dir)), "extract_line_items", "line_items")


def load_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    xml = load(spark, tables_dir, "product_xml")
    return _save(spark, plan.product_catalog(xml), "load_product_catalog", "products")


def _written_unified(spark, tables_dir, job, more_lines=None):
    """The unified batch rows written once to the run folder and read back, so the
    several extracts built from them parse the landed lines only once."""
    path = f"{run_folder(spark, job)}/orders_raw"
    write_parquet(_unified(spark, tables_dir), path, mode="overwrite")
    if more_lines is not None:
        write_parquet(plan.unify_all(more_lines), path)
    return spark.read.parquet(path)


def _star(spark, tables_dir, job="order_star", late=False):
    """Line items, orders, reps and products; with ``late`` also from order files that arrived late."""
    lines = _lines(spark, tables_dir)
    unified = _written_unified(spark, tables_dir, job, load(spark, tables_dir, "late_order_landing") if late else None)
    streamed = plan.stream_order_lines(lines)
    orders = plan.orders_table(plan.order_facts(unified), streamed)
    items = plan.line_items(unified).unionByName(plan.conform_stream_line_items(streamed))
    reps = plan.rep_dimension(unified)
    products = plan.product_catalog(load(spark, tables_dir, "product_xml"))
    return items, orders, reps, products


def orders_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    facts = plan.order_facts(plan.unify_all(lines))
    return plan.orders_by_state(plan.orders_table(facts, plan.stream_order_lines(lines)))


def top_rep_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_rep_by_profit(*_star(spark, tables_dir, "top_rep_by_profit"))


def sale_price_stats(spark: SparkSession, tables_dir: str, color: str = "green", state: str = "NC") -> DataFrame:
    return plan.sale_price_stats(*_star(spark, tables_dir, "sale_price_stats"), color=color, state=state)


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month and shipping state with subtotals, late order files included."""
    items, orders, _, _ = _star(spark, tables_dir, "monthly_sales_report", late=True)
    return plan.monthly_sales(items, orders)


def check_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product adjustments out of bounds, and orders and line items whose rep, order or product is missing."""
    items, orders, reps, products = _star(spark, tables_dir, "check_star_schema", late=True)
    return quality.rule_report(
        quality.within(products, {"products.color_adj": (1.0, 1.1), "products.size_adj": (0.9, 1.0)}),
        quality.refers_to("orders.sales_rep_id", orders, reps),
        quality.refers_to("line_items.order_id", items, orders),
        quality.refers_to("line_items.product_id", items, products))


def convert_orders_to_parquet(spark: SparkSession, tables_dir: str, low: str = "2023-03-31",
                              high: str = "2023-06-30") -> DataFrame:
    """Copy tab-separated order rows submitted in (low, high] to Parquet and read them back."""
    tab = plan.unify_layout(_lines(spark, tables_dir), "tab").select(*plan.ORDER_FIELDS)
    path = f"{run_folder(spark, 'convert_orders_to_parquet')}/orders_2023"
    write_parquet(plan.submitted_between(tab, low, high), path, mode="overwrite")
    return spark.read.parquet(path)


def rewrite_orders_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the orders table by one with a text zip, partitioned by shipping state.

    The new table is written to a new folder and the catalog entry is then
    pointed at it, so readers see the old or the new table, never a mix.
    """
    facts = extract_order_facts(spark, tables_dir)
    new = plan.with_text_zip(facts)
    path = f"{run_folder(spark, 'rewrite_orders_by_state')}/orders"
    write_parquet(new, path, mode="overwrite", partition_by=["shipping_address_state"])
    register_table(spark, DATABASE, "orders", path, ["shipping_address_state"], new.schema)
    return spark.table(f"{DATABASE}.orders").select(*facts.columns)
