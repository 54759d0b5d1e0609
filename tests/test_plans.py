"""Plan checks: filters and column pruning reach the Parquet scan, partitions are pruned."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from lakeworks.jobs import shop, steps
from lakeworks.plans import orders
from lakeworks.tables import load


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_purchase_events_prunes_and_pushes(spark, sf_dir):
    text = plan_text(shop.purchase_events(spark, sf_dir))
    scan = text[text.index("Scan parquet"):]
    assert "IsNotNull(ecommerce.purchase_revenue_in_usd)" in scan
    schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "items" not in schema and "geo" not in schema and "device" not in schema


def test_source_parameter_is_pushed(spark, sf_dir):
    text = plan_text(shop.events_for_source(spark, sf_dir, "email"))
    assert "EqualTo(traffic_source,email)" in text


def test_folder_of_landed_files_is_pushed(spark, sf_dir):
    text = plan_text(orders.unify_layout(load(spark, sf_dir, "order_landing"), "tab"))
    assert "StringStartsWith(file_name,orders/2023/)" in text


def test_event_date_filter_prunes_partitions(spark, sf_dir):
    silver = steps.steps_batch_medallion(spark, sf_dir)
    day = silver.select(F.min("p_eventdate")).first()[0]
    text = plan_text(silver.filter(F.col("p_eventdate") == F.lit(day)))
    assert "PartitionFilters: [isnotnull(p_eventdate" in text
    assert "WholeStageCodegen" in text or "codegen id" in text


def shuffle_keys(text: str) -> list[str]:
    return re.findall(r"hashpartitioning\((.*?)\)", text)


def test_gaps_do_not_shuffle_whole_events(spark, sf_dir):
    text = plan_text(shop.user_event_gaps(spark, sf_dir))
    dealt_by = shuffle_keys(text)
    assert dealt_by and not any(name in keys for keys in dealt_by for name in ("device", "geo", "items", "ecommerce"))
    assert "_tie" not in text  # tied events are equal in all columns that are left
