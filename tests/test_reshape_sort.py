"""Flattening nested events and the sorted event export."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from lakeworks.jobs import shop as jobs
from lakeworks.operators.reshape import flatten
from tests.conftest import assert_same_rows


def test_flatten_matches_sql(spark, duck, sf_dir):
    df = jobs.flatten_shop_events(spark, sf_dir)
    assert df.columns[:4] == ["device", "purchase_revenue_in_usd", "total_item_quantity", "unique_items"]
    assert_same_rows(df, duck, jobs.FLATTEN_SHOP_EVENTS_SQL)


def test_flatten_null_and_empty_lists_and_collisions(spark):
    # Made-up nested rows.
    df = spark.createDataFrame(
        [(1, None, None), (2, [], {"id": "x"}), (3, [{"id": "a", "q": 1}, {"id": None, "q": 2}], None)],
        "k int, items array<struct<id:string,q:int>>, meta struct<id:string>")
    with pytest.raises(ValueError):
        flatten(df)
    got = [tuple(r) for r in flatten(df, path_names=True).orderBy("k").collect()]
    assert got == [(1, None, None, None), (2, [], [], "x"), (3, ["a", None], [1, 2], None)]


def test_sort_events_order_and_files(spark, duck, sf_dir):
    df = jobs.sort_events(spark, sf_dir)
    got = [tuple(r) for r in df.collect()]
    want = duck.execute(jobs.SORT_EVENTS_SQL).fetchall()
    assert [tuple(r[:4]) for r in got] == [tuple(r[:4]) for r in want]
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "").replace("file:", "")
    rows = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        t = pq.read_table(f)
        rows += list(zip(*[t.column(c).to_pylist() for c in ["device", "user_first_touch_timestamp",
                                                              "event_timestamp", "user_id"]]))
    assert rows == [tuple(r[:4]) for r in want]
