"""One order for each order id, in the stream and in its batch form, on made-up orders."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from lakeworks.plans import orders as plan
from lakeworks.sources.landed import name_below
from lakeworks.sources.store import FolderTable
from lakeworks.streaming import io
from lakeworks.streaming.orders import DATABASE, OrderStreams


def order(order_id, state, products=()):
    return json.dumps({"customerId": "c", "orderId": order_id, "products": list(products), "salesRepId": "r",
                       "shippingAddress": {"address": "x", "attention": None, "city": "y", "state": state, "zip": 501},
                       "submittedAt": "2025-01-01T01:33:20.000Z"})


FILES = {
    "orders/stream/0000.json": [order("a", "A1"), order("b", "B1"), order("a", "A2"), order(None, "N1"), order("old", "O9")],
    "orders/stream/0001.json": [order("b", "B2"), order("c", "C1"), order("c", "C2"), order(None, "N2"), order(None, "N2")],
}
WANTED = sorted([("a", "A1"), ("b", "B1"), ("c", "C1"), ("old", "O1"), (None, "N1"), (None, "N2"), (None, "N2")], key=repr)


def stored(table):
    return sorted(((r.order_id, r.shipping_address_state) for r in table.read().collect()), key=repr)


def test_stream_keeps_the_first_order_of_each_id(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    landed = spark.createDataFrame([("orders/stream/x.json", 1, order("old", "O1"))], "file_name string, line_no long, line string")
    held = plan.conform_stream_orders(plan.stream_order_lines(landed)).withColumn("ingest_file_name", F.lit("orders/2024/x.csv"))
    for per_trigger in (1, None):
        root = f"{tmp_path}/tables{per_trigger}"
        orders = FolderTable(spark, DATABASE, f"orders_{per_trigger}".lower(), root, ["submitted_yyyy_mm"])
        orders.append(held)
        streams = OrderStreams(spark, root, orders, FolderTable(spark, DATABASE, "unused", root))
        landing = f"{tmp_path}/orders/stream"
        io.run_to_end(streams.start_orders(landing, name_below(str(tmp_path)), files_per_trigger=per_trigger))
        assert stored(orders) == WANTED
        # Another checkpoint replays every file.
        io.run_to_end(streams.start_orders(landing, name_below(str(tmp_path)), name="again", files_per_trigger=per_trigger))
        assert stored(orders) == WANTED


def test_batch_form_keeps_the_first_order_of_each_id(spark):
    rows = [(f, n, line) for f, lines in FILES.items() for n, line in enumerate(lines, 1)]
    landed = spark.createDataFrame(rows[::-1], "file_name string, line_no long, line string").repartition(3)
    old = spark.createDataFrame([("orders/stream/x.json", 1, order("old", "O1"))], landed.schema)
    facts = plan.conform_stream_orders(plan.stream_order_lines(old))
    table = plan.orders_table(facts, plan.stream_order_lines(landed))
    assert sorted(((r.order_id, r.shipping_address_state) for r in table.collect()), key=repr) == WANTED


def test_table_is_written_once_for_all_files_that_landed(spark, tmp_path):
    landing = tmp_path / "orders" / "stream"
    landing.mkdir(parents=True)
    orders = FolderTable(spark, DATABASE, "orders_once", f"{tmp_path}/tables", ["submitted_yyyy_mm"])
    held = plan.stream_order_lines(spark.createDataFrame([("orders/stream/x.json", 1, order("old", "O"))], "file_name string, line_no long, line string"))
    orders.append(plan.conform_stream_orders(held))
    streams = OrderStreams(spark, f"{tmp_path}/tables", orders, FolderTable(spark, DATABASE, "unused", f"{tmp_path}/tables"))
    for run, ids in enumerate([("a", "b", "c"), ("d", "b", "e")]):
        for k in ids:
            (landing / f"{run}-{k}.json").write_text(order(k, f"{k}{run}"))
        io.run_to_end(streams.start_orders(str(landing), name_below(str(tmp_path))))
        assert len(list((tmp_path / "tables" / "orders_once").glob("v*/*/*.parquet"))) == run + 2
    assert stored(orders) == [("a", "a0"), ("b", "b0"), ("c", "c0"), ("d", "d1"), ("e", "e1"), ("old", "O")]
    assert streams.audit().count() == 6


def test_audit_counts_lines_that_were_read_once(spark, tmp_path, monkeypatch):
    landing = tmp_path / "orders" / "stream"
    landing.mkdir(parents=True)
    for k, ids in enumerate(["abc", "", "ad"]):
        (landing / f"{k}.json").write_text("\n".join(order(i, "S") for i in ids))
        os.utime(landing / f"{k}.json", (1_700_000_000 + k,) * 2)
    orders = FolderTable(spark, DATABASE, "orders_audited", f"{tmp_path}/tables", ["submitted_yyyy_mm"])
    held = plan.stream_order_lines(spark.createDataFrame([("orders/stream/x.json", 1, order("old", "O"))], "file_name string, line_no long, line string"))
    orders.append(plan.conform_stream_orders(held))
    streams = OrderStreams(spark, f"{tmp_path}/tables", orders, FolderTable(spark, DATABASE, "unused", f"{tmp_path}/tables"))
    run, read = io.run_to_end, []

    def run_and_count(query):
        run(query)
        read.append(sum(p.numInputRows for p in query.recentProgress))

    monkeypatch.setattr(io, "run_to_end", run_and_count)
    run(streams.start_orders(str(landing), name_below(str(tmp_path))))
    assert sorted(tuple(r) for r in streams.audit().select("batch_id", "files", "rows").collect()) == [(0, 1, 3), (1, 0, 0), (2, 1, 2)]
    assert read == [5]


def test_line_items_of_all_landed_files_are_written_once(spark, tmp_path):
    landing = tmp_path / "orders" / "stream"
    landing.mkdir(parents=True)
    product = {"productId": "p", "quantity": 2, "soldPrice": 1.005}
    for k in "abc":
        (landing / f"{k}.json").write_text(order(k, "S", [product, product]))
    items = FolderTable(spark, DATABASE, "items_once", f"{tmp_path}/tables")
    streams = OrderStreams(spark, f"{tmp_path}/tables", FolderTable(spark, DATABASE, "unused", f"{tmp_path}/tables"), items)
    appended, append = [], items.append
    items.append = lambda rows: (appended.append(1), append(rows))
    for name in ("items", "items_again"):
        io.run_to_end(streams.start_line_items(str(landing), name_below(str(tmp_path)), name=name))
        assert sorted(r.order_id for r in items.read().collect()) == list("aabbcc")
    assert len(appended) == 2
