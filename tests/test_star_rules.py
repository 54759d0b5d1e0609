"""Bounds and references of the star schema, and comparison of keyed tables."""

from __future__ import annotations

from lakeworks.jobs import orders as jobs
from lakeworks.operators import quality
from tests.conftest import rows_of_spark


def test_rules_count_rows_and_skip_nulls(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.1, "a"), (1.2, "b"), (0.99, "b"), (None, None), (1.2, "b")], "adj double, ref string")
    known = spark.createDataFrame([("a",), ("a",), (None,)], "ref string")
    got = quality.rule_report(quality.within(df, {"t.adj": (1.0, 1.1)}), quality.refers_to("t.ref", df, known),
                              quality.refers_to("t.ref", df, df), quality.refers_to("t.ref", df.filter("adj > 9"), known))
    assert [tuple(r) for r in got.collect()] == [("t.adj", 5, 3, False), ("t.ref", 5, 3, False), ("t.ref", 5, 0, True), ("t.ref", 0, 0, True)]


def test_check_star_schema(spark, sf_dir):
    items, orders, reps, products = (t.collect() for t in jobs._star(spark, sf_dir, "test_star_rules", late=True))

    def refers(rows, known, column):
        values, known = [r[column] for r in rows if r[column] is not None], {r[column] for r in known}
        return len(values), sum(v not in known for v in values)

    def bounds(column, low, high):
        values = [r[column] for r in products if r[column] is not None]
        return len(values), sum(not low <= v <= high for v in values)

    want = {"products.color_adj": bounds("color_adj", 1.0, 1.1), "products.size_adj": bounds("size_adj", 0.9, 1.0),
            "orders.sales_rep_id": refers(orders, reps, "sales_rep_id"), "line_items.order_id": refers(items, orders, "order_id"),
            "line_items.product_id": refers(items, products, "product_id")}
    got = rows_of_spark(jobs.check_star_schema(spark, sf_dir))
    assert got == sorted((k, n, bad, bad == 0) for k, (n, bad) in want.items())


def test_keyed_difference(spark):
    before = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, 4.0), (5, None)], "k int, v double")
    after = spark.createDataFrame([(1, 1.009), (2, 2.02), (3, 3.0), (5, None), (6, 6.0), (7, None)], "k int, v double")
    got = quality.keyed_difference(before, after, ["k"], "v", 0.01)
    assert rows_of_spark(got) == [(2, 2.0, 2.02), (3, None, 3.0), (4, 4.0, None), (6, None, 6.0)]
