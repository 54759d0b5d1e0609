"""Monthly sales, products bought together, and exports of a wearer's data against independent computations."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from lakeworks.jobs import orders, shop, subjects
from tests.conftest import assert_same_rows, rows_of_spark


def test_items_bought_together(spark, duck, sf_dir):
    assert_same_rows(shop.items_bought_together(spark, sf_dir), duck, shop.ITEMS_BOUGHT_TOGETHER_SQL)


def test_monthly_sales_report(spark, sf_dir):
    items, found, _, _ = (t.collect() if k < 2 else t for k, t in enumerate(orders._star(spark, sf_dir, "test_sales", late=True)))
    place = {o.order_id: (o.submitted_yyyy_mm, o.shipping_address_state) for o in found if o.order_id is not None}
    groups = defaultdict(list)
    for i in items:
        if i.order_id in place:
            month, state = place[i.order_id]
            for key in (("state", month, state), ("month", month, None), ("total", None, None)):
                groups[key].append(i)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    def before(month):
        return month and (dt.date.fromisoformat(month + "-01") - dt.timedelta(days=1)).strftime("%Y-%m")

    revenue = {k: total(i.product_quantity * i.product_sold_price if None not in (i.product_quantity, i.product_sold_price) else None
                        for i in rows) for k, rows in groups.items()}
    want = [(*k, len({i.order_id for i in rows}), total(i.product_quantity for i in rows), revenue[k],
             revenue.get((k[0], before(k[1]), k[2])) if k[1] else None) for k, rows in groups.items()]
    got = orders.monthly_sales_report(spark, sf_dir)
    assert rows_of_spark(got) == sorted((tuple(float(v) if type(v).__name__ == "Decimal" else v for v in r) for r in want), key=repr)


def test_export_subject_data(spark, duck, sf_dir):
    read = lambda sql: duck.execute(sql).fetchall()
    owners = defaultdict(lambda: (set(), set()))
    for k, table in enumerate(("step_lines", "heart_lines")):
        for (value,) in read(f"SELECT value FROM {table}"):
            try:
                owners[str(json.loads(value)["device_id"]).lower()][k].add(value)
            except ValueError:
                continue
    asked = dict(read("SELECT lower(user_id), min(requested_at) FROM erasure_requests GROUP BY 1"))
    want = []
    for user, name, address, phone, device in read("SELECT user_id, name, address, phone_number, device_id FROM wearers"):
        if user.lower() in asked:
            own = (owners[str(device)], owners[user.lower()])
            want.append((user, asked[user.lower()].replace(tzinfo=None), name, address, phone, device, *(tuple(sorted(own[0][k] | own[1][k])) for k in (0, 1))))
    assert rows_of_spark(subjects.export_subject_data(spark, sf_dir)) == sorted(want, key=repr)
