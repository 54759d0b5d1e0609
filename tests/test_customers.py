"""Address history of customers against a plain walk through their orders. All orders here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from lakeworks.jobs.customers import AddressHistory, customer_address_history
from lakeworks.plans import orders as plan
from lakeworks.session import use_utc
from lakeworks.tables import load

START = 1_700_000_000


def made_up_orders(count: int) -> list[dict]:
    rng = random.Random(3)
    busy = ["busy"] * 6 + [f"c{k}" for k in range(5)]
    return [{"id": f"o{k:03d}", "customer": rng.choice(busy), "time": START + 40_000 * rng.randint(0, 60),
             "address": rng.choice(["Oak 1", "Elm 2", ""]), "city": rng.choice(["Bath", "Bath", "Bonn"]),
             "state": "NC", "zip": rng.choice([1234, 99999]), "streamed": k % 4 == 0} for k in range(count)]


def landing(spark, orders: list[dict], name: str):
    """Comma-separated and JSON lines of the landing folder."""
    lines = [(f"orders/2024/{name}.csv", 1, "submittedAt,orderId,customerId")]
    for n, o in enumerate(orders, 2):
        if o["streamed"]:
            at = dt.datetime.fromtimestamp(o["time"], dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
            place = {"address": o["address"] or None, "attention": None, "city": o["city"], "state": o["state"], "zip": o["zip"]}
            lines.append((f"orders/stream/{name}.json", n, json.dumps(
                {"customerId": o["customer"], "orderId": o["id"], "products": [], "salesRepId": "r", "shippingAddress": place, "submittedAt": at})))
        else:
            field = {"submitted_at": o["time"], "order_id": o["id"], "customer_id": o["customer"], "shipping_address_address": o["address"],
                     "shipping_address_city": o["city"], "shipping_address_state": o["state"], "shipping_address_zip": o["zip"]}
            lines.append((f"orders/2024/{name}.csv", n, ",".join(str(field.get(f, "")) for f in plan.ORDER_FIELDS)))
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


def walked(orders: list[tuple]) -> list[tuple]:
    """Periods from rows of (customer, time, order id, address parts)."""
    out = []
    for customer in sorted({o[0] for o in orders}):
        last = {o[1]: o[3] for o in sorted((o for o in orders if o[0] == customer), key=lambda o: o[:3])}
        times = sorted(last)
        starts = [(t, last[t]) for before, t in zip([None, *times], times) if before is None or last[before] != last[t]]
        ends = [t for t, _ in starts[1:]] + [None]
        out += [(customer, t, end, end is None, *p) for (t, p), end in zip(starts, ends, strict=True)]
    return sorted(out, key=repr)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_order_of_loads_gives_the_same_history(spark, tmp_path):
    use_utc(spark)
    orders = made_up_orders(120)
    want = walked([(o["customer"], dt.datetime.fromtimestamp(o["time"], dt.timezone.utc).replace(tzinfo=None), o["id"],
                    (o["address"] or None, o["city"], o["state"], o["zip"])) for o in orders])
    early, late = landing(spark, orders[:90], "a"), landing(spark, orders[90:], "b")
    for name, loads in {"forth": [early, late, late], "back": [late, early]}.items():
        history = AddressHistory(spark, str(tmp_path / name), buckets=4)
        for lines in loads:
            history.load(lines)
        assert rows(history.read()) == want
    again = AddressHistory(spark, str(tmp_path / "back"))
    assert rows(again.read()) == want
    assert again.load(early.filter("line_no = 0")) == set()


def test_history_of_the_landed_orders(spark, small_dir):
    lines = load(spark, small_dir, "order_landing")
    batch = lines.unionByName(load(spark, small_dir, "late_order_landing"))
    orders = plan.orders_table(plan.order_facts(plan.unify_all(batch)), plan.stream_order_lines(lines)).filter(
        "customer_id is not null and order_id is not null and submitted_at is not null").collect()
    want = walked([(o.customer_id, o.submitted_at, o.order_id, (
        o.shipping_address_address, o.shipping_address_city, o.shipping_address_state, o.shipping_address_zip)) for o in orders])
    assert len(want) > 0
    assert rows(customer_address_history(spark, small_dir)) == want
