"""Order-processing jobs against a brute-force Python parse of the landed lines."""

from __future__ import annotations

import csv
import datetime as dt
import json
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lakeworks.jobs import orders as jobs
from lakeworks.operators import quality
from lakeworks.plans.orders import FIXED_WIDTH_LAYOUT, ORDER_FIELDS
from tests.conftest import rows_of_spark


def _clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("", "null") else t


@pytest.fixture(scope="module")
def landed(duck):
    return duck.execute("SELECT file_name, line_no, line FROM order_landing ORDER BY file_name, line_no").fetchall()


@pytest.fixture(scope="module")
def raw(landed):
    out = []
    for f, n, line in landed:
        if f.startswith("orders/2022/") and f.endswith(".txt"):
            vals = [line[s - 1:s - 1 + ln] if len(line) >= s else None for _, s, ln in FIXED_WIDTH_LAYOUT]
        elif f.startswith("orders/2023/") and f.endswith(".tsv") and n != 1:
            parts = line.split("\t")
            vals = [parts[i] if i < len(parts) else None for i in range(19)]
        elif f.startswith("orders/2024/") and f.endswith(".csv") and n != 1:
            parts = next(csv.reader([line]))
            vals = [parts[i] if i < len(parts) else None for i in range(19)]
        else:
            continue
        out.append((f, vals))
    return out


@pytest.fixture(scope="module")
def unified(raw):
    return [[_clean(v) for v in vals] + [f] for f, vals in raw]


def test_unify_order_batches(spark, sf_dir, unified):
    df = jobs.unify_order_batches(spark, sf_dir)
    assert df.columns == ORDER_FIELDS + ["ingest_file_name", "ingested_at"]
    got = sorted((tuple(r[:20]) for r in df.collect()), key=repr)
    assert got == sorted((tuple(u) for u in unified), key=repr)
    assert df.select("ingested_at").distinct().count() == 1


def test_check_string_hygiene(spark, sf_dir, raw):
    got = {r[0]: tuple(r[1:]) for r in jobs.check_string_hygiene(spark, sf_dir).collect()}
    for i, name in enumerate(ORDER_FIELDS):
        vals = [v[i] for _, v in raw]
        want = (
            sum(1 for v in vals if v is not None and v != "" and (v[0] == " " or v[-1] == " ")),
            sum(1 for v in vals if v == ""), sum(1 for v in vals if v == "null"),
            sum(1 for v in vals if v is None),
        )
        assert got[name] == want, name


def test_check_value_rules(spark, sf_dir, unified):
    got = {r[0]: (r[1], r[2]) for r in jobs.check_value_rules(spark, sf_dir).collect()}
    for name, allowed in jobs.VALUE_LENGTH_RULES.items():
        i = ORDER_FIELDS.index(name)
        bad = sum(1 for u in unified if u[i] is not None and len(u[i]) not in allowed)
        assert got[name] == (bad, bad == 0), name


def _max(vals):
    vals = [v for v in vals if v is not None]
    return max(vals, key=lambda s: s.encode("utf-8")) if vals else None


def _int(v, lo=-2**31, hi=2**31 - 1):
    try:
        x = int(v)
    except (TypeError, ValueError):
        return None
    return x if lo <= x <= hi else None


def test_extract_rep_dimension(spark, sf_dir, unified):
    groups = {}
    for u in unified:
        if u[3] is not None:
            groups.setdefault(u[3], []).append(u)
    want = []
    for rep, rows in groups.items():
        def col(n, rows=rows):
            return [r[ORDER_FIELDS.index(n)] for r in rows]

        ssn = _max([s.replace("-", "") if s else None for s in col("sales_rep_ssn")])
        want.append((rep, _int(ssn, -2**63, 2**63 - 1), _max(col("sales_rep_first_name")), _max(col("sales_rep_last_name")),
                     _max(col("sales_rep_address")), _max(col("sales_rep_city")), _max(col("sales_rep_state")),
                     _int(_max(col("sales_rep_zip"))), any(s is not None and "-" in s for s in col("sales_rep_ssn"))))
    got = rows_of_spark(jobs.extract_rep_dimension(spark, sf_dir))
    assert got == sorted(want, key=repr)


def test_extract_order_facts(spark, sf_dir, unified):
    groups = {}
    for u in unified:
        if u[1] is not None:
            groups.setdefault(u[1], []).append(u)
    want = []
    for oid, rows in groups.items():
        def col(n, rows=rows):
            return [r[ORDER_FIELDS.index(n)] for r in rows]

        sub = _int(_max(col("submitted_at")), -2**63, 2**63 - 1)
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sub) if sub is not None else None
        want.append((ts, ts.strftime("%Y-%m") if ts else None, oid, _max(col("customer_id")), _max(col("sales_rep_id")),
                     _max(col("shipping_address_attention")), _max(col("shipping_address_address")),
                     _max(col("shipping_address_city")), _max(col("shipping_address_state")),
                     _int(_max(col("shipping_address_zip")))))
    df = jobs.extract_order_facts(spark, sf_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields][:2] == ["timestamp", "string"]
    assert rows_of_spark(df) == sorted(want, key=repr)


def test_extract_line_items(spark, sf_dir, unified):
    def dec(v):
        try:
            d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except Exception:
            return None
        return round(float(d), 6) if abs(d) < Decimal(10) ** 8 else None
    want = sorted(((u[1], u[16], _int(u[17]), dec(u[18]), u[19]) for u in unified), key=repr)
    df = jobs.extract_line_items(spark, sf_dir)
    assert df.schema["product_sold_price"].dataType.simpleString() == "decimal(10,2)"
    assert rows_of_spark(df) == want


def test_load_product_catalog(spark, sf_dir, duck):
    text = "\n".join(r[0] for r in duck.execute("SELECT line FROM product_xml ORDER BY line_no").fetchall())
    want = []
    for p in ET.fromstring(text.split("?>", 1)[1]).iter("product"):
        usd = p.find("price/usd")
        if usd is None or usd.text is None:
            continue
        def t(n, p=p):
            return p.find(n).text if p.find(n) is not None else None

        a = p.attrib
        want.append((a.get("product_id"), t("color"), t("model_name"), t("model_number"), float(a["base_price"]),
                     float(a["color_adj"]), float(a["size_adj"]), float(usd.text), t("size")))
    assert rows_of_spark(jobs.load_product_catalog(spark, sf_dir)) == sorted(want, key=repr)


def _stream_orders(landed):
    out = []
    for f, n, line in landed:
        if f.startswith("orders/stream/"):
            try:
                out.append((f, json.loads(line)))
            except ValueError:
                out.append((f, None))
    return out


def test_orders_by_state(spark, sf_dir, unified, landed):
    states = {}
    for u in unified:
        if u[1] is not None:
            states.setdefault(u[1], []).append(u[14])
    orders = {oid: _max(v) for oid, v in states.items()}
    for _, o in _stream_orders(landed):
        if o and o.get("orderId") not in orders:
            orders[o.get("orderId")] = (o.get("shippingAddress") or {}).get("state")
    counts = {}
    for s in orders.values():
        counts[s] = counts.get(s, 0) + 1
    got = [tuple(r) for r in jobs.orders_by_state(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(counts.items(), key=repr)
    assert [c for _, c in got] == sorted((c for _, c in got), reverse=True)


def test_convert_orders_to_parquet(spark, sf_dir, raw):
    want = []
    for f, vals in raw:
        if not f.endswith(".tsv"):
            continue
        u = [_clean(v) for v in vals]
        s = _int(u[0], -2**63, 2**63 - 1)
        if s is None:
            continue
        d = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).date()
        if dt.date(2023, 3, 31) < d <= dt.date(2023, 6, 30):
            want.append(tuple(u))
    assert rows_of_spark(jobs.convert_orders_to_parquet(spark, sf_dir)) == sorted(want, key=repr)


def test_check_lineage(spark, sf_dir, unified):
    got = {r[0]: (r[1], r[2]) for r in jobs.check_lineage(spark, sf_dir).collect()}
    want = {}
    for u in unified:
        s = _int(u[0], -2**63, 2**63 - 1)
        y = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).year if s is not None else None
        r, m = want.get(y, (0, 0))
        want[y] = (r + 1, m + (1 if y is None or f"/{y}/" not in u[19] else 0))
    assert got == want


def test_rows_ingested_on_another_day_are_counted(spark):
    rows = spark.sql("SELECT explode(array(timestamp'2024-05-01 10:00:00', timestamp'2024-05-02 00:00:00', null)) AS ingested_at")
    assert quality.ingested_on(rows, F.lit("2024-05-01").cast("date")).first()[0] == 2


def test_check_column_contract(spark, sf_dir):
    got = {r[0]: tuple(r[1:4]) for r in jobs.check_column_contract(spark, sf_dir).collect()}
    assert got["shipping_address_zip"] == ("int", True, True)
    assert all(v[1] and v[2] for v in got.values())


def test_rewrite_orders_by_state(spark, sf_dir):
    before = jobs.extract_order_facts(spark, sf_dir)
    after = jobs.rewrite_orders_by_state(spark, sf_dir)
    assert after.schema["shipping_address_zip"].dataType.simpleString() == "string"
    assert after.count() == before.count()
    zips = [r[0] for r in after.select("shipping_address_zip").collect()]
    assert all(z is None or len(z) >= 5 for z in zips)
    parts = spark.sql(f"SHOW PARTITIONS {jobs.DATABASE}.orders").collect()
    assert parts and all(p[0].startswith("shipping_address_state=") for p in parts)


def _money(v):
    try:
        d = Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except ArithmeticError:
        return None
    return d if abs(d) < Decimal(10) ** 8 else None


def test_top_rep_by_profit(spark, sf_dir, duck, unified, landed):
    reps, named, prices, profit = {}, {}, {}, {}
    for u in unified:
        if u[1] is not None:
            reps.setdefault(u[1], []).append(u[3])
        if u[3] is not None:
            named.setdefault(u[3], []).append(u)
    reps = {order: [_max(found)] for order, found in reps.items()}
    batch, items = set(reps), [(u[1], u[16], _int(u[17]), _money(u[18])) for u in unified]
    for _, o in _stream_orders(landed):
        if o and o.get("orderId") is not None:
            if o["orderId"] not in batch:
                reps.setdefault(o["orderId"], []).append(o.get("salesRepId"))
            items += [(o["orderId"], p.get("productId"), _int(p.get("quantity")), _money(p.get("soldPrice")))
                      for p in o.get("products") or []]
    text = "\n".join(r[0] for r in duck.execute("SELECT line FROM product_xml ORDER BY line_no").fetchall())
    for p in ET.fromstring(text.split("?>", 1)[1]).iter("product"):
        if p.findtext("price/usd"):
            prices.setdefault(p.get("product_id"), []).append(_money(float(p.findtext("price/usd"))))
    for order, product, quantity, sold in items:
        for rep in reps.get(order, []):
            for price in prices.get(product, []):
                if rep in named and quantity is not None and sold is not None:
                    profit[rep] = profit.get(rep, 0) + (sold - price) * quantity
    best = min(profit, key=lambda rep: (-profit[rep], rep))
    df = jobs.top_rep_by_profit(spark, sf_dir)
    assert [tuple(r) for r in df.collect()] == [
        (best, _max([u[5] for u in named[best]]), _max([u[6] for u in named[best]]), profit[best])]
    assert df.schema["profit"].dataType.simpleString() == "decimal(38,2)"


def test_sale_price_stats(spark, sf_dir):
    assert jobs.sale_price_stats(spark, sf_dir).count() == 1
    items, orders, reps, products = jobs._star(spark, sf_dir, "test_sale_price")
    lines = (items.join(orders, "order_id").join(reps.filter("_error_ssn_format"), "sales_rep_id")
             .join(products, "product_id"))
    first = lines.select("color", "shipping_address_state").first()
    if first is None:
        # No rep sent a hyphenated SSN: every statistic is null.
        assert tuple(jobs.sale_price_stats(spark, sf_dir).first()) == (None, None, None)
        return
    color, state = first
    prices = [r.product_sold_price for r in lines.filter(
        (lines.color == color) & (lines.shipping_address_state == state)).collect()]
    (avg, lo, hi), = [tuple(r) for r in jobs.sale_price_stats(spark, sf_dir, color, state).collect()]
    assert (lo, hi) == (min(prices), max(prices))
    assert abs(float(avg) - float(sum(prices)) / len(prices)) <= 0.005
