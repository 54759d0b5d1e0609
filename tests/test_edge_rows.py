"""Edge rows: malformed and short input, repair at series edges, dedup and change-table corner cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import history
from lakeworks.operators.dedup import distinct_rows, one_per_key_by
from lakeworks.operators.timeseries import join_latest, neighbours, repair_negative
from lakeworks.plans import heart, orders, steps
from lakeworks.sources.landed import cut_fixed_width, split_quoted_csv, split_tabbed

UTC = dt.timezone.utc


def test_fixed_width_short_line_and_non_ascii(spark):
    lines = spark.createDataFrame([("abcdéfgh",), ("ab",), ("",)], "line string")
    got = [tuple(r) for r in cut_fixed_width(lines, [("a", 1, 2), ("b", 3, 4), ("c", 9, 2)]).collect()]
    assert got == [("ab", "cdéf", None), ("ab", None, None), (None, None, None)]


def test_quoted_csv_keeps_empty_apart_from_missing(spark):
    lines = spark.createDataFrame([('x,,"a, b", y ,"",null',), ("only",)], "line string")
    got = [tuple(r) for r in split_quoted_csv(lines, ["a", "b", "c", "d", "e", "f", "g"]).collect()]
    assert got == [("x", "", "a, b", " y ", "", "null", None), ("only", None, None, None, None, None, None)]


def test_tabbed_split_keeps_trailing_empty(spark):
    lines = spark.createDataFrame([("a\t\tc\t",)], "line string")
    assert [tuple(r) for r in split_tabbed(lines, ["a", "b", "c", "d", "e"]).collect()] == [("a", "", "c", "", None)]


def test_step_payload_quarantine(spark):
    # Made-up payloads: clean, user id in device_id, null id, malformed, out-of-range id, decimal text.
    rows = [
        '{"time":"2024-11-04T00:36:00.000Z","name":"A","device_id":"31","steps":5}',
        '{"time":"2024-11-04T00:36:00.000Z","name":"B","device_id":"u-1","steps":6}',
        '{"time":"2024-11-04T00:36:00.000Z","name":"C","device_id":null,"steps":7}',
        '{"time":"2024-11-04T00:36:00.000Z","name":"D","devi',
        '{"time":"2024-11-04T00:36:00.000Z","name":"E","device_id":"99999999999","steps":8}',
        '{"time":"2024-11-04T00:36:00.000Z","name":"F","device_id":"3.0","steps":9}',
    ]
    bronze = spark.createDataFrame([(v,) for v in rows], "value string")
    clean, quarantined = steps.split_clean_quarantine(bronze)
    assert [r.name for r in clean.collect()] == ["A"]
    assert quarantined.count() == 5
    wearers = spark.createDataFrame([("u-1", 7)], "user_id string, device_id long")
    repaired = steps.repair_quarantined(quarantined, wearers).collect()
    assert [(r.name, r.device_id) for r in repaired] == [("B", 7)]
    assert clean.collect()[0].eventtime == dt.datetime(2024, 11, 4, 0, 36)


def test_heart_payload_exponent_time_and_bad_lines(spark):
    rows = ['{"device_id":1,"heartrate":70.5,"name":"A","time":1.7306784E9}',
            '{"device_id":1,"heartrate":null,"name":"A","time":1.730682E9}',
            '{"device_id":null,"heartrate":1,"name":"A","time":1.7E9}',
            '{"device_id":2,"heartrate":60', 'not json']
    silver = heart.bronze_to_silver(spark.createDataFrame([(v,) for v in rows], "value string"))
    got = sorted(((r.device_id, r.heartrate, r.eventtime) for r in silver.collect()), key=lambda x: x[2])
    assert got == [(1, 70.5, dt.datetime(2024, 11, 4, 0, 0)), (1, None, dt.datetime(2024, 11, 4, 1, 0))]


@pytest.mark.parametrize("hours", [1, 2, 3, 24])
def test_repair_at_edges_and_runs(spark, hours):
    def t(h):
        return dt.datetime(2024, 1, 1, h)

    rows = [(1, t(0), -1.0), (1, t(1), 10.0), (1, t(2), -5.0), (1, t(3), -6.0), (1, t(4), 30.0),
            (2, t(0), 50.0), (2, t(1), -2.0), (2, t(2), None), (1, t(5), -7.0)]
    df = spark.createDataFrame(rows, "device_id int, eventtime timestamp, heartrate double")
    span = F.floor(F.hour("eventtime") / hours)
    got = {(r.device_id, r.eventtime.hour): r.heartrate
           for r in repair_negative(df, "device_id", "eventtime", "heartrate", span=span).collect()}
    assert got[(1, 0)] is None            # no previous reading
    assert got[(1, 2)] == (10.0 + -6.0) / 2  # raw neighbour, itself negative
    assert got[(1, 3)] == (-5.0 + 30.0) / 2
    assert got[(1, 5)] is None            # no next reading
    assert got[(2, 1)] is None            # next reading is null
    assert got[(1, 1)] == 10.0 and got[(2, 0)] == 50.0


def test_distinct_rows_with_few_columns_kept(spark):
    """The columns left out still tell rows apart, wherever their nulls, empty texts and list borders lie."""
    kind = "k string, a string, b string, x double, s struct<a: string, b: string>, l array<struct<c: string, d: double>>"
    pairs = [(None, None), (None, ""), ("", None), (None, "null"), ("null", None), ("ab", "c"), ("a", "bc")]
    numbers = [None, 0.0, -0.0, 1.0, float("nan"), float("-nan")]
    lists = [None, [], [None], [None, None], [(None, None)], [("a", 0.0)], [("a", -0.0)], [("a", None), (None, 0.0)], [(None, 0.0), ("a", None)]]
    rows = ([(k, *p, None, None, None) for k in ("u", None) for p in pairs] + [("u", None, None, x, None, None) for x in numbers]
            + [("u", None, None, None, p, None) for p in pairs] + [("u", None, None, None, None, v) for v in lists])
    df = spark.createDataFrame(rows + rows[::2], kind).repartition(5)
    for keep in (["k"], ["k", "x"], ["l", "a"], df.columns):
        found, whole = (sorted(map(repr, d.collect())) for d in (distinct_rows(df, keep), df.distinct().select(*keep)))
        assert found == whole
    assert distinct_rows(df.limit(0), ["k"]).count() == 0


@pytest.mark.parametrize("length", [1, 2, 5, 100])
def test_neighbours_equal_a_plain_scan(spark, length):
    """One busy key, ties, repeated rows and nulls, in spans of several lengths."""
    rng = random.Random(length)
    rows = [(rng.choice(["u", "u", "u", "v", None]), rng.choice([None, *range(40)]), rng.choice("ab")) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, n string").repartition(7)
    got = neighbours(df, "k", ["t", "n"], {"t": ("p", "q"), "n": ("m", None)}, span=F.expr(f"t div {length}"))
    want = []
    for key in ("u", "v", None):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for before, r, after in zip([None, *mine], mine, [*mine[1:], None]):
            want.append((*r, before and before[1], after and after[1], before and before[2]))
    assert sorted(map(tuple, got.select("k", "t", "n", "p", "q", "m").collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("within", [1, 7, 30])
def test_latest_earlier_row_equals_a_search_of_all(spark, within):
    rng = random.Random(within)
    start = dt.datetime(2024, 1, 1)

    def draw(n, values):
        return [(rng.choice(["u", "u", "u", "v", "w", None]), rng.choice([None, *range(60)]), rng.choice(values)) for _ in range(n)]

    left, right = draw(150, [1, 2]), [r for r in draw(60, ["a", "b", None]) if r[0] != "w"]

    def table(rows, kind):
        timed = [(k, None if t is None else start + dt.timedelta(seconds=t), v) for k, t, v in rows]
        return spark.createDataFrame(timed, f"k string, t timestamp, {kind}").repartition(5)

    got = join_latest(table(left, "x int"), table(right, "y string"), "k", "t", "y", ("seen_at", "seen"), within * 1_000_000)
    want = []
    for k, t, x in left:
        near = [(s, v is not None, v) for j, s, v in right if None not in (k, t, s) and j == k and 0 <= t - s <= within]
        at, _, value = max(near, key=lambda r: (r[0], r[1], r[2] or "")) if near else (None, None, None)
        want.append((k, *(None if s is None else start + dt.timedelta(seconds=s) for s in (t,)), x,
                     None if at is None else start + dt.timedelta(seconds=at), value))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_one_per_key_by_keeps_largest(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 5), (2, None, 1), (None, "z", 2)], "k int, v string, w int")
    got = sorted(map(tuple, one_per_key_by(df, ["k"], F.col("w")).collect()), key=repr)
    assert got == sorted([(1, "b", 5), (2, None, 1), (None, "z", 2)], key=repr)


def test_change_table_delete_and_reinsert(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "id string, x int")
    c = history.changes(base, 0, dt.datetime(2025, 1, 1, tzinfo=UTC), "INSERT")
    c = c.unionByName(history.changes(base.filter("id = 'a'"), 1, dt.datetime(2025, 1, 2, tzinfo=UTC), "DELETE", True))
    c = c.unionByName(history.changes(spark.createDataFrame([("a", 9)], "id string, x int"), 2,
                                      dt.datetime(2025, 1, 3, tzinfo=UTC), "INSERT"))
    assert sorted(map(tuple, history.as_of(c, ["id"], version=1).collect())) == [("b", 2)]
    assert sorted(map(tuple, history.as_of(c, ["id"]).collect())) == [("a", 9), ("b", 2)]
    assert history.as_of(c, ["id"], time="2024-12-31").count() == 0
    kept = history.purge(c, ["id"], dt.datetime(2025, 3, 1, tzinfo=UTC), 168)
    assert sorted((r.id, r._version) for r in kept.collect()) == [("a", 2), ("b", 0)]


def test_stream_order_attention_empty_is_null(spark):
    line = ('{"customerId":"c","orderId":"o","products":[],"salesRepId":"r","shippingAddress":'
            '{"address":"x","attention":"","city":"y","state":"CA","zip":501},"submittedAt":"2025-01-01T01:33:20.000Z"}')
    lines = spark.createDataFrame([("orders/stream/0000-s000.json", 1, line)], "file_name string, line_no long, line string")
    parsed = orders.stream_order_lines(lines)
    row = orders.conform_stream_orders(parsed).collect()[0]
    assert row.shipping_address_attention is None and row.shipping_address_zip == 501
    assert orders.conform_stream_line_items(parsed).count() == 0
    assert orders.with_text_zip(orders.conform_stream_orders(parsed)).collect()[0].shipping_address_zip == "00501"


def test_first_letter_forms_agree(spark):
    from lakeworks.functions.udfs import first_char_udf, first_char_vectorized, register_first_char

    # Made-up emails: leading space, upper case, non-ASCII first letter, empty, null.
    df = spark.createDataFrame([(" a@x",), ("Bob@x",), ("élan@x",), ("",), (None,)], "email string")
    name = register_first_char(spark, "first_letter_test")
    got = df.select(first_char_udf("email").alias("r"), first_char_vectorized("email").alias("v"),
                    F.expr(f"{name}(email)").alias("s"), F.substring("email", 1, 1).alias("b")).collect()
    for r in got:
        assert r.r == r.v == r.s == r.b
    assert [r.r for r in got] == [" ", "B", "é", "", None]


def test_cached_view_replaces_earlier(spark):
    from lakeworks.sources.sinks import cached_view

    first = cached_view(spark, spark.range(3), "shared_extract")
    assert first.count() == 3 and spark.catalog.isCached("shared_extract")
    second = cached_view(spark, spark.range(5), "shared_extract")
    assert second.count() == 5 and spark.catalog.isCached("shared_extract")


def test_rep_dimension_flags_hyphenated_ssn(spark):
    from lakeworks.plans.orders import ORDER_FIELDS, rep_dimension

    # Made-up reps: one sent its SSN both with and without hyphens, one never hyphenated, one bad zip.
    def row(rep, ssn, first, zip_):
        r = dict.fromkeys(ORDER_FIELDS)
        r.update(sales_rep_id=rep, sales_rep_ssn=ssn, sales_rep_first_name=first, sales_rep_zip=zip_)
        return tuple(r[f] for f in ORDER_FIELDS)

    schema = ", ".join(f"{f} string" for f in ORDER_FIELDS)
    df = spark.createDataFrame([row("r1", "123-45-6789", "Ann", "09753"), row("r1", "123456789", None, "09753"),
                                row("r2", "987654321", "Bo", "x1"), row(None, "111-11-1111", "Nobody", "1")], schema)
    got = {r.sales_rep_id: r for r in rep_dimension(df).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"]._error_ssn_format and got["r1"].sales_rep_ssn == 123456789
    assert got["r1"].sales_rep_first_name == "Ann" and got["r1"].sales_rep_zip == 9753
    assert not got["r2"]._error_ssn_format and got["r2"].sales_rep_zip is None


def test_weekly_active_iso_year(spark):
    from lakeworks.streaming.game import weekly_active

    # Made-up events around a year end: 2024-12-28 is in ISO week 52 of 2024,
    # 2024-12-30 and 2025-01-01 in week 1 of 2025, 2024-01-02 in week 1 of 2024.
    rows = [("a", dt.date(2024, 12, 28)), ("b", dt.date(2024, 12, 30)), ("c", dt.date(2025, 1, 1)),
            ("a", dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "device_id string, eventDate date")
    merged = {r.week: r.WAU for r in weekly_active(df, exact=True).collect()}
    assert merged == {52: 1, 1: 3}
    apart = {(r.iso_year, r.week): r.WAU for r in weekly_active(df, exact=True, by_iso_year=True).collect()}
    assert apart == {(2024, 52): 1, (2025, 1): 2, (2024, 1): 1}


def test_whole_numbers_in_workbook_cells(spark):
    from pyspark.sql.types import DoubleType, LongType

    from lakeworks.sources.workbooks import typed_cell

    cells = spark.createDataFrame([("11",), ("11.0",), ("1.1E1",), ("11.5",), ("x",), (None,)], "v string")
    got = cells.select(typed_cell(F.col("v"), LongType()), typed_cell(F.col("v"), DoubleType())).collect()
    assert [tuple(r) for r in got] == [(11, 11.0), (11, 11.0), (11, 11.0), (None, 11.5), (None, None), (None, None)]
