"""Jobs on shop users against their SQL statements, and their rules on made-up events."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeworks.functions.numbers import cut_off
from lakeworks.jobs import users as jobs
from lakeworks.plans import users as plan
from lakeworks.sources.keyed import KeyedTable
from lakeworks.sources.store import folder_names
from tests.conftest import assert_same_rows
from tests.test_plans import plan_text, shuffle_keys

MINUTE, DAY = 60_000_000, 86_400_000_000
EVENT = "user_id string, event_timestamp long, event_name string, device string, traffic_source string, geo struct<city: string, state: string>"


@pytest.mark.parametrize("name", ["upsert_user_profiles", "user_sessions", "purchase_funnel", "weekly_retention"])
def test_matches_sql(spark, duck, sf_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def made_events(rng, count):
    texts = [None, "a", "b ", "é", "Z"]
    return [(f"u{rng.randint(0, 30)}", rng.randint(0, 9), *rng.choices(texts, k=3), (rng.choice(texts), rng.choice(texts)))
            for _ in range(count)]


def plain_profiles(rows):
    latest = {}
    for r in rows:
        latest.setdefault(r[0], []).append(r)
    out = []
    for user, own in latest.items():
        last = max(r[1] for r in own)
        texts = [(*r[2:5], *r[5]) for r in own if r[1] == last]
        out.append((user, last, *(max((t for t in c if t is not None), default=None) for c in zip(*texts, strict=True))))
    return sorted(out)


def test_profiles_do_not_depend_on_loads(spark, tmp_path):
    rng = random.Random(1)
    rows = made_events(rng, 400)
    for cuts in ([0, 400], [0, 10, 11, 250, 400]):
        table = KeyedTable(spark, str(tmp_path), f"profiles{len(cuts)}", ["user_id"], plan.latest_states, buckets=5)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            table.load(plan.event_states(spark.createDataFrame(rows[a:b], EVENT)))
            assert sorted(map(tuple, table.read().collect())) == plain_profiles(rows[:b])
        table.load(plan.event_states(spark.createDataFrame(rows[:cuts[1]], EVENT)))  # the first load comes again
        assert sorted(map(tuple, table.read().collect())) == plain_profiles(rows)


def test_load_touches_only_its_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "profiles", ["user_id"], plan.latest_states, buckets=6)
    table.load(plan.event_states(spark.createDataFrame(made_events(random.Random(2), 200), EVENT)))
    before, rows = table.paths(), sorted(map(tuple, table.read().collect()))
    late = plan.event_states(spark.createDataFrame([("u3", -5, "late", None, None, ("x", None))], EVENT))
    again = KeyedTable(spark, str(tmp_path), "profiles", ["user_id"], plan.latest_states, buckets=99)  # a new process
    (touched,) = again.load(late)
    assert {k for k, p in again.paths().items() if before[k] != p} == {touched}
    assert sorted(map(tuple, again.read().collect())) == rows
    # A load that failed before its end is not read.
    table._write(late.select(*table.schema.names), f"{table.folder}/load=00000009")
    (tmp_path / "profiles/load=00000009/_SUCCESS").unlink()
    assert sorted(map(tuple, table.read().collect())) == rows
    assert not [n for n in folder_names(spark, table.folder) if n.startswith("aside")]
    assert again.load(late.filter(F.lit(False))) == set()


def test_load_deals_rows_to_buckets_once(spark, tmp_path, monkeypatch):
    """New rows are sorted into buckets together with the stored ones, not once before on their own."""
    dealt, write = [], KeyedTable._write
    monkeypatch.setattr(KeyedTable, "_write", lambda self, rows, path, *mode: (dealt.append(path), write(self, rows, path, *mode)))
    table = KeyedTable(spark, str(tmp_path), "profiles", ["user_id"], plan.latest_states, buckets=3)
    rows = made_events(random.Random(3), 60)
    for part in (rows[:30], rows[20:]):
        table.load(plan.event_states(spark.createDataFrame([*part, (None, 1, "a", None, None, None)], EVENT)))
    assert [p.rsplit("/", 1)[1] for p in dealt] == ["load=00000001", "load=00000002"]
    assert sorted(map(tuple, table.read().filter("user_id is not null").collect())) == plain_profiles(rows)
    assert table.read().filter("user_id is null").count() == 1


def test_sessions(spark):
    def found(times, name="home"):
        rows = [("u", t, name if k else "purchase", None, None, None) for k, t in enumerate(times)]
        df = plan.sessions(spark.createDataFrame(rows, EVENT))
        return sorted((r.session_start.minute, r.events, r.purchased) for r in df.collect())

    assert found([0, 30 * MINUTE]) == [(0, 2, True)]
    assert found([0, 30 * MINUTE + 1]) == [(0, 1, True), (30, 1, False)]
    assert found([DAY - 20 * MINUTE, DAY - MINUTE, DAY, DAY + 25 * MINUTE, DAY + 56 * MINUTE]) == [(40, 4, True), (56, 1, False)]
    assert found([0, 0, 0]) == [(0, 2, True)]  # an exact repeat counts once
    assert found([k * 29 * MINUTE for k in range(150)]) == [(0, 150, True)]


def test_sessions_count_events_that_differ_in_any_column(spark):
    rows = [("u", 5, None, None, None, None), ("u", 5, None, "iOS", None, None), ("u", 5, None, None, "iOS", None), ("u", 5, None, None, None, (None, None)),
            ("u", 5, "purchase", None, None, None), ("u", 5, None, "iOS", None, None), (None, 5, None, None, None, None), (None, 5, None, None, None, None)]
    got = plan.sessions(spark.createDataFrame(rows, EVENT))
    assert sorted((r.user_id or "", r.events, r.purchased) for r in got.collect()) == [("", 1, False), ("u", 5, True)]


def test_sessions_do_not_shuffle_whole_events(spark, sf_dir):
    dealt_by = shuffle_keys(plan_text(jobs.user_sessions(spark, sf_dir)))
    assert dealt_by and not any(name in keys for keys in dealt_by for name in ("device", "geo", "items", "ecommerce"))


def test_funnel_needs_steps_in_order(spark):
    rows = [("a", 5, "product_view", "iOS"), ("a", 5, "add_to_cart", "Android"), ("a", 4, "checkout", "iOS"), ("a", 9, "purchase", "iOS"),
            ("b", 1, "product_view", "tv"), ("b", 1, "add_to_cart", None), ("b", 1, "checkout", "tv"), ("b", 1, "purchase", "tv"),
            ("c", 1, "product_view", "Linux"), ("c", 2, "product_view", "Linux"), ("d", 1, "add_to_cart", "Linux")]
    got = plan.funnel(spark, spark.createDataFrame(rows, "user_id string, event_timestamp long, event_name string, device string"))
    users = {(r.device_family, r.step): r.users for r in got.collect()}
    assert users == {("mobile", 1): 1, ("mobile", 2): 1, ("mobile", 3): 0, ("mobile", 4): 0, ("desktop", 1): 1, ("desktop", 2): 0,
                     ("desktop", 3): 0, ("desktop", 4): 0, **{("other", k): 1 for k in (1, 2, 3, 4)}}
    assert plan.funnel(spark, spark.createDataFrame([], "user_id string, event_timestamp long, event_name string, device string")).count() == 12


def test_retention_cuts_decimals_off(spark):
    monday = 1_735_516_800_000_000  # 2024-12-30, whose week runs into the next year
    rows = [("a", monday), ("b", monday + 6 * DAY), ("c", monday + DAY), ("a", monday + 7 * DAY), ("b", monday + 13 * DAY), ("a", monday + DAY)]
    got = plan.retention(spark.createDataFrame(rows, "user_id string, event_timestamp long")).collect()
    assert sorted((str(r.cohort_week), *r[1:]) for r in got) == [("2024-12-30", 0, 3, 3, Decimal("100.00")), ("2024-12-30", 1, 3, 2, Decimal("66.66"))]


def test_cut_off(spark):
    df = spark.createDataFrame([(1.999,), (-1.999,), (66.666,), (0.29,), (None,)], "x double").select(cut_off("x"))
    assert [r[0] for r in df.collect()] == [Decimal("1.99"), Decimal("-1.99"), Decimal("66.66"), Decimal("0.29"), None]
