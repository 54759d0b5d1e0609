"""Shared test fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile
import time

import duckdb
import pytest

from lakeworks.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "shop_events", "shop_users", "shop_purchases", "shop_products", "wearers", "erasure_requests",
    "step_lines", "heart_lines", "order_landing", "product_xml", "game_devices", "game_events",
    "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, "lakeworks-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeworks-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    from decimal import Decimal
    if isinstance(v, Decimal):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
