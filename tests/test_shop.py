"""Web-shop queries against their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from lakeworks.jobs import shop as jobs
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

EXACT = [
    ("purchase_events", jobs.PURCHASE_EVENTS_SQL),
    ("revenue_by_source", jobs.REVENUE_BY_SOURCE_SQL),
    ("revenue_by_day_source", jobs.REVENUE_BY_DAY_SOURCE_SQL),
    ("event_time_parts", jobs.EVENT_TIME_PARTS_SQL),
    ("purchases_by_state_city", jobs.PURCHASES_BY_STATE_CITY_SQL),
    ("events_for_source", jobs.EVENTS_FOR_SOURCE_SQL),
    ("events_with_email", jobs.EVENTS_WITH_EMAIL_SQL),
    ("user_event_gaps", jobs.USER_EVENT_GAPS_SQL),
    ("dedup_shop_events", jobs.DEDUP_SHOP_EVENTS_SQL),
    ("dedup_purchases", jobs.DEDUP_PURCHASES_SQL),
    ("coupon_revenue_by_product", jobs.COUPON_REVENUE_BY_PRODUCT_SQL),
    ("purchase_options", jobs.PURCHASE_OPTIONS_SQL),
    ("user_conversion", jobs.USER_CONVERSION_SQL),
    ("abandoned_carts", jobs.ABANDONED_CARTS_SQL),
    ("abandoned_items", jobs.ABANDONED_ITEMS_SQL),
    ("describe_purchases", jobs.DESCRIBE_PURCHASES_SQL),
    ("email_first_letter", jobs.EMAIL_FIRST_LETTER_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_sql(spark, duck, sf_dir, name, sql):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql)


@pytest.mark.parametrize("name,sql,tol", [
    ("daily_active_users", jobs.DAILY_ACTIVE_USERS_EXACT_SQL, 0.15),
    ("weekday_active_users", jobs.WEEKDAY_ACTIVE_USERS_EXACT_SQL, 0.15),
])
def test_estimates_within_error(spark, duck, sf_dir, name, sql, tol):
    got = dict((r[0], r[1]) for r in rows_of_spark(getattr(jobs, name)(spark, sf_dir)))
    want = dict((r[0], r[1]) for r in rows_of_duck(duck, sql))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= tol * v, (k, got[k], v)


def test_distinct_users_estimate(spark, duck, sf_dir):
    (d, p), = [tuple(r) for r in jobs.distinct_users_estimate(spark, sf_dir).collect()]
    exact = duck.execute("SELECT count(DISTINCT user_id) FROM shop_events").fetchall()[0][0]
    assert abs(d - exact) <= 0.15 * exact
    assert abs(p - exact) <= 0.03 * exact
