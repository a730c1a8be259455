"""Gold and report results on the hand-worked edge fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopstream.operators import gold, reports
from shopstream.operators.silver import build_silver
from tests.fixtures import edge_bronze

NOV18, NOV19 = dt.date(2025, 11, 18), dt.date(2025, 11, 19)


@pytest.fixture(scope="module")
def silver(spark):
    return build_silver(edge_bronze(spark)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_keeps_ten_rows(silver):
    assert silver.count() == 10
    purchase = silver.filter("event_type = 'purchase' AND user_id = 'u_1'").collect()
    assert [r.quantity for r in purchase] == [3]
    searches = silver.filter("event_type = 'search'").collect()
    assert [r.search_query for r in searches] == ["tent"]


def test_silver_columns(silver):
    r = silver.filter("user_id = 'u_3' AND event_type = 'page_view'").first()
    assert r.event_date == NOV19 and r.event_hour == 7
    assert r.event_id.startswith("u_3_s_2_")
    assert r.product_name == "Product p_3"
    assert silver.select("event_id").distinct().count() == 10
    bad = silver.filter("timestamp = 'not-a-time'").first()
    assert bad.event_time is None and bad.event_date is None


def test_hourly_revenue(silver):
    got = rows(gold.sort_hourly(gold.hourly_revenue(silver)))
    assert got == [(NOV18, 14, D("89.97"), 1), (NOV18, 23, D("9.99"), 1), (NOV19, 9, None, 1)]


def test_product_leaderboard(silver):
    got = rows(gold.product_leaderboard(silver))
    assert got == [
        ("p_1", "Product p_1", "books", 5, D("89.97")),
        ("p_3", "Product p_3", "home", 3, D("0.00")),
        ("p_2", "Product p_2", "toys", 1, D("9.99")),
    ]


def test_user_profile(silver):
    got = sorted(rows(gold.user_profile(silver)))
    assert got == [
        ("u_1", 4, 2, 1, 1, D("89.97"), dt.datetime(2025, 11, 18, 14, 10)),
        ("u_2", 2, 0, 0, 1, D("9.99"), dt.datetime(2025, 11, 18, 23, 59, 59, 999999)),
        ("u_3", 2, 1, 0, 0, D("0.00"), dt.datetime(2025, 11, 19, 8, 0)),
        ("u_4", 1, 0, 0, 1, None, dt.datetime(2025, 11, 19, 9, 0)),
        ("u_5", 1, 1, 0, 0, D("0.00"), None),
    ]


def test_category_totals(silver):
    got = rows(gold.category_totals(silver))
    assert got == [("books", 5, 3, 1, 1, D("89.97")), ("toys", 1, 0, 0, 1, D("9.99")), ("home", 3, 1, 0, 1, D("0.00"))]


def test_funnel_summary(silver):
    assert rows(gold.funnel_summary(silver)) == [(3, 1, 3, "overall")]


def test_funnel_summary_empty(spark, silver):
    assert rows(gold.funnel_summary(silver.limit(0))) == [(None, None, None, "overall")]


def test_product_funnel(silver):
    got = rows(reports.product_funnel(silver))
    assert got == [("p_1", "books", 3, 1, 1, 33.33, 100.0), ("p_3", "home", 1, 0, 1, 0.0, None),
                   ("p_2", "toys", 0, 0, 1, None, None)]


def test_top_viewed_products(silver):
    assert rows(reports.top_viewed_products(silver)) == [("p_1", "books", 3), ("p_3", "home", 1)]


def test_category_daily(silver):
    got = rows(reports.sort_category_daily(reports.category_daily(silver)))
    assert got == [(NOV18, "books", 4, 2, 1, 1), (NOV18, "toys", 1, 0, 0, 1), (NOV19, "home", 3, 1, 0, 1),
                   (None, "books", 1, 1, 0, 0)]


def test_daily_activity(silver):
    got = rows(reports.daily_activity(silver).orderBy("event_date"))
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or NOV18)) == [
        (NOV18, 2, 2, 6), (NOV19, 2, 1, 3), (None, 1, 1, 1)]


def test_dedup_is_idempotent_and_order_free(spark, silver):
    again = build_silver(edge_bronze(spark).unionByName(edge_bronze(spark)).orderBy("price"))
    assert sorted(rows(again)) == sorted(rows(silver))
