"""Every silver-based report against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from shopstream import jobs
from shopstream.operators import gold, reports, silver
from tests.compare import assert_same, duck

CASES = {
    "build_silver": (jobs.build_silver, silver.BUILD_SILVER_SQL),
    "normalize_blank_fields": (jobs.normalize_blank_fields, silver.NORMALIZE_BLANK_FIELDS_SQL),
    "conform_declared_silver": (jobs.conform_declared_silver, silver.CONFORM_DECLARED_SILVER_SQL),
    "hourly_revenue": (jobs.hourly_revenue, gold.HOURLY_REVENUE_SQL),
    "hourly_revenue_report": (jobs.hourly_revenue_report, reports.HOURLY_REVENUE_REPORT_SQL),
    "product_leaderboard": (jobs.product_leaderboard, gold.PRODUCT_LEADERBOARD_SQL),
    "user_profile": (jobs.user_profile, gold.USER_PROFILE_SQL),
    "category_totals": (jobs.category_totals, gold.CATEGORY_TOTALS_SQL),
    "user_funnel_flags": (jobs.user_funnel_flags, gold.USER_FUNNEL_FLAGS_SQL),
    "funnel_summary": (jobs.funnel_summary, gold.FUNNEL_SUMMARY_SQL),
    "product_funnel": (jobs.product_funnel, reports.PRODUCT_FUNNEL_SQL),
    "top_viewed_products": (jobs.top_viewed_products, reports.TOP_VIEWED_PRODUCTS_SQL),
    "ranked_products": (jobs.ranked_products, reports.RANKED_PRODUCTS_SQL),
    "top_funnel_counts": (jobs.top_funnel_counts, reports.TOP_FUNNEL_COUNTS_SQL),
    "funnel_ratios": (jobs.funnel_ratios, reports.FUNNEL_RATIOS_SQL),
    "funnel_percentages": (jobs.funnel_percentages, reports.FUNNEL_PERCENTAGES_SQL),
    "top_purchased_products": (jobs.top_purchased_products, reports.TOP_PURCHASED_PRODUCTS_SQL),
    "product_status": (jobs.product_status, reports.PRODUCT_STATUS_SQL),
    "catalog_funnel": (jobs.catalog_funnel, reports.CATALOG_FUNNEL_SQL),
    "category_daily": (jobs.category_daily, reports.CATEGORY_DAILY_SQL),
    "category_daily_rank": (jobs.category_daily_rank, reports.CATEGORY_DAILY_RANK_SQL),
    "category_events_since": (jobs.category_events_since, reports.CATEGORY_EVENTS_SINCE_SQL),
    "category_revenue": (jobs.category_revenue, reports.CATEGORY_REVENUE_SQL),
    "daily_activity": (jobs.daily_activity, reports.DAILY_ACTIVITY_SQL),
    "sessions_per_user": (jobs.sessions_per_user, reports.SESSIONS_PER_USER_SQL),
    "daily_user_trend": (jobs.daily_user_trend, reports.DAILY_USER_TREND_SQL),
    "daily_kpi_summary": (jobs.daily_kpi_summary, reports.DAILY_KPI_SUMMARY_SQL),
    "hourly_order_value": (jobs.hourly_order_value, reports.HOURLY_ORDER_VALUE_SQL),
    "latest_revenue_hours": (jobs.latest_revenue_hours, reports.LATEST_REVENUE_HOURS_SQL),
    "available_dates": (jobs.available_dates, reports.AVAILABLE_DATES_SQL),
    "data_freshness": (jobs.data_freshness, reports.DATA_FRESHNESS_SQL),
    "volume_drop_alerts": (jobs.volume_drop_alerts, reports.VOLUME_DROP_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), con, sql)
