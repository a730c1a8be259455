"""Reports without reference SQL, checked by what they promise."""

from __future__ import annotations

import tempfile
import threading

import pytest

from shopstream import jobs
from shopstream.operators import reports
from shopstream.plans.lake import Lake


def test_reconcile_gold_balances(spark, small_dir):
    got = {r.check: (r.expected, r.actual) for r in jobs.reconcile_gold(spark, small_dir).collect()}
    assert set(got) == {"revenue_hourly", "revenue_category", "revenue_user", "distinct_users", "missing_products",
                        "missing_categories"}
    for check in ("revenue_hourly", "revenue_user", "distinct_users"):
        assert got[check][0] == got[check][1], check
    assert got["revenue_category"][0] == got["revenue_category"][1]
    assert got["missing_products"][1] == 0 and got["missing_categories"][1] == 0


def test_gold_invariants_report_every_rule(spark, small_dir):
    rows = jobs.gold_invariants(spark, small_dir).collect()
    assert len(rows) == 8
    got = {(r.table, r.rule): r.violations for r in rows}
    assert got[("ranked_products", "ten_ranks")] == 0
    assert got[("ranked_products", "views_descending")] == 0
    assert got[("hourly_revenue", "hour_in_range")] >= 1  # the NULL-date group has a NULL hour


def test_approximate_counts_within_five_percent(spark, small_dir):
    silver = jobs.silver_of(spark, small_dir)
    exact = {r.event_date: r for r in reports.daily_activity(silver).collect()}
    for r in reports.approx_daily_activity(silver).collect():
        e = exact[r.event_date]
        assert abs(r.approx_users - e.unique_users) <= 0.05 * e.unique_users
        assert abs(r.approx_sessions - e.unique_sessions) <= 0.05 * e.unique_sessions
        assert r.total_events == e.total_events


def test_hourly_report_reads_existing_gold(spark, tiny_dir):
    lake = Lake(tempfile.mkdtemp(prefix="gold-", dir="/tmp"))
    built = jobs.hourly_revenue_report(spark, tiny_dir, lake)
    built.limit(3).write.parquet(lake.gold("hourly_revenue"))
    assert built.count() > 3
    assert jobs.hourly_revenue_report(spark, tiny_dir, lake).collect() == built.limit(3).collect()


def test_preview_rows_are_silver_rows(spark, tiny_dir):
    preview = jobs.preview_rows(spark, tiny_dir)
    silver = jobs.silver_of(spark, tiny_dir).select(*preview.columns)
    assert preview.count() == 20
    assert preview.exceptAll(silver).count() == 0


def test_refresh_gold_days_matches_full(spark, tiny_dir):
    for r in jobs.refresh_gold_days(spark, tiny_dir).collect():
        assert r.mismatched == 0 and r.rows_full == r.rows_incremental, r


@pytest.mark.parametrize("job", [jobs.refresh_gold_days, jobs.incremental_equals_full])
def test_refreshed_and_full_lakes_are_made_side_by_side(spark, tiny_dir, monkeypatch, job):
    both_started = threading.Barrier(2, timeout=20)

    def made(kind):
        def make(*_):
            both_started.wait()
            return kind
        return make

    monkeypatch.setattr(jobs, "_incremental_lake", made("refreshed"))
    monkeypatch.setattr(jobs, "_full_lake", made("full"))
    monkeypatch.setattr(jobs, "_compared_tables", lambda _, full, inc, names: (full, inc))
    assert job(spark, tiny_dir) == ("full", "refreshed")


def test_layer_counts_reports_missing_tables(spark, tiny_dir):
    import os

    from shopstream.operators import quality
    from shopstream.sources.tables import table_path

    empty = os.path.join(tempfile.mkdtemp(prefix="empty-", dir="/tmp"), "t")
    spark.createDataFrame([], "x int").write.parquet(empty)
    tables = [("bronze", "events", table_path(tiny_dir, "event_log")),
              ("gold", "nowhere", os.path.join(empty, "does-not-exist")),
              ("gold", "empty", empty)]
    got = {r.table_name: (r.row_count, r.status) for r in quality.layer_counts(spark, tables).collect()}
    assert got["nowhere"] == (None, "MISSING")
    assert got["empty"] == (0, "EMPTY")
    assert got["events"][1] == "OK" and got["events"][0] > 0
