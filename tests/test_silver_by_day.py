"""Silver that is written by day."""

from __future__ import annotations

from shopstream.operators.silver import build_silver, build_silver_by_day
from shopstream.sources.tables import read_table


def test_silver_by_day_is_silver_moved_once(spark, tiny_dir):
    events = read_table(spark, tiny_dir, "event_log")
    by_day, silver = build_silver_by_day(events), build_silver(events)
    assert by_day.exceptAll(silver).isEmpty() and silver.exceptAll(by_day).isEmpty()
    plan = by_day._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_silver_sorts_events_once(spark, tiny_dir):
    plan = build_silver(read_table(spark, tiny_dir, "event_log"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
