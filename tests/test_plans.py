"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python."""

from __future__ import annotations

import tempfile

from shopstream import jobs
from shopstream.operators import reports
from shopstream.plans.lake import DaySet, Lake


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_stays_in_the_jvm_and_prunes_columns(spark, tiny_dir):
    text = plan(jobs.product_funnel(spark, tiny_dir))
    assert "EvalPython" not in text
    assert "source_file" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "partial_max" in text


def test_partial_aggregation_before_shuffle(spark, tiny_dir):
    text = plan(jobs.daily_activity(spark, tiny_dir))
    assert "partial_count" in text


def test_day_filter_prunes_silver_partitions(spark, tiny_dir):
    lake = Lake(tempfile.mkdtemp(prefix="plan-", dir="/tmp"))
    silver = jobs.silver_of(spark, tiny_dir)
    silver.write.partitionBy("event_date").parquet(lake.silver)
    daily = reports.category_daily(lake.read_silver(spark))
    text = plan(reports.category_events_since(daily, "2025-03-15"))
    assert "PartitionFilters: [isnotnull(event_date" in text


def test_bronze_day_reads_prune_increments(spark, tiny_dir):
    import datetime as dt

    lake = Lake(tempfile.mkdtemp(prefix="plan-", dir="/tmp"))
    from shopstream.plans.etl import append_bronze
    from shopstream.sources.tables import read_table

    append_bronze(read_table(spark, tiny_dir, "event_log"), lake)
    days = DaySet((dt.date(2025, 3, 10),), False)
    text = plan(lake.read_bronze_days(spark, days))
    assert "PartitionFilters" in text and "event_date" in text.split("PartitionFilters")[1][:200]
