"""Ingest, recovery and incremental refresh on the smallest tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.operators.silver import build_silver
from shopstream.plans import etl
from shopstream.plans.lake import Lake
from shopstream.sources.landing import lines_of, new_landing_files, parsed_events
from shopstream.sources.tables import read_table, table_path


@pytest.fixture()
def lake(tiny_dir):
    return Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"), base_bronze=table_path(tiny_dir, "event_log"))


def _inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "file_bookmarks"),
            read_table(spark, tables_dir, "landing_lines"))


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs}


def test_ingest_once_then_nothing(spark, tiny_dir, lake):
    files, bookmarks, lines = _inputs(spark, tiny_dir)
    expected = parsed_events(lines_of(lines, new_landing_files(files, bookmarks))).count()
    first = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    assert first.rows is not None and first.rows.count() == expected
    before = _files(lake.bronze)
    second = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    assert second.rows is None
    assert _files(lake.bronze) == before


def test_resume_replaces_failed_attempt(spark, tiny_dir, lake):
    files, bookmarks, lines = _inputs(spark, tiny_dir)
    failed = etl.ingest_new_files(spark, lake, files, lines, bookmarks, commit=False)
    attempted = failed.rows.count()
    assert attempted > 0
    assert not os.path.exists(lake.bookmarks)
    retried = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    assert retried.run_id == failed.run_id
    bronze = spark.read.parquet(lake.bronze)
    assert bronze.count() == attempted
    committed = etl.read_bookmarks(spark, lake, bookmarks)
    assert committed.join(retried.files, "file_path", "left_semi").count() == retried.files.count()


def test_etl_second_run_writes_nothing(spark, tiny_dir, lake):
    files, bookmarks, lines = _inputs(spark, tiny_dir)
    first = sorted(tuple(r) for r in etl.run_etl(spark, lake, files, lines, bookmarks).collect())
    written = _files(lake.root)
    second = sorted(tuple(r) for r in etl.run_etl(spark, lake, files, lines, bookmarks).collect())
    assert first == second
    assert _files(lake.root) == written


def test_incremental_equals_full(spark, tiny_dir):
    report = jobs.incremental_equals_full(spark, tiny_dir).collect()
    assert len(report) == 8
    for r in report:
        assert r.rows_full == r.rows_incremental and r.mismatched == 0, r


def test_reprocess_keeps_old_bronze(spark, tiny_dir, lake):
    files, bookmarks, lines = _inputs(spark, tiny_dir)
    etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    old = _files(lake.bronze)
    fresh = etl.reprocess_all(spark, lake, files, lines)
    assert fresh.bronze != lake.bronze
    assert _files(lake.bronze) == old
    counts = etl.rows_per_file(spark, fresh)
    assert counts.agg(F.sum("row_count")).first()[0] == parsed_events(lines_of(lines, files)).count()


def test_day_refresh_run_equals_full_run(spark, tiny_dir):
    files, bookmarks, lines = _inputs(spark, tiny_dir)
    base = table_path(tiny_dir, "event_log")
    full = Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"), base_bronze=base)
    days = Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"), base_bronze=base)
    etl.publish_all(spark, days)
    counts_days = sorted(map(tuple, etl.run_etl(spark, days, files, lines, bookmarks, refresh="days").collect()))
    counts_full = sorted(map(tuple, etl.run_etl(spark, full, files, lines, bookmarks).collect()))
    assert counts_days == counts_full
    for name in ("top_products", "user_activity", "category_performance", "conversion_funnel", "hourly_revenue"):
        a = full.read_gold(spark, name)
        b = days.read_gold(spark, name).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
