"""Versioned tables: readers see whole versions, and changes write only what they touch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.operators.silver import build_silver
from shopstream.plans import etl
from shopstream.plans.gold_audit import PUBLISHED_GOLD_SQL, audit_gold
from shopstream.plans.lake import BRONZE_COLUMNS, GOLD_TABLES, SILVER_TABLE, Lake
from shopstream.schema import EVENT_SCHEMA
from shopstream.sources.versions import VersionedTables
from tests.compare import assert_same, duck
from tests.fixtures import EDGE_EVENTS, edge_bronze


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def test_readers_see_whole_versions_only(spark, tmp_path):
    tables = VersionedTables(str(tmp_path))
    with tables.change(spark) as draft:
        draft.write("a", spark.range(3))
        draft.write("b", spark.range(3))
    begun = tables.newest(spark).read(spark, "a")
    with pytest.raises(InterruptedError), tables.change(spark) as draft:
        draft.write("a", spark.range(10))
        assert draft.read("a").count() == 10
        raise InterruptedError
    assert values(tables.newest(spark).read(spark, "a")) == [0, 1, 2]
    with tables.change(spark) as draft:
        draft.write("a", spark.range(5, 7))
    newest = tables.newest(spark)
    assert values(newest.read(spark, "a")) == [5, 6] and values(newest.read(spark, "b")) == [0, 1, 2]
    assert values(begun) == [0, 1, 2]


def test_partitions_change_one_by_one(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame([(d and dt.date(2025, 3, d), n) for d, n in pairs], "day date, n int")

    tables = VersionedTables(str(tmp_path))
    with tables.change(spark) as draft:
        draft.write("t", rows((1, 1), (2, 2), (3, 3), (None, 4)), "day")
    before = tables.newest(spark).tables["t"]["folders"]
    with tables.change(spark) as draft:
        draft.write("t", rows((2, 20), (4, 40), (None, 50)), "day", only=[dt.date(2025, 3, 2), dt.date(2025, 3, 3), dt.date(2025, 3, 4), None])
    newest = tables.newest(spark)
    assert values(newest.read(spark, "t").select("n")) == [1, 20, 40, 50]
    assert {part for part, folder in newest.tables["t"]["folders"].items() if before.get(part) == folder} == {"day=2025-03-01"}
    with tables.change(spark) as draft:
        draft.write("t", rows().limit(0), "day")
    assert tables.newest(spark).read(spark, "t").count() == 0


@pytest.fixture
def lake(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    edge_bronze(spark).selectExpr("*", "'f' AS source_file", "1L AS run_id").write.parquet(bronze)
    made = Lake(str(tmp_path / "lake"), base_bronze=bronze, user_buckets=4)
    etl.publish_all(spark, made, daily=("hourly_revenue", "category_daily", "daily_activity"))
    return made


def bronze_rows(spark, lake, events, run_id):
    rows = spark.createDataFrame(events, EVENT_SCHEMA).selectExpr("*", "'g' AS source_file", f"{run_id}L AS run_id")
    etl.replace_run(rows, lake, run_id)
    return rows.select(*BRONZE_COLUMNS)


def assert_equals_full_rebuild(spark, lake):
    full = build_silver(lake.read_bronze(spark))
    stored = lake.read_silver(spark)
    assert stored.exceptAll(full).count() == full.exceptAll(stored).count() == 0
    found = {row.table_name: row for row in audit_gold(spark, lake).collect()}
    assert set(found) == set(GOLD_TABLES)
    assert all((row.missing, row.extra, row.changed) == (0, 0, 0) for row in found.values()), found


def test_merged_run_equals_full_rebuild(spark, lake):
    _, _, _, _, purchase, conflicting, *_ = EDGE_EVENTS
    greater = (*conflicting[:6], conflicting[6] + 1, "toys", None)  # moves the event's revenue and category
    unpriced = ("2025-11-20T09:00:00Z", "u_9", "s_9", "purchase", "p_9", 1, None, "new", None)
    undated = ("not-a-time", "u_5", "s_5", "search", None, None, None, None, "lamp")
    etl.publish_run(spark, lake, bronze_rows(spark, lake, [purchase, greater, unpriced, undated], 2), 2)
    assert_equals_full_rebuild(spark, lake)


def test_failed_attempt_with_other_rows_leaves_no_trace(spark, lake):
    stale = ("2025-11-18T14:10:00Z", "u_1", "s_1", "purchase", "p_1", 90, EDGE_EVENTS[4][6], "books", None)
    etl.publish_run(spark, lake, bronze_rows(spark, lake, [stale], 2), 2)  # it failed after this, before its files were committed
    etl.publish_run(spark, lake, bronze_rows(spark, lake, [EDGE_EVENTS[0]], 2), 2)
    assert_equals_full_rebuild(spark, lake)


def test_run_reads_no_old_bronze_and_keeps_other_files(spark, lake):
    before = lake.published.newest(spark)
    rows = bronze_rows(spark, lake, [("2025-11-18T15:00:00Z", "u_1", "s_1", "page_view", "p_1", None, None, "books", None)], 2)
    spark.createDataFrame([], "x int").write.mode("overwrite").parquet(lake.base_bronze)  # to read it now would fail or lose rows
    etl.publish_run(spark, lake, rows, 2)
    after = lake.published.newest(spark)
    changed = {name: {p for p, f in after.tables[name]["folders"].items() if before.tables[name]["folders"].get(p) != f} for name in (SILVER_TABLE, "user_activity", "daily_activity")}
    assert changed[SILVER_TABLE] == changed["daily_activity"] == {"event_date=2025-11-18"} and len(changed["user_activity"]) == 1
    assert lake.read_silver(spark).count() == before.read(spark, SILVER_TABLE).count() + 1
    users = {row.user_id: row.total_events for row in lake.read_gold(spark, "user_activity").collect()}
    old = {row.user_id: row.total_events for row in before.read(spark, "user_activity").filter(F.col("user_id").isNotNull()).collect()}
    assert users == {**old, "u_1": old["u_1"] + 1}


def test_gold_stays_whole_through_a_failed_attempt(spark, tiny_dir):
    found = jobs.publish_gold(spark, tiny_dir)
    assert_same(found, duck(tiny_dir), PUBLISHED_GOLD_SQL)
