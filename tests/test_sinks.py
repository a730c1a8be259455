"""CSV export, landing files and catalog publication round trips."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from shopstream import jobs
from shopstream.sources import sinks
from shopstream.sources.catalog import register_table
from shopstream.sources.tables import read_table


def test_csv_round_trip_keeps_awkward_text(spark):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("s", T.StringType()),
                           T.StructField("n", T.LongType())])
    # Made-up values with commas, quotes, line breaks, spaces and NULLs.
    rows = [(dt.date(2025, 3, 1), 'a, "quoted"\nline', 1), (None, " padded ", None), (dt.date(2025, 3, 2), None, 3)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_export_is_capped_at_1000(spark, small_dir):
    assert jobs.export_report_csv(spark, small_dir).count() == min(1000, jobs.category_daily(spark, small_dir).count())


def test_landing_files_round_trip(spark, tiny_dir):
    back = jobs.write_landing_files(spark, tiny_dir)
    events = read_table(spark, tiny_dir, "event_log")
    nine = events.columns[:9]
    assert back.count() == events.count()
    assert back.select(*nine).exceptAll(events.select(*nine)).count() == 0


def test_register_twice_same_listing(spark, tiny_dir):
    first = sorted(map(tuple, jobs.register_layers(spark, tiny_dir).collect()))
    second = sorted(map(tuple, jobs.register_layers(spark, tiny_dir).collect()))
    assert first == second and len(first) == 7
    assert all(r[2] > 0 for r in first)


def test_landing_folder_prunes_minute_folders(spark, tiny_dir):
    from shopstream.sources.landing import read_landing_folder

    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp") + "/events"
    events = read_table(spark, tiny_dir, "event_log")
    sinks.write_landing(events, root)
    window = read_landing_folder(spark, root, "2025-03-05 00:00", "2025-03-06 00:00")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:400]
    expected = events.filter("source_file LIKE '%/year=2025/month=03/day=05/%'").count()
    assert window.count() == expected
    files = [r.source_file for r in window.select("source_file").distinct().collect()]
    assert files and all("/year=2025/month=03/day=05/" in f for f in files)


def test_registering_keeps_managed_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS bronze")
    spark.range(5).write.saveAsTable("bronze.kept")
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "bronze", "kept", path)
    assert spark.table("bronze.kept").count() == 5
    spark.sql("DROP TABLE bronze.kept")
