"""Inputs that a landing zone can hold but the test tables don't. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream import jobs
from shopstream.functions.json_lines import parse_event_line
from shopstream.functions.timestamps import parse_event_time, utc_date, utc_hour, utc_hour_start
from shopstream.plans import etl
from shopstream.plans.lake import Lake
from shopstream.schema import BRONZE_SCHEMA
from shopstream.sources import landing, sinks

LINE = '{"timestamp":"2025-03-%02dT10:00:00Z","user_id":"u_1","event_type":"purchase","price":2,"quantity":3}'


def lines(spark, *rows):
    return spark.createDataFrame([("f1", n, value) for n, value in enumerate(rows)], "source_file string, line_no int, value string")


def files(spark, minute=0):
    return spark.createDataFrame([("f1", 1, dt.datetime(2025, 3, 1, 0, minute))], "file_path string, size_bytes long, modified_at timestamp")


@pytest.mark.parametrize("value, event", [
    ('{"user_id":"u"}', True), (' {"user_id":"u"} ', True), ('{"user_id":"u"} xyz', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1},"b":2', False), ("", False), ("[{}]", False),
])
def test_an_event_is_one_object_alone(spark, value, event):
    assert spark.createDataFrame([(value,)], "v string").select(parse_event_line(F.col("v"))["is_object"]).first()[0] is event


def test_times_far_from_now(spark):
    times = spark.createDataFrame([("9999-12-31T23:59:59.999999Z",), ("0001-01-01T00:00:00Z",)], "t string").select(parse_event_time(F.col("t")).alias("t"))
    found = times.select(utc_date("t").cast("string"), utc_hour("t"), F.date_format(utc_hour_start("t"), "HH:mm:ss")).collect()
    assert [tuple(row) for row in found] == [("9999-12-31", 23, "23:00:00"), ("0001-01-01", 0, "00:00:00")]


def test_blank_text_and_null_differ_in_csv(spark):
    rows = spark.createDataFrame([("a", None), ("b", ""), ("c", " ")], "k string, v string")
    path = os.path.join(tempfile.mkdtemp(), "csv")
    sinks.export_csv(rows, path)
    assert {x.k: x.v for x in sinks.read_csv(spark, path, rows.schema).collect()} == {"a": None, "b": "", "c": " "}


@pytest.mark.parametrize("landed", [[], ["{broken", ""], [LINE % 5]], ids=["empty file", "malformed lines", "valid lines"])
def test_ingest_on_a_new_lake(spark, landed):
    lake = Lake(tempfile.mkdtemp())
    etl.run_etl(spark, lake, files(spark), lines(spark, *landed)).collect()
    assert lake.read_bronze(spark).count() == sum("purchase" in line for line in landed)
    assert etl.read_bookmarks(spark, lake).count() == 1
    path = os.path.join(lake.root, "judged")
    valid, rejected = landing.write_judged_lines(lines(spark, *landed), path)
    assert landing.read_valid_events(spark, valid).count() + landing.read_quarantine(spark, rejected).count() == len(landed)


def test_a_second_attempt_replaces_the_first_in_full(spark):
    lake = Lake(tempfile.mkdtemp())
    etl.ingest_new_files(spark, lake, files(spark), lines(spark, LINE % 5, LINE % 6), run_id=7, commit=False)
    etl.ingest_new_files(spark, lake, files(spark, 1), lines(spark, LINE % 6), run_id=7)
    assert [x.timestamp for x in lake.read_bronze(spark).collect()] == ["2025-03-06T10:00:00Z"]


@pytest.mark.parametrize("event_type, hours", [("purchase", 3), ("search", 0)])
def test_hourly_stream_reads_a_table_of_many_files(spark, event_type, hours):
    folder = tempfile.mkdtemp()
    hour = F.concat(F.lit("2025-03-01T0"), F.col("id"), F.lit(":10:00Z"))
    columns = {"timestamp": hour, "event_type": F.lit(event_type), "price": F.lit(2), "quantity": F.lit(1)}
    events = spark.range(3).select(*(columns.get(x.name, F.lit(None)).cast(x.dataType).alias(x.name) for x in BRONZE_SCHEMA))
    events.repartition(3).write.parquet(os.path.join(folder, "event_log.parquet"))
    assert jobs.streaming_hourly_revenue(spark, folder).count() == hours
