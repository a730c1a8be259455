"""Event-time text and JSON-line typing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstream.functions.json_lines import parse_event_line
from shopstream.sources.landing import with_parsed
from shopstream.functions.timestamps import parse_event_time, utc_date, utc_hour

CASES = {
    "2025-03-05T14:23:45.123Z": dt.datetime(2025, 3, 5, 14, 23, 45, 123000),
    "2025-03-05T14:23:45.123456+00:00": dt.datetime(2025, 3, 5, 14, 23, 45, 123456),
    "2025-03-05T14:23:45-08:00": dt.datetime(2025, 3, 5, 22, 23, 45),
    "2025-03-05T14:23:45.5+05:30": dt.datetime(2025, 3, 5, 8, 53, 45, 500000),
    "2025-03-05 14:23:45": dt.datetime(2025, 3, 5, 14, 23, 45),
    "2024-02-29T00:00:00Z": dt.datetime(2024, 2, 29),
    "2025-02-29T00:00:00Z": None,
    "2025-13-45T99:99:99Z": None,
    "2025-03-05T24:00:00Z": None,
    "2025-03-05T14:23:45.1234567Z": None,
    "-8404-11-16T03:19:22.360-05:00": None,
    "2025-03-05": None,
    "14:23:45": None,
    "1741305131115": None,
    "03/15/2025 14:23:45": None,
    "not-a-time": None,
    "": None,
}


def test_event_time_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_event_time(F.col("t")).alias("v")).collect()}
    assert got == {**CASES, None: None}


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-03-05T23:30:00Z",)], "t string")
        r = df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("us"),
                      utc_date(parse_event_time(F.col("t"))).alias("d"), utc_hour(parse_event_time(F.col("t"))).alias("h")).first()
        assert r.us == int(dt.datetime(2025, 3, 5, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert r.d == dt.date(2025, 3, 5) and r.h == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_types(spark):
    lines = [
        '{"timestamp": "t", "user_id": "u", "quantity": 2, "price": 29.99, "client": "x"}',
        '{"user_id": 123, "price": "29.99", "quantity": 2.5}',
        '{"user_id": null}\r',
        "{broken",
        "",
        "[1, 2]",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.e for r in df.select(parse_event_line(F.col("value")).alias("e")).collect()]
    assert (got[0].timestamp, got[0].user_id, got[0].quantity, got[0].price) == ("t", "u", 2, D("29.99"))
    assert got[0].is_object and not got[0].wrong_type
    assert (got[1].user_id, got[1].price, got[1].quantity, got[1].wrong_type) == (None, None, None, True)
    assert got[2].is_object and got[2].user_id is None and not got[2].wrong_type
    assert [g.is_object for g in got[3:]] == [False, False, False]


def test_lines_of_a_table_are_parsed_once(spark):
    lines = spark.createDataFrame([('{"user_id": "u", "quantity": 2}',), ("{} {}",), ("[]",), (None,)], "value string")
    parsed = with_parsed(lines).select("value", "ev.*")
    assert [(row.user_id, row.quantity, row.is_object) for row in parsed.collect()] == [("u", 2, True), *[(None, None, False)] * 3]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") <= 2  # once as a value, once to see that nothing follows it
