"""A replay goes on where it stopped."""

from __future__ import annotations

import datetime as dt
from unittest import mock

from pyspark.sql import functions as F

from shopstream.plans import replay
from shopstream.plans.lake import Lake


def test_stopped_replay_goes_on(spark, tmp_path):
    paths = [f"events/year=2025/month=03/day=0{day}/hour=00/minute=05/{name}" for day in (1, 2, 3) for name in "ab"] + ["elsewhere"]
    files = spark.createDataFrame([(path, dt.datetime(2025, 4, 1)) for path in paths], "file_path string, modified_at timestamp")
    lines = spark.createDataFrame([(path, n, '{"user_id": "u"}') for path in paths for n in (1, 1, 2)], "source_file string, line_no int, value string")
    lake = Lake(str(tmp_path))
    days = replay.waiting_days(spark, lake, files)
    assert days == [replay.NO_DAY, *(dt.date(2025, 3, day) for day in (1, 2, 3))]
    replay.replay_day(spark, lake, files, lines, days[0])
    replay.replay_day(spark, lake, files, lines, days[1])
    other = lines.withColumn("value", F.lit('{"user_id": "died"}'))
    replay.replay_day(spark, lake, files, other, days[2], commit=False)
    assert replay.waiting_days(spark, lake, files) == days[2:]
    replay.replay(spark, lake, files, lines)
    assert replay.waiting_days(spark, lake, files) == []
    replay.replay(spark, lake, files, lines)
    found = lake.read_bronze(spark).groupBy("source_file", "user_id").count().collect()
    assert sorted(map(tuple, found)) == sorted((path, "u", 3) for path in paths)


def test_a_day_in_one_file_is_parsed_by_many_tasks(spark, tmp_path):
    path = "events/year=2025/month=03/day=01/hour=00/minute=05/a"
    files = spark.createDataFrame([(path, dt.datetime(2025, 4, 1))], "file_path string, modified_at timestamp")
    # Lines made up for the test.
    lines = spark.range(40, numPartitions=1).select(F.lit(path).alias("source_file"), F.lit(1).alias("line_no"), F.format_string('{"user_id": "u%d"}', "id").alias("value"))
    parts = []
    stage = replay.stage_bronze

    def watched(session, lake, dealt, *rest):
        parts.append(dealt.rdd.getNumPartitions())
        return stage(session, lake, dealt, *rest)

    with mock.patch.object(replay, "stage_bronze", watched):
        replay.replay(spark, Lake(str(tmp_path)), files, lines)
    assert parts == [spark.sparkContext.defaultParallelism] and parts[0] > 1
    assert Lake(str(tmp_path)).read_bronze(spark).select("user_id").distinct().count() == 40
