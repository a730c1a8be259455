"""Replay of the landing zone into a fresh lake, one landing day at a time.

Each day is an ingest run of its own. Its files are committed when its bronze rows are
written, so a replay that stops goes on with the first day that isn't committed; what it had
written of that day is replaced. The old lake stays as it is, and the fresh one
can go on with scheduled runs afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.paths import landing_date
from shopstream.plans.etl import commit_bookmarks, read_bookmarks, run_id_of, stage_bronze
from shopstream.plans.lake import DaySet, Lake
from shopstream.sources.landing import new_landing_files
from shopstream.sources.sinks import fixed

#: Stands for the day of files whose path names none.
NO_DAY = dt.date(1970, 1, 1)


def waiting_days(spark: SparkSession, lake: Lake, files: DataFrame) -> list[dt.date]:
    """The landing days with files that the lake hasn't committed, oldest first."""
    day = F.coalesce(landing_date(F.col("file_path")), F.lit(NO_DAY)).alias("event_date")
    return list(DaySet.of(new_landing_files(files, read_bookmarks(spark, lake)).select(day)).dates)


def replay_day(spark: SparkSession, lake: Lake, files: DataFrame, lines: DataFrame, day: dt.date, commit: bool = True) -> None:
    """Writes the events of one landing day to the lake's bronze, in place of an earlier attempt's.

    Where ``lines`` is a table partitioned by ``landing_date``, only the day's own files are read.
    A day may lie in one large file, which one task reads, so its lines are dealt out before they are parsed.
    """

    def of_day(rows: DataFrame, path: str) -> DataFrame:
        own = F.col("landing_date") if "landing_date" in rows.columns else landing_date(F.col(path))
        return rows.filter(own == F.lit(day) if day != NO_DAY else own.isNull() | (own == F.lit(day)))

    run_id = run_id_of(dt.datetime.combine(day, dt.time()))
    landed = fixed(of_day(files, "file_path"))  # else the path's date would be looked up again for every line
    dealt = of_day(lines, "source_file").repartition(spark.sparkContext.defaultParallelism, "value")
    stage_bronze(spark, lake, dealt, landed, run_id)
    if commit:
        commit_bookmarks(spark, lake, read_bookmarks(spark, lake), landed, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def replay(spark: SparkSession, lake: Lake, files: DataFrame, lines: DataFrame) -> None:
    """Replays all days that the lake hasn't committed yet."""
    for day in waiting_days(spark, lake, files):
        replay_day(spark, lake, files, lines, day)
