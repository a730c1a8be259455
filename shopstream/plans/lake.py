"""Where a pipeline keeps its layers.

``root`` holds bronze increments, silver, gold, ingest progress and stream
checkpoints. Scheduled runs publish silver and gold as versions, which readers
see whole; tables built on their own are plain folders. Bronze is the union of an optional *base* table, the bronze a
deployment already has, and the increments this pipeline appended, so
starting on an existing log never copies it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.timestamps import parse_event_time, utc_date
from shopstream.schema import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from shopstream.sources.tables import folder_names, path_exists
from shopstream.sources.versions import VersionedTables

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

INCREMENT_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("event_date", T.DateType())])

SILVER_TABLE = "events_cleaned"
# Bronze rows joined into few files, and the runs they are from.
BRONZE_TABLE, JOINED_RUNS = "bronze_events", "joined_runs"
# What each run added.
LEDGER = "run_ledger"
# Gold table names as the catalog publishes them.
GOLD_TABLES = ["hourly_revenue", "top_products", "user_activity", "category_performance", "conversion_funnel"]


# What the published gold tables hold besides, to be updated from changed events alone.
GOLD_HELPERS = ["rows", "known_amounts", "bucket"]


@dataclass(frozen=True)
class Lake:
    """``user_buckets`` is how many parts the per-user gold table has, which are updated one by one.
    Some 100 MB a part is a good size. A new number takes effect with the next full run."""

    root: str
    base_bronze: str | None = None
    user_buckets: int = 8

    @property
    def published(self) -> VersionedTables:
        """Silver and gold as scheduled runs publish them."""
        return VersionedTables(os.path.join(self.root, "published"))

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze", "events")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver", "events_cleaned")

    def gold(self, name: str) -> str:
        return os.path.join(self.root, "gold", name)

    @property
    def bookmarks(self) -> str:
        return os.path.join(self.root, "state", "file_bookmarks")

    @property
    def streamed_files(self) -> str:
        return os.path.join(self.root, "state", "streamed_files")

    @property
    def refreshed_runs(self) -> str:
        """The streamed runs whose rows are in silver."""
        return os.path.join(self.root, "state", "refreshed_runs")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine", "landing_lines")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def joined_runs(self, spark: SparkSession) -> set[int]:
        """The runs whose bronze rows are read from the joined files, not from their own."""
        newest = self.published.newest(spark)
        return {row.run_id for row in newest.read(spark, JOINED_RUNS).collect()} if JOINED_RUNS in newest else set()

    def read_run_files(self, spark: SparkSession, joined: set[int]) -> DataFrame:
        """The bronze rows in the runs' own files, without the joined runs."""
        names = [name for name in folder_names(spark, self.bronze) if "=" in name and int(name.split("=")[1]) not in joined]
        if not names:
            return spark.createDataFrame([], INCREMENT_SCHEMA)
        return spark.read.schema(INCREMENT_SCHEMA).option("basePath", self.bronze).parquet(*(os.path.join(self.bronze, name) for name in names))

    def read_increments(self, spark: SparkSession) -> DataFrame:
        """Appended bronze rows with their ``event_date``; none where no run has written an event."""
        newest = self.published.newest(spark)
        if BRONZE_TABLE not in newest:
            return spark.read.schema(INCREMENT_SCHEMA).parquet(self.bronze)
        joined = self.joined_runs(spark)
        return newest.read(spark, BRONZE_TABLE).filter(F.col("run_id").isin(joined)).unionByName(self.read_run_files(spark, joined))

    def read_bronze(self, spark: SparkSession) -> DataFrame:
        """All bronze rows: the base table plus every appended increment."""
        parts = []
        if self.base_bronze:
            parts.append(spark.read.parquet(self.base_bronze).select(*BRONZE_COLUMNS))
        if path_exists(spark, self.bronze):
            parts.append(self.read_increments(spark).select(*BRONZE_COLUMNS))
        if not parts:
            return spark.createDataFrame([], BRONZE_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def read_bronze_days(self, spark: SparkSession, days: "DaySet") -> DataFrame:
        """Bronze rows whose event_date is in ``days``.

        Increments are pruned on their event_date partitions; the base table is
        filtered on the date parsed from its timestamp text.
        """
        parts = []
        if self.base_bronze:
            base = spark.read.parquet(self.base_bronze).select(*BRONZE_COLUMNS)
            parts.append(base.filter(days.contains(utc_date(parse_event_time(F.col("timestamp"))))))
        if path_exists(spark, self.bronze):
            inc = self.read_increments(spark)
            parts.append(inc.filter(days.contains(F.col("event_date"))).select(*BRONZE_COLUMNS))
        if not parts:
            return spark.createDataFrame([], BRONZE_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """Silver as last published, else as written to its folder, in column order."""
        newest = self.published.newest(spark)
        if SILVER_TABLE in newest:
            return newest.read(spark, SILVER_TABLE).select(*SILVER_COLUMNS)
        return spark.read.schema(SILVER_SCHEMA).parquet(self.silver).select(*SILVER_COLUMNS)

    def read_gold(self, spark: SparkSession, name: str) -> DataFrame:
        """A gold table as last published, else as written to its folder."""
        newest = self.published.newest(spark)
        return newest.read(spark, name).drop(*GOLD_HELPERS) if name in newest else spark.read.parquet(self.gold(name))

    def has_gold(self, spark: SparkSession, name: str) -> bool:
        return name in self.published.newest(spark) or path_exists(spark, self.gold(name))


@dataclass(frozen=True)
class DaySet:
    """A set of event dates, where ``None`` stands for the NULL-date group."""

    dates: tuple
    with_null: bool

    @staticmethod
    def of(df: DataFrame, column: str = "event_date") -> "DaySet":
        """The distinct dates of a column: one row per calendar day at most."""
        found = [r[0] for r in df.select(column).distinct().collect()]
        return DaySet(tuple(sorted(d for d in found if d is not None)), any(d is None for d in found))

    def contains(self, col) -> "F.Column":
        cond = col.isin(*self.dates) if self.dates else F.lit(False)
        return (cond | col.isNull()) if self.with_null else cond

    def values(self) -> list:
        return [*self.dates, *([None] if self.with_null else [])]

    def is_empty(self) -> bool:
        return not self.dates and not self.with_null
