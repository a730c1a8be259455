"""The ETL run: ingest new landing files, rebuild silver and gold, commit.

Ingest is replay-safe. A run writes its bronze rows into the partition
``run_id=<id>`` with dynamic partition overwrite, and records the files it
read (the *bookmarks*) only after every layer is written. A run that fails
before committing leaves the bookmarks unchanged, so the restart finds the
same new files, derives the same run id and replaces, rather than adds to, the
failed attempt's bronze rows.

Bookmarks are a table of commits. Each run adds its own files as one file under
``version=<run_id>``, which appears whole or not at all; readers take the newest
row of each path. Bookmarks that a deployment brings along become version 0.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import gold
from shopstream.operators.silver import build_silver_by_day
from shopstream.functions.timestamps import parse_event_time, utc_date
from shopstream.plans import incremental, ledger
from shopstream.plans.lake import BRONZE_COLUMNS, GOLD_TABLES, JOINED_RUNS, LEDGER, SILVER_TABLE, Lake
from shopstream.schema import BOOKMARK_SCHEMA
from shopstream.sources.landing import INGEST_NEW_FILES_SQL, lines_of, new_landing_files, parsed_events
from shopstream.sources.sinks import fixed, overwrite_layer, overwrite_partitions
from shopstream.sources.tables import path_exists

RUN_HOURS = 6


def run_id_of(moment: dt.datetime) -> int:
    """``yyyymmddhh`` of a run's start."""
    return int(moment.strftime("%Y%m%d%H"))


def next_run_id(bookmarks: DataFrame) -> int:
    """The scheduled slot after the newest committed run (runs every 6 hours)."""
    last = bookmarks.agg(F.max("run_id")).first()[0]
    if last is None:
        return run_id_of(dt.datetime(1970, 1, 1))
    start = dt.datetime.strptime(str(last), "%Y%m%d%H") + dt.timedelta(hours=RUN_HOURS)
    return run_id_of(start)


def _has_progress(spark: SparkSession, lake: Lake) -> bool:
    return path_exists(spark, os.path.join(lake.bookmarks, "version=0", "_SUCCESS"))


def read_bookmarks(spark: SparkSession, lake: Lake, initial: DataFrame | None = None) -> DataFrame:
    """The newest commit of each file; before the first commit ``initial``, else none."""
    names = BOOKMARK_SCHEMA.fieldNames()
    if _has_progress(spark, lake):
        schema = T.StructType(BOOKMARK_SCHEMA.fields + [T.StructField("version", T.LongType())])
        commits = spark.read.schema(schema).parquet(lake.bookmarks)
        newest = commits.groupBy("file_path").agg(F.max(F.struct("version", *names[1:])).alias("newest"))
        return newest.select("file_path", *(F.col(f"newest.{n}").alias(n) for n in names[1:]))
    if initial is not None:
        return initial.select(*names)
    return spark.createDataFrame([], BOOKMARK_SCHEMA)


def commit_bookmarks(
    spark: SparkSession, lake: Lake, current: DataFrame, files: DataFrame, run_id: int, committed_at: dt.datetime
) -> None:
    """Records ``files`` as read by a run. The first commit of a lake keeps ``current`` too."""
    if not _has_progress(spark, lake):
        current.write.mode("overwrite").parquet(os.path.join(lake.bookmarks, "version=0"))
    added = files.select(
        "file_path", "modified_at", F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
    )
    added.coalesce(1).write.mode("overwrite").parquet(os.path.join(lake.bookmarks, f"version={run_id}"))


def stage_bronze(spark: SparkSession, lake: Lake, lines: DataFrame, files: DataFrame, run_id: int) -> DataFrame:
    """Writes the parsed lines of ``files`` as bronze partition ``run_id`` and
    returns those rows read back. Rewriting a run replaces its partition."""
    rows = parsed_events(lines_of(lines, files)).withColumn("run_id", F.lit(run_id).cast("bigint"))
    replace_run(rows, lake, run_id)
    return lake.read_increments(spark).filter(F.col("run_id") == run_id).select(*BRONZE_COLUMNS)


def replace_run(rows: DataFrame, lake: Lake, run_id: int) -> None:
    """Writes the bronze rows of one run in place of all that an earlier attempt left."""
    dated = rows.drop("run_id").withColumn("event_date", utc_date(parse_event_time(F.col("timestamp"))))
    overwrite_layer(dated, os.path.join(lake.bronze, f"run_id={run_id}"), ["event_date"])
    joined = lake.joined_runs(rows.sparkSession)
    if run_id in joined:  # from here on, readers take the run's new rows instead of the joined ones
        with lake.published.change(rows.sparkSession) as draft:
            draft.write(JOINED_RUNS, rows.sparkSession.createDataFrame([(run,) for run in joined - {run_id}], "run_id bigint"))


def append_bronze(rows: DataFrame, lake: Lake) -> None:
    """Writes bronze rows partitioned by ``run_id`` and ``event_date``.

    The date partition lets a day-level silver refresh prune bronze. Of runs that
    are written again, only the days that ``rows`` holds are replaced.
    """
    dated = rows.withColumn("event_date", utc_date(parse_event_time(F.col("timestamp"))))
    overwrite_partitions(dated, lake.bronze, ["run_id", "event_date"])


@dataclass
class Ingest:
    run_id: int
    files: DataFrame
    rows: DataFrame | None


def ingest_new_files(
    spark: SparkSession,
    lake: Lake,
    files: DataFrame,
    lines: DataFrame,
    initial_bookmarks: DataFrame | None = None,
    run_id: int | None = None,
    commit: bool = True,
) -> Ingest:
    """Appends the events of new or rewritten files to bronze, then commits them.

    With nothing new, nothing is written and ``rows`` is None.
    """
    current = read_bookmarks(spark, lake, initial_bookmarks)
    new = fixed(new_landing_files(files, current).select("file_path", "modified_at"))
    run = run_id if run_id is not None else next_run_id(current)
    if new.isEmpty():
        return Ingest(run, new, None)
    rows = stage_bronze(spark, lake, lines, new, run)
    if commit:
        commit_bookmarks(spark, lake, current, new, run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return Ingest(run, new, rows)


def rebuild_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver from all of bronze in its own folder, partitioned by event_date."""
    overwrite_layer(build_silver_by_day(lake.read_bronze(spark)), lake.silver, ["event_date"], dealt=True)
    return lake.read_silver(spark)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables of an ETL run, by catalog name."""
    return {
        "hourly_revenue": gold.hourly_revenue(silver),
        "top_products": gold.product_leaderboard(silver),
        "user_activity": gold.user_profile(silver),
        "category_performance": gold.category_totals(silver),
        "conversion_funnel": gold.funnel_summary(silver),
    }


def rebuild_gold(spark: SparkSession, lake: Lake, daily: tuple[str, ...] = ()) -> None:
    """The five gold tables from all of silver, and the ones per day that ``daily`` names, written at once."""
    silver = lake.read_silver(spark)
    tables = gold_tables(silver) | {name: incremental.DAILY_TABLES[name](silver) for name in daily}
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: overwrite_layer(tables[name], lake.gold(name)), tables))


def run_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per layer table after a run, counted in one Spark job."""
    parts = [lake.read_bronze(spark).agg(F.lit("bronze").alias("layer"), F.lit("events").alias("table_name"),
                                         F.count(F.lit(1)).alias("row_count"))]
    parts.append(lake.read_silver(spark).agg(F.lit("silver").alias("layer"),
                                                     F.lit("events_cleaned").alias("table_name"),
                                                     F.count(F.lit(1)).alias("row_count")))
    for name in GOLD_TABLES:
        parts.append(lake.read_gold(spark, name).agg(F.lit("gold").alias("layer"), F.lit(name).alias("table_name"),
                                                             F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def publish_all(spark: SparkSession, lake: Lake, run_id: int = 0, daily: tuple[str, ...] = ("hourly_revenue",)) -> None:
    """Publishes silver and gold, made anew from all of bronze, as one version."""
    with lake.published.change(spark, run_id) as draft:
        draft.write(SILVER_TABLE, build_silver_by_day(lake.read_bronze(spark)), "event_date", dealt=True)
        incremental.build_gold(draft, lake, daily)


def start_ledger(spark: SparkSession, lake: Lake) -> None:
    """Publishes control totals of all runs so far. Runs that merge their rows add theirs from then on."""
    with lake.published.change(spark, lake.published.newest(spark).run_id) as draft:
        draft.write(LEDGER, ledger.ledger_of(lake.read_bronze(spark)).coalesce(1))


def publish_run(spark: SparkSession, lake: Lake, rows: DataFrame, run_id: int, with_gold: bool = True) -> None:
    """Publishes silver and gold with a run's new bronze rows merged in, as one version.

    It starts from what earlier runs have published: a failed attempt of the same run, whose
    files may have changed since, leaves no trace.
    """
    base, days = lake.published.newest(spark, before_run=run_id), incremental.touched_days(rows)
    with lake.published.change(spark, run_id, base) as draft:
        incremental.merge_silver(draft, rows, days)
        if with_gold:
            incremental.refresh_gold(draft, lake, days)
        if LEDGER in base:
            ledger.add_run(draft, rows, run_id, days)


def run_etl(
    spark: SparkSession,
    lake: Lake,
    files: DataFrame,
    lines: DataFrame,
    initial_bookmarks: DataFrame | None = None,
    refresh: str = "full",
) -> DataFrame:
    """One scheduled run; returns rows per table.

    ``refresh="full"`` makes silver from all of bronze and every gold table from silver.
    ``refresh="days"`` merges the new rows into what earlier runs published, which gives
    the same tables at a cost that follows the increment rather than the history. Either way,
    readers get all new tables at once when they are complete. With no new file and
    layers already published, nothing is written and the current counts are returned.
    """
    current = read_bookmarks(spark, lake, initial_bookmarks)
    new = fixed(new_landing_files(files, current).select("file_path", "modified_at"))
    run = next_run_id(current)
    built = SILVER_TABLE in lake.published.newest(spark, before_run=run)
    if new.isEmpty():
        if not built:
            publish_all(spark, lake)
        return run_counts(spark, lake)
    rows = stage_bronze(spark, lake, lines, new, run)
    if refresh == "days" and built:
        publish_run(spark, lake, rows, run)
    else:
        publish_all(spark, lake, run)
    commit_bookmarks(spark, lake, current, new, run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return run_counts(spark, lake)


def reprocess_all(spark: SparkSession, lake: Lake, files: DataFrame, lines: DataFrame) -> Lake:
    """Forgets ingest progress and replays every listed file into a fresh lake.

    The fresh lake has its own bronze location and no bookmarks, so every file
    still in the landing zone is new to it; the old bronze is never touched.
    Returns the fresh lake.
    """
    fresh = Lake(os.path.join(lake.root, f"replay-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"))
    ingest_new_files(spark, fresh, files, lines, initial_bookmarks=None)
    return fresh


def rows_per_file(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per source file in a lake's bronze increments."""
    if not path_exists(spark, lake.bronze):
        return spark.createDataFrame([], "source_file string, row_count bigint")
    return lake.read_increments(spark).groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))

# Reference SQL (DuckDB): rows per new file after a failed and restarted ingest.
RESUMED_FILE_ROWS_SQL = f"SELECT source_file, COUNT(*) AS row_count FROM ({INGEST_NEW_FILES_SQL.strip()}) GROUP BY source_file"


def adopt_base_bronze(spark: SparkSession, lake: Lake) -> Lake:
    """Rewrites the base bronze into the lake's own ``run_id``/``event_date``
    layout, once, and returns the lake without a base.

    A day-level refresh prunes the lake's bronze on ``event_date`` but must scan
    an unpartitioned base in full, so long-running deployments adopt the base
    first. The rewrite is idempotent: each run's partitions are replaced.
    """
    if not lake.base_bronze:
        return lake
    append_bronze(spark.read.parquet(lake.base_bronze).select(*BRONZE_COLUMNS), lake)
    return Lake(lake.root)


def _etl_run_sql() -> str:
    from shopstream.sources.catalog import _gold_counts_sql, _with_bronze_silver

    appended = INGEST_NEW_FILES_SQL.strip()
    bronze = (
        "SELECT \"timestamp\", user_id, session_id, event_type, product_id, quantity, price, category, search_query "
        "FROM event_log UNION ALL SELECT \"timestamp\", user_id, session_id, event_type, product_id, quantity, price, "
        f"category, search_query FROM ({appended})"
    )
    body = f"SELECT * FROM ({_gold_counts_sql()}) UNION ALL SELECT 'bronze', 'events', COUNT(*) FROM bronze"
    return _with_bronze_silver(bronze, body)


# Reference SQL (DuckDB): rows per table after one run over the input tables.
ETL_RUN_SQL = _etl_run_sql()
