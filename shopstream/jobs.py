"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``event_log.parquet`` and the
other input tables, and returns its result as a DataFrame. Jobs that publish
tables write them under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.config import new_work_dir, shared_root, use_utc
from shopstream.operators import behaviour, experiments, features, gold, quality, reports, silver as silver_ops, visits
from shopstream.functions.paths import partition_path, path_parts
from shopstream.plans import compaction, etl, gold_audit, incremental, ledger, sql_reports
from shopstream.plans.lake import BRONZE_TABLE, GOLD_TABLES, LEDGER, SILVER_TABLE, Lake
from shopstream.schema import BRONZE_SCHEMA, EVENT_FIELDS, PATH_PARTS
from shopstream.sources import catalog, landing, sinks
from shopstream.sources.sinks import fixed, overwrite_layer
from shopstream.sources.tables import is_folder, path_exists, read_table, table_path
from shopstream.streaming import hourly


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from the bronze log ``event_log``."""
    use_utc(spark)
    return silver_ops.build_silver(read_table(spark, tables_dir, "event_log"))


def _silver_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same silver, to be written by day."""
    use_utc(spark)
    return silver_ops.build_silver_by_day(read_table(spark, tables_dir, "event_log"))


def _publish(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    lake = Lake(new_work_dir(spark, job))
    overwrite_layer(df, lake.gold(table))
    return lake.read_gold(spark, table)


# ---- silver -----------------------------------------------------------------


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes silver partitioned by event_date (overwrite) and reads it back."""
    lake = Lake(new_work_dir(spark, "build_silver"))
    overwrite_layer(_silver_by_day(spark, tables_dir), lake.silver, ["event_date"], dealt=True)
    return lake.read_silver(spark)


def normalize_blank_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.normalize_blank_fields(read_table(spark, tables_dir, "event_log"))


def conform_declared_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.conform_declared_silver(silver_of(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.preview_rows(silver_of(spark, tables_dir), n)


# ---- gold -------------------------------------------------------------------


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = gold.hourly_revenue(silver_of(spark, tables_dir))
    return gold.sort_hourly(_publish(spark, hourly, "hourly_revenue", "hourly_revenue"))


def hourly_revenue_report(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """The gold hourly table of ``lake`` in time order; where there is none, it is built from ``event_log``."""
    if lake and lake.has_gold(spark, "hourly_revenue"):
        return gold.sort_hourly(lake.read_gold(spark, "hourly_revenue"))
    return hourly_revenue(spark, tables_dir)


def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = gold.product_leaderboard(silver_of(spark, tables_dir))
    published = _publish(spark, top, "product_leaderboard", "top_products")
    return published.orderBy(F.col("event_count").desc(), F.col("product_id").asc_nulls_last(), F.col("category").asc_nulls_last())


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, gold.user_profile(silver_of(spark, tables_dir)), "user_profile", "user_activity")


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = gold.category_totals(silver_of(spark, tables_dir))
    published = _publish(spark, totals, "category_totals", "category_performance")
    return published.orderBy(F.col("revenue").desc_nulls_last(), F.col("category"))


def user_funnel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.user_funnel_flags(silver_of(spark, tables_dir))


def funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, gold.funnel_summary(silver_of(spark, tables_dir)), "funnel_summary", "conversion_funnel")


# ---- reports ----------------------------------------------------------------


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_funnel(silver_of(spark, tables_dir))


def top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_viewed_products(silver_of(spark, tables_dir))


def ranked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ranked_products(silver_of(spark, tables_dir))


def top_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_funnel_counts(silver_of(spark, tables_dir))


def funnel_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_ratios(silver_of(spark, tables_dir))


def funnel_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_percentages(silver_of(spark, tables_dir))


def top_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_purchased_products(silver_of(spark, tables_dir))


def product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_status(silver_of(spark, tables_dir))


def catalog_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "product_catalog")
    return reports.catalog_funnel(silver_of(spark, tables_dir), catalog)


def category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_category_daily(reports.category_daily(silver_of(spark, tables_dir)))


def category_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_daily_rank(reports.category_daily(silver_of(spark, tables_dir)))


def category_events_since(spark: SparkSession, tables_dir: str, since: str = "2025-03-15") -> DataFrame:
    return reports.category_events_since(reports.category_daily(silver_of(spark, tables_dir)), since)


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_revenue(silver_of(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_activity(silver_of(spark, tables_dir)).orderBy(F.col("event_date").asc_nulls_last())


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sessions_per_user(reports.daily_activity(silver_of(spark, tables_dir)))


def daily_user_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_user_trend(reports.daily_activity(silver_of(spark, tables_dir)))


def approx_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_activity(silver_of(spark, tables_dir))


def daily_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_kpi_summary(silver_of(spark, tables_dir))


def hourly_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.sort_hourly(reports.hourly_order_value(gold.hourly_revenue(silver_of(spark, tables_dir))))


def latest_revenue_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_revenue_hours(gold.hourly_revenue(silver_of(spark, tables_dir)))


def available_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.available_dates(silver_of(spark, tables_dir))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.data_freshness(silver_of(spark, tables_dir))


def volume_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_drop_alerts(spark, silver_of(spark, tables_dir))


# ---- behaviour --------------------------------------------------------------


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.abandoned_carts(silver_of(spark, tables_dir))


def search_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.search_revenue(silver_of(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.user_retention(read_table(spark, tables_dir, "event_log"))


def bot_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.bot_accounts(silver_of(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.bought_together(read_table(spark, tables_dir, "event_log"))


# ---- landing zone -----------------------------------------------------------


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "file_bookmarks"),
        read_table(spark, tables_dir, "landing_lines"),
    )


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_raw_events(read_table(spark, tables_dir, "landing_lines"))


def read_landing_partitions(
    spark: SparkSession, tables_dir: str, since: str = "2025-03-29 00:00", until: str = "2025-03-30 00:00"
) -> DataFrame:
    return landing.read_landing_partitions(read_table(spark, tables_dir, "landing_lines"), since, until)


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes valid events and rejected lines (with reasons) in one pass;
    returns the quarantine table read back."""
    lake = Lake(new_work_dir(spark, "quarantine_events"))
    _, quarantine = landing.write_judged_lines(read_table(spark, tables_dir, "landing_lines"), lake.quarantine)
    return landing.read_quarantine(spark, quarantine)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, bookmarks, lines = _landing(spark, tables_dir)
    return landing.landing_file_audit(landing.new_landing_files(files, bookmarks), lines)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.schema_drift_report(read_table(spark, tables_dir, "landing_lines"))


def changed_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, bookmarks, _ = _landing(spark, tables_dir)
    return quality.changed_landing_files(files, bookmarks)


def expired_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expired_landing_files(read_table(spark, tables_dir, "event_log"), read_table(spark, tables_dir, "landing_files"))


# ---- bronze audits ----------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(read_table(spark, tables_dir, "event_log"))


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_audit(read_table(spark, tables_dir, "event_log"))


def reprocessing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reprocessing_audit(read_table(spark, tables_dir, "event_log"))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.late_event_report(read_table(spark, tables_dir, "event_log"))


def unknown_product_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_product_events(silver_of(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


# ---- gold checks ------------------------------------------------------------


def _materialized_silver(spark: SparkSession, tables_dir: str, job: str) -> tuple[Lake, DataFrame]:
    """Writes silver once so several gold computations read it, not bronze."""
    lake = Lake(new_work_dir(spark, job), base_bronze=table_path(tables_dir, "event_log"))
    overwrite_layer(_silver_by_day(spark, tables_dir), lake.silver, ["event_date"], dealt=True)
    return lake, lake.read_silver(spark)


def gold_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, silver = _materialized_silver(spark, tables_dir, "gold_invariants")
    return quality.gold_invariants(silver)


def reconcile_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, silver = _materialized_silver(spark, tables_dir, "reconcile_gold")
    return quality.reconcile_gold(silver)


def audit_published_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold published over ``event_log``, against silver after the new landing files came in."""
    lake = _pipeline_lake(spark, tables_dir, "audit_published_gold")
    etl.rebuild_silver(spark, lake)
    etl.rebuild_gold(spark, lake)
    files, bookmarks, lines = _landing(spark, tables_dir)
    etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    etl.rebuild_silver(spark, lake)
    return gold_audit.audit_gold(spark, lake)


def publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers find after gold is published, after an attempt to renew it that dies half-way, and after the retry."""
    lake = _pipeline_lake(spark, tables_dir, "publish_gold")
    files, bookmarks, lines = _landing(spark, tables_dir)
    found = []

    def publish(attempt: str, silver: DataFrame, dies_after: int | None = None) -> None:
        with suppress(InterruptedError), lake.published.change(spark) as draft:
            for done, (name, rows) in enumerate(etl.gold_tables(silver).items()):
                if done == dies_after:
                    raise InterruptedError(f"{attempt}: died before {name} was written")
                draft.write(name, rows)
        found.append(gold_audit.gold_totals(spark, lake).select(F.lit(attempt).alias("attempt"), "*"))

    publish("first", etl.rebuild_silver(spark, lake))
    etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    silver = fixed(silver_ops.build_silver(lake.read_bronze(spark)))
    publish("failed", silver, dies_after=2)
    publish("retried", silver)
    return reduce(DataFrame.unionByName, found)


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ingest run added to bronze, silver and revenue.

    The published version also holds ``ledger_check``, where the ledger's sums stand beside those of the stored layers.
    """
    lake = _pipeline_lake(spark, tables_dir, "run_ledger")
    etl.publish_all(spark, lake)
    etl.start_ledger(spark, lake)
    with lake.published.change(spark) as draft:
        draft.write("ledger_check", ledger.reconcile_ledger(spark, lake))
    return lake.published.newest(spark).read(spark, LEDGER)


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds silver and the five gold tables, then counts every layer table."""
    lake, _ = _materialized_silver(spark, tables_dir, "layer_counts")
    etl.rebuild_gold(spark, lake)
    tables = [("bronze", "events", table_path(tables_dir, "event_log")), ("silver", "events_cleaned", lake.silver)]
    tables += [("gold", name, lake.gold(name)) for name in GOLD_TABLES]
    return quality.layer_counts(spark, tables)


# ---- pipeline ---------------------------------------------------------------


def _pipeline_lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    use_utc(spark)
    return Lake(new_work_dir(spark, job), base_bronze=table_path(tables_dir, "event_log"))


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run over the existing bronze log and the new landing files."""
    lake = _pipeline_lake(spark, tables_dir, "etl_run")
    files, bookmarks, lines = _landing(spark, tables_dir)
    return etl.run_etl(spark, lake, files, lines, bookmarks)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends new files' events to bronze, commits them, returns the appended rows."""
    lake = _pipeline_lake(spark, tables_dir, "ingest_new_files")
    files, bookmarks, lines = _landing(spark, tables_dir)
    done = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    if done.rows is None:
        return spark.createDataFrame([], BRONZE_SCHEMA).select(*EVENT_FIELDS, "source_file")
    return done.rows.select(*EVENT_FIELDS, "source_file")


def compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """event_log as its runs left it, a file for each run and day, joined into a file or a few per day."""
    use_utc(spark)
    lake = Lake(new_work_dir(spark, "compact_bronze"))
    etl.append_bronze(read_table(spark, tables_dir, "event_log"), lake)
    before = compaction.files_per_day(lake.read_increments(spark)).select(F.col("event_date").alias("day"), F.col("files").alias("files_before"))
    compaction.compact_bronze(spark, lake)
    after = compaction.files_per_day(lake.published.newest(spark).read(spark, BRONZE_TABLE)).select(F.col("event_date").alias("new_day"), F.col("files").alias("files_after"))
    rows = lake.read_increments(spark).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
    both = rows.join(before, F.col("event_date").eqNullSafe(F.col("day"))).join(after, F.col("event_date").eqNullSafe(F.col("new_day")))
    return both.select("event_date", "row_count", "files_before", "files_after")


def resume_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ingest that wrote bronze but failed before committing, started again."""
    lake = _pipeline_lake(spark, tables_dir, "resume_after_failure")
    files, bookmarks, lines = _landing(spark, tables_dir)
    failed = etl.ingest_new_files(spark, lake, files, lines, bookmarks, commit=False)
    retried = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    if retried.rows is None:
        return spark.createDataFrame([], "source_file string, row_count bigint")
    assert retried.run_id == failed.run_id
    bronze = spark.read.parquet(lake.bronze).filter(F.col("run_id") == retried.run_id)
    return bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def refresh_silver_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full silver over event_log, then an ingest whose rows are merged into the days they touch."""
    lake = _pipeline_lake(spark, tables_dir, "refresh_silver_days")
    files, bookmarks, lines = _landing(spark, tables_dir)
    with lake.published.change(spark) as draft:
        draft.write(SILVER_TABLE, _silver_by_day(spark, tables_dir), "event_date", dealt=True)
    done = etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    if done.rows is not None:
        etl.publish_run(spark, lake, done.rows, done.run_id, with_gold=False)
    return lake.read_silver(spark)


def _incremental_lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    """Silver and gold published over event_log, then one scheduled run merged into them."""
    lake = _pipeline_lake(spark, tables_dir, job)
    files, bookmarks, lines = _landing(spark, tables_dir)
    etl.publish_all(spark, lake, daily=tuple(incremental.DAILY_TABLES))
    etl.run_etl(spark, lake, files, lines, bookmarks, refresh="days")
    return lake


def _full_lake(spark: SparkSession, tables_dir: str, job: str) -> Lake:
    """Bronze = event_log plus the new files in one ingest; silver and every
    gold table rebuilt from scratch by their direct definitions."""
    lake = _pipeline_lake(spark, tables_dir, job)
    files, bookmarks, lines = _landing(spark, tables_dir)
    etl.ingest_new_files(spark, lake, files, lines, bookmarks)
    etl.rebuild_silver(spark, lake)
    etl.rebuild_gold(spark, lake, daily=("category_daily", "daily_activity"))
    return lake


def _both_lakes(spark: SparkSession, tables_dir: str, job: str) -> tuple[Lake, Lake]:
    """The incremental and the full lake, made side by side: neither needs the other, and
    the small steps and last tasks of one leave room for the tasks of the other."""
    shared_root(spark)
    with ThreadPoolExecutor(2) as pool:
        inc = pool.submit(_incremental_lake, spark, tables_dir, job)
        full = pool.submit(_full_lake, spark, tables_dir, f"{job}-full")
        return inc.result(), full.result()


def _compared_tables(spark: SparkSession, full: Lake, inc: Lake, names: list[str]) -> DataFrame:
    def table(lake: Lake, name: str) -> DataFrame:
        return lake.read_silver(spark) if name == SILVER_TABLE else lake.read_gold(spark, name)

    return incremental.mismatch_report({name: (table(full, name), table(inc, name)) for name in names})


def refresh_gold_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold refreshed for the touched days only, compared with a full rebuild."""
    inc, full = _both_lakes(spark, tables_dir, "refresh_gold_days")
    names = ["hourly_revenue", "category_daily", "daily_activity", *[g for g in GOLD_TABLES if g != "hourly_revenue"]]
    return _compared_tables(spark, full, inc, names)


def incremental_equals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold after a batched, day-refreshed ingest versus one full rebuild."""
    inc, full = _both_lakes(spark, tables_dir, "incremental_equals_full")
    names = [SILVER_TABLE, *GOLD_TABLES, "category_daily", "daily_activity"]
    return _compared_tables(spark, full, inc, names)


# ---- sinks and catalog ------------------------------------------------------


def write_partitioned_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze by landing minute and silver by event day, counted per partition."""
    lake = _pipeline_lake(spark, tables_dir, "write_partitioned_layers")
    raw = read_table(spark, tables_dir, "event_log")
    bronze = raw.select("*", *path_parts(F.col("source_file")))
    sinks.write_partitioned(bronze, lake.bronze, PATH_PARTS)
    sinks.write_partitioned(silver_ops.build_silver(raw), lake.silver, ["event_date"])
    parts_schema = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(p, T.StringType()) for p in PATH_PARTS])
    bronze_back = spark.read.schema(parts_schema).parquet(lake.bronze)
    bronze_counts = bronze_back.groupBy(*PATH_PARTS).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze").alias("layer"),
        partition_path([F.col(p) for p in PATH_PARTS]).alias("partition"),
        "row_count",
    )
    silver_counts = lake.read_silver(spark).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("silver").alias("layer"),
        F.concat(F.lit("event_date="), F.col("event_date").cast("string")).alias("partition"),
        "row_count",
    )
    return bronze_counts.unionByName(silver_counts)


def write_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """event_log written back as gzipped JSON Lines in minute folders, read back."""
    root = new_work_dir(spark, "write_landing_files")
    sinks.write_landing(read_table(spark, tables_dir, "event_log"), root)
    return sinks.read_landing(spark, root).select(*EVENT_FIELDS, *PATH_PARTS)


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 rows of the category-by-day report as CSV, read back."""
    path = new_work_dir(spark, "export_report_csv")
    report = category_daily(spark, tables_dir)
    sinks.export_csv(report, path, limit=1000)
    return sinks.read_csv(spark, path, report.schema)


def export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user profile saved as the managed table user_activity_export."""
    fallback = new_work_dir(spark, "export_table")
    return sinks.export_table(gold.user_profile(silver_of(spark, tables_dir)), "user_activity_export", fallback)


def _published(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    lake, _ = _materialized_silver(spark, tables_dir, job)
    etl.rebuild_gold(spark, lake)
    tables = [("bronze", "events", table_path(tables_dir, "event_log"), None),
              ("silver", "events_cleaned", lake.silver, ["event_date"])]
    tables += [("gold", name, lake.gold(name), None) for name in GOLD_TABLES]
    return catalog.register_layers(spark, tables)


def register_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes bronze, silver and gold in the catalog and counts them by SQL."""
    return _published(spark, tables_dir, "register_layers")


def sql_report(spark: SparkSession, tables_dir: str, name: str = "conversion_funnel") -> DataFrame:
    """Publishes the layers, then runs one named SQL report over them."""
    _published(spark, tables_dir, "sql_report")
    return sql_reports.sql_report(spark, name)


# ---- streaming --------------------------------------------------------------


def streaming_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """event_log streamed into hourly purchase revenue, updated per micro-batch."""
    use_utc(spark)
    work = new_work_dir(spark, "streaming_hourly_revenue")
    changes = f"{work}/changes"
    table = table_path(tables_dir, "event_log")
    source, glob = (table, None) if is_folder(spark, table) else (tables_dir, "event_log.parquet")
    query = hourly.start_hourly_revenue(spark, source, changes, f"{work}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return hourly.current_hourly_revenue(spark, changes)


# ---- behaviour over time ----------------------------------------------------


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.user_visits(silver_of(spark, tables_dir))


def experiment_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An A/B test over all users, where the last digit of the id tells the group."""
    users = experiments.user_metrics(silver_of(spark, tables_dir))
    return experiments.experiment_results(users, experiments.odd_ids(F.col("user_id")), experiments.METRICS)


# ---- features and models ----------------------------------------------------


def user_features(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31") -> DataFrame:
    return features.user_features(silver_of(spark, tables_dir), as_of)


def churn_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Churn probability for every labelled user from a model trained on 4/5 of them."""
    scores, _ = features.churn_model(features.user_features(silver_of(spark, tables_dir), "2025-03-31"), read_table(spark, tables_dir, "churn_labels"), seed)
    return scores


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten catalog products per user, trained on events before 2025-03-26."""
    _, silver = _materialized_silver(spark, tables_dir, "product_recommendations")
    recs, _ = features.tuned_recommendations(silver, read_table(spark, tables_dir, "product_catalog"))
    return recs
