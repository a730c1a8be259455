"""Data-quality reports over bronze, silver, gold and the landing zone.

Each returns a DataFrame of findings; none raises on bad data. Every report is
a grouped aggregation (partial before the shuffle) or a join between tables of
one row per file or product, so each stays distributed at any volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.paths import write_minute
from shopstream.functions.timestamps import event_time_sql, parse_event_time, utc_date
from shopstream.operators import gold, reports
from shopstream.operators.silver import DEDUP_KEY, SURVIVOR_ORDER, with_silver
from shopstream.schema import EVENT_FIELDS
from shopstream.sources.tables import path_exists

_KNOWN_WITH_PRODUCT = ["page_view", "add_to_cart", "remove_from_cart", "purchase"]
_PRICED = ["add_to_cart", "remove_from_cart", "purchase"]
_UNPRICED = ["page_view", "search"]


def _unexpected(column: str, t: Column) -> Column:
    """True where ``column`` breaks the event contract for event type ``t``."""
    c = F.col(column)
    if column in ("timestamp", "user_id", "session_id", "event_type"):
        return c.isNull()
    if column in ("product_id", "category"):
        return (t.isin(*_KNOWN_WITH_PRODUCT) & c.isNull()) | ((t == "search") & c.isNotNull())
    if column in ("quantity", "price"):
        return (t.isin(*_PRICED) & c.isNull()) | (t.isin(*_UNPRICED) & c.isNotNull())
    return ((t == "search") & c.isNull()) | (t.isin(*_KNOWN_WITH_PRODUCT) & c.isNotNull())


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL and contract-breaking values per (event_type, field).

    One pass: all 18 counts per event type in one aggregate, then unpivoted.
    """
    t = F.col("event_type")
    aggs = []
    for c in EVENT_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.coalesce(_unexpected(c, t), F.lit(False))).alias(f"{c}__unexpected"))
    wide = raw.groupBy("event_type").agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__nulls`, `{c}__unexpected`" for c in EVENT_FIELDS)
    return wide.selectExpr("event_type", f"stack({len(EVENT_FIELDS)}, {pairs}) AS (`column`, nulls, unexpected)")


def dedup_audit(raw: DataFrame) -> DataFrame:
    """Per event_date: rows in, rows kept, exact copies and conflicting copies removed.

    Rows are first counted per distinct nine-field tuple; within a dedup key the
    survivor's tuple count says how many removed rows were exact copies.
    """
    tuples = raw.groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_key = tuples.groupBy(*DEDUP_KEY).agg(
        F.sum("n").alias("rows"),
        F.max(F.struct(*SURVIVOR_ORDER, "n")).getField("n").alias("kept_copies"),
    )
    dated = per_key.withColumn("event_date", utc_date(parse_event_time(F.col("timestamp"))))
    return dated.groupBy("event_date").agg(
        F.sum("rows").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.sum(F.col("kept_copies") - 1).cast("bigint").alias("exact_copies"),
        F.sum(F.col("rows") - F.col("kept_copies")).cast("bigint").alias("conflicting"),
    )


def reprocessing_audit(raw: DataFrame) -> DataFrame:
    """Per bronze source file: how many ingest runs wrote it, and its rows."""
    return raw.groupBy("source_file").agg(
        F.count_distinct("run_id").alias("batches"), F.count(F.lit(1)).alias("rows")
    )


def expired_landing_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Bronze source files no longer listed in the landing zone."""
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"), F.max("run_id").alias("last_run"))
    listed = files.select(F.col("file_path").alias("source_file"))
    return per_file.join(listed, "source_file", "left_anti")


def changed_landing_files(files: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Files rewritten in place after they were committed."""
    b = bookmarks.select("file_path", F.col("modified_at").alias("bookmarked_at"), "run_id")
    f = files.select("file_path", F.col("modified_at").alias("current_at"))
    return b.join(f, "file_path").filter(F.col("bookmarked_at") != F.col("current_at")).select(
        "file_path", "bookmarked_at", "current_at", "run_id"
    )


def unknown_product_events(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products named by events but absent from the catalog, aggregated first."""
    per_product = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def late_event_report(raw: DataFrame) -> DataFrame:
    """Per landing day: events, unparsable times, late, very late and early rows."""
    wm = write_minute(F.col("source_file"))
    et = parse_event_time(F.col("timestamp"))
    timed = raw.select(wm.alias("wm"), et.alias("et"))
    lateness_us = F.unix_micros("wm") - F.unix_micros("et")
    hour_us, day_us = 3_600_000_000, 86_400_000_000
    return timed.groupBy(utc_date(F.col("wm")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("et").isNull()).alias("unparsed"),
        F.count_if(lateness_us > hour_us).alias("late"),
        F.count_if(lateness_us > day_us).alias("very_late"),
        F.count_if(F.unix_micros("et") > F.unix_micros("wm") + 5 * 60_000_000).alias("ahead"),
        F.max(lateness_us / float(hour_us)).alias("max_lateness_hours"),
    )


def layer_counts(spark: SparkSession, tables: list[tuple[str, str, str]]) -> DataFrame:
    """Row counts of (layer, table_name, path) tables; unreadable ones are MISSING.

    The counts are one Spark job: a union of one-row aggregates.
    """
    parts = []
    for layer, name, path in tables:
        head = [F.lit(layer).alias("layer"), F.lit(name).alias("table_name")]
        try:
            if not path_exists(spark, path):
                raise FileNotFoundError(path)
            counted = spark.read.parquet(path).agg(*head, F.count(F.lit(1)).alias("row_count"))
        except Exception:
            counted = spark.range(1).select(*head, F.lit(None).cast("bigint").alias("row_count"))
        parts.append(counted)
    status = (
        F.when(F.col("row_count").isNull(), "MISSING").when(F.col("row_count") == 0, "EMPTY").otherwise("OK")
    )
    return reduce(DataFrame.unionByName, parts).withColumn("status", status)


def _rule(table: str, rule: str, violations: Column) -> list[Column]:
    return [F.lit(table).alias("table"), F.lit(rule).alias("rule"), violations.cast("bigint").alias("violations")]


def gold_invariants(silver: DataFrame) -> DataFrame:
    """Business invariants over the gold tables, as violation counts."""
    ratios = reports.funnel_ratios(silver)
    hourly = gold.hourly_revenue(silver)
    ranked = reports.ranked_products(silver)
    top = gold.product_leaderboard(silver)
    daily = reports.daily_activity(silver)
    conv = ["view_to_cart_conversion", "view_to_purchase_conversion", "cart_to_purchase_conversion"]
    out_of_range = reduce(lambda a, b: a | b, [(F.col(c) < 0) | (F.col(c) > 1) for c in conv])
    prev = F.lag("view_count").over(Window.orderBy("rank"))
    ranks_ok = (
        (F.count(F.lit(1)) == 10) & (F.min("rank") == 1) & (F.max("rank") == 10) & (F.count_distinct("rank") == 10)
    )
    parts = [
        ratios.agg(*_rule("funnel_ratios", "fraction_in_range", F.count_if(F.coalesce(out_of_range, F.lit(False))))),
        hourly.agg(*_rule("hourly_revenue", "revenue_positive",
                          F.count_if(F.col("total_revenue").isNull() | (F.col("total_revenue") <= 0)))),
        hourly.agg(*_rule("hourly_revenue", "count_positive", F.count_if(F.col("transaction_count") <= 0))),
        hourly.agg(*_rule("hourly_revenue", "hour_in_range",
                          F.count_if(F.col("event_hour").isNull() | ~F.col("event_hour").between(0, 23)))),
        ranked.agg(*_rule("ranked_products", "ten_ranks", F.when(ranks_ok, 0).otherwise(1))),
        ranked.select("view_count", prev.alias("prev")).agg(
            *_rule("ranked_products", "views_descending", F.count_if(F.col("view_count") > F.col("prev")))
        ),
        top.agg(*_rule("product_leaderboard", "product_not_null", F.count_if(F.col("product_id").isNull()))),
        daily.agg(*_rule("daily_activity", "sessions_ge_users",
                         F.count_if(F.col("unique_sessions") < F.col("unique_users")))),
    ]
    return reduce(DataFrame.unionByName, parts)


def reconcile_gold(silver: DataFrame) -> DataFrame:
    """Gold totals against silver: revenue three ways, users, product and category coverage."""
    money = "decimal(38,2)"
    purchases = silver.filter(F.col("event_type") == "purchase")
    hourly = gold.hourly_revenue(silver)
    totals = gold.category_totals(silver)
    users = gold.user_profile(silver)
    ratios = reports.funnel_ratios(silver)

    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        e = expected.select(F.lit(name).alias("check"), F.lit(True).alias("is_expected"),
                            F.col(expected.columns[0]).cast(money).alias("value"))
        a = actual.select(F.lit(name).alias("check"), F.lit(False).alias("is_expected"),
                          F.col(actual.columns[0]).cast(money).alias("value"))
        return e.unionByName(a)

    products = silver.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    categories = silver.filter(F.col("category").isNotNull()).select("category").distinct()
    parts = [
        check("revenue_hourly", purchases.agg(F.sum("amount")), hourly.agg(F.sum("total_revenue"))),
        check("revenue_category", purchases.filter(F.col("category").isNotNull()).agg(F.sum("amount")),
              totals.agg(F.sum("revenue"))),
        check("revenue_user", purchases.agg(F.sum("amount")), users.agg(F.sum("total_spent"))),
        check("distinct_users", silver.agg(F.count_distinct("user_id")), users.agg(F.count(F.lit(1)))),
        check("missing_products", products.agg(F.count(F.lit(1))),
              products.join(ratios.select("product_id"), "product_id", "left_anti").agg(F.count(F.lit(1)))),
        check("missing_categories", categories.agg(F.count(F.lit(1))),
              categories.join(totals.select("category"), "category", "left_anti").agg(F.count(F.lit(1)))),
    ]
    tall = reduce(DataFrame.unionByName, parts)
    return tall.groupBy("check").agg(
        F.max(F.when(F.col("is_expected"), F.col("value"))).alias("expected"),
        F.max(F.when(~F.col("is_expected"), F.col("value"))).alias("actual"),
    )


# Reference SQL (DuckDB) over the input tables.
def _unexpected_sql(c: str) -> str:
    if c in ("timestamp", "user_id", "session_id", "event_type"):
        return f'"{c}" IS NULL'
    known = "('page_view', 'add_to_cart', 'remove_from_cart', 'purchase')"
    if c in ("product_id", "category"):
        return f"(event_type IN {known} AND {c} IS NULL) OR (event_type = 'search' AND {c} IS NOT NULL)"
    if c in ("quantity", "price"):
        return (f"(event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND {c} IS NULL)"
                f" OR (event_type IN ('page_view', 'search') AND {c} IS NOT NULL)")
    return f"(event_type = 'search' AND {c} IS NULL) OR (event_type IN {known} AND {c} IS NOT NULL)"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT event_type, '{c}' AS "column", CAST(count_if("{c}" IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(coalesce({_unexpected_sql(c)}, false)) AS BIGINT) AS unexpected
FROM event_log GROUP BY event_type"""
    for c in EVENT_FIELDS
)

DEDUP_AUDIT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, session_id, "timestamp", event_type, product_id
               ORDER BY price DESC NULLS LAST, quantity DESC NULLS LAST,
                        category DESC NULLS LAST, search_query DESC NULLS LAST) AS rn
    FROM event_log),
survivors AS (SELECT * FROM ranked WHERE rn = 1),
judged AS (
    SELECT r.*, CAST({event_time_sql('r."timestamp"')} AS DATE) AS event_date,
           r.rn > 1 AND r.quantity IS NOT DISTINCT FROM s.quantity AND r.price IS NOT DISTINCT FROM s.price
               AND r.category IS NOT DISTINCT FROM s.category AND r.search_query IS NOT DISTINCT FROM s.search_query AS exact
    FROM ranked r JOIN survivors s
      ON r.user_id IS NOT DISTINCT FROM s.user_id AND r.session_id IS NOT DISTINCT FROM s.session_id
     AND r."timestamp" IS NOT DISTINCT FROM s."timestamp" AND r.event_type IS NOT DISTINCT FROM s.event_type
     AND r.product_id IS NOT DISTINCT FROM s.product_id)
SELECT event_date, COUNT(*) AS rows_in, CAST(count_if(rn = 1) AS BIGINT) AS rows_out,
       CAST(count_if(exact) AS BIGINT) AS exact_copies, CAST(count_if(rn > 1 AND NOT exact) AS BIGINT) AS conflicting
FROM judged GROUP BY event_date
"""

REPROCESSING_AUDIT_SQL = """
SELECT source_file, COUNT(DISTINCT run_id) AS batches, COUNT(*) AS rows FROM event_log GROUP BY source_file
"""

EXPIRED_LANDING_FILES_SQL = """
SELECT source_file, COUNT(*) AS row_count, MAX(run_id) AS last_run FROM event_log
WHERE source_file NOT IN (SELECT file_path FROM landing_files) GROUP BY source_file
"""

CHANGED_LANDING_FILES_SQL = """
SELECT b.file_path, b.modified_at AT TIME ZONE 'UTC' AS bookmarked_at, f.modified_at AT TIME ZONE 'UTC' AS current_at,
       b.run_id
FROM file_bookmarks b JOIN landing_files f USING (file_path) WHERE b.modified_at <> f.modified_at
"""

UNKNOWN_PRODUCT_EVENTS_SQL = with_silver("""
SELECT product_id, COUNT(*) AS event_count, CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchase_count,
       MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM silver WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
""")

LATE_EVENT_REPORT_SQL = f"""
WITH timed AS (
    SELECT strptime(regexp_extract(source_file, 'year=(\\d{{4}})', 1) || '-' || regexp_extract(source_file, 'month=(\\d{{2}})', 1)
             || '-' || regexp_extract(source_file, 'day=(\\d{{2}})', 1) || ' ' || regexp_extract(source_file, 'hour=(\\d{{2}})', 1)
             || ':' || regexp_extract(source_file, 'minute=(\\d{{2}})', 1), '%Y-%m-%d %H:%M') AS wm,
           {event_time_sql('"timestamp"')} AS et
    FROM event_log)
SELECT CAST(wm AS DATE) AS landing_date, COUNT(*) AS events, CAST(count_if(et IS NULL) AS BIGINT) AS unparsed,
       CAST(count_if(epoch_us(wm) - epoch_us(et) > 3600000000) AS BIGINT) AS late,
       CAST(count_if(epoch_us(wm) - epoch_us(et) > 86400000000) AS BIGINT) AS very_late,
       CAST(count_if(epoch_us(et) > epoch_us(wm) + 300000000) AS BIGINT) AS ahead,
       MAX((epoch_us(wm) - epoch_us(et)) / 3600000000.0) AS max_lateness_hours
FROM timed GROUP BY 1
"""
