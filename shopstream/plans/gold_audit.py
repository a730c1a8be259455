"""Compares published gold tables with what current silver gives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.silver import SILVER_SQL
from shopstream.plans.etl import gold_tables
from shopstream.plans.incremental import REFRESHED_SILVER_SQL
from shopstream.plans.lake import Lake
from shopstream.schema import MONEY_TYPE

# What tells the rows of each gold table apart.
GOLD_KEYS = {
    "hourly_revenue": ["event_date", "event_hour"],
    "top_products": ["product_id", "category"],
    "user_activity": ["user_id"],
    "category_performance": ["category"],
    "conversion_funnel": ["stage"],
}

# What counts a gold table's events, and what its revenue.
GOLD_TOTALS = {
    "hourly_revenue": ("transaction_count", "total_revenue"),
    "top_products": ("event_count", "revenue"),
    "user_activity": ("total_events", "total_spent"),
    "category_performance": ("total_events", "revenue"),
    "conversion_funnel": ("page_view_users", None),
}


def gold_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows, events and revenue of each gold table, as a reader finds it who starts now."""
    parts = []
    for name, (events, revenue) in GOLD_TOTALS.items():
        money = (F.sum(revenue) if revenue else F.lit(None)).cast(MONEY_TYPE)
        counts = F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.sum(events).cast("bigint").alias("event_total")
        parts.append(lake.read_gold(spark, name).agg(*counts, money.alias("revenue_total")))
    return reduce(DataFrame.unionByName, parts)


def compare_tables(name: str, stored: DataFrame, expected: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows are missing from ``stored``, extra in it, or changed.

    Both sides are counted per key in one aggregation, so NULL keys match and a
    row stored twice counts as extra.
    """
    values = F.struct(*[c for c in expected.columns if c not in key]).alias("row")
    sides = [side.select(*key, values, F.lit(n).alias("stored"), F.lit(1 - n).alias("expected")) for side, n in ((stored, 1), (expected, 0))]
    keys = sides[0].unionByName(sides[1]).groupBy(*key).agg(
        F.sum("stored").alias("stored"), F.sum("expected").alias("expected"), F.min("row").alias("least"), F.max("row").alias("greatest")
    )
    surplus = F.col("stored") - F.col("expected")
    differs = (F.col("stored") > 0) & (F.col("expected") > 0) & (F.col("least") != F.col("greatest"))
    counts = {
        "stored_rows": F.sum("stored"),
        "expected_rows": F.sum("expected"),
        "missing": F.sum(F.greatest(-surplus, F.lit(0))),
        "extra": F.sum(F.greatest(surplus, F.lit(0))),
        "changed": F.count_if(differs),
    }
    return keys.agg(F.lit(name).alias("table_name"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()))


def audit_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per gold table of the lake; reads the stored tables and changes none. One that isn't there counts as empty."""
    parts = []
    for name, expected in gold_tables(lake.read_silver(spark)).items():
        stored = lake.read_gold(spark, name) if lake.has_gold(spark, name) else spark.createDataFrame([], expected.schema)
        parts.append(compare_tables(name, stored, expected, GOLD_KEYS[name]))
    return reduce(DataFrame.unionByName, parts)


def _totals_sql(attempt: str, silver: str) -> str:
    return f"""
SELECT '{attempt}' AS attempt, 'hourly_revenue' AS table_name, COUNT(DISTINCT (event_date, event_hour)) AS row_count,
       COUNT(event_id) AS event_total, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue_total
FROM {silver} WHERE event_type = 'purchase'
UNION ALL SELECT '{attempt}', 'top_products', COUNT(*), CAST(SUM(events) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(18,2)) FROM (
    SELECT COUNT(event_id) AS events, SUM(amount) AS revenue FROM {silver} WHERE product_id IS NOT NULL
    GROUP BY product_id, category ORDER BY events DESC, product_id, category NULLS LAST LIMIT 100)
UNION ALL SELECT '{attempt}', 'user_activity', COUNT(DISTINCT user_id), COUNT(event_id), CAST(SUM(amount) AS DECIMAL(18,2)) FROM {silver}
UNION ALL SELECT '{attempt}', 'category_performance', COUNT(DISTINCT category), COUNT(event_id), CAST(SUM(amount) AS DECIMAL(18,2))
FROM {silver} WHERE category IS NOT NULL
UNION ALL SELECT '{attempt}', 'conversion_funnel', 1, COUNT(DISTINCT user_id) FILTER (event_type = 'page_view'), NULL FROM {silver}"""


# Reference SQL (DuckDB): gold over event_log, after a failed attempt to add the new files, and after a good one.
PUBLISHED_GOLD_SQL = (
    f"WITH old_silver AS ({SILVER_SQL}), new_silver AS ({REFRESHED_SILVER_SQL})"
    + " UNION ALL ".join([_totals_sql("first", "old_silver"), _totals_sql("failed", "old_silver"), _totals_sql("retried", "new_silver")])
)
