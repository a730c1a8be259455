"""The five gold tables the ETL run materializes from silver.

Each is one ``groupBy().agg()``: Spark aggregates partially before the shuffle,
so hot keys (a crawler account, a best-selling product) are pre-combined in
every task and never gather their raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import money_sum
from shopstream.operators.filters import filter_event_type, filter_present
from shopstream.operators.silver import with_silver

PAGE_VIEW, ADD_TO_CART, PURCHASE = "page_view", "add_to_cart", "purchase"


def count_type(event_type: str):
    """Rows whose event_type is exactly the given text."""
    return F.count_if(F.col("event_type") == event_type)


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Purchase revenue and transactions per UTC date and hour."""
    return (
        filter_event_type(silver, PURCHASE)
        .groupBy("event_date", "event_hour")
        .agg(money_sum(F.col("amount")).alias("total_revenue"), F.count("event_id").alias("transaction_count"))
    )


def sort_hourly(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy(F.col("event_date").asc_nulls_last(), F.col("event_hour").asc_nulls_last())


def product_leaderboard(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k products with the most events of any type, with purchase revenue."""
    agg = (
        filter_present(silver, "product_id")
        .groupBy("product_id", "product_name", "category")
        .agg(F.count("event_id").alias("event_count"), money_sum(F.col("amount")).alias("revenue"))
    )
    return most_events(agg, k)


def most_events(products: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the greatest ``event_count``, equal ones by product and category."""
    return products.orderBy(
        F.col("event_count").desc(), F.col("product_id").asc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(k)


def user_profile(silver: DataFrame) -> DataFrame:
    """Per-user event counts by type, total spend and last activity."""
    return silver.groupBy("user_id").agg(
        F.count("event_id").alias("total_events"),
        count_type(PAGE_VIEW).alias("page_views"),
        count_type(ADD_TO_CART).alias("add_to_cart_count"),
        count_type(PURCHASE).alias("purchase_count"),
        money_sum(F.col("amount")).alias("total_spent"),
        F.max("event_time").alias("last_activity"),
    )


def category_totals(silver: DataFrame) -> DataFrame:
    """All-time events, funnel counts and revenue per category text."""
    agg = (
        filter_present(silver, "category")
        .groupBy("category")
        .agg(
            F.count("event_id").alias("total_events"),
            count_type(PAGE_VIEW).alias("page_views"),
            count_type(ADD_TO_CART).alias("add_to_cart"),
            count_type(PURCHASE).alias("purchases"),
            money_sum(F.col("amount")).alias("revenue"),
        )
    )
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("category"))


def user_funnel_flags(silver: DataFrame) -> DataFrame:
    """Per user: 1 if they ever viewed, added to cart, purchased; else 0."""
    def flag(t: str):
        return F.max(F.when(F.col("event_type") == t, 1).otherwise(0)).cast("int")

    return silver.groupBy("user_id").agg(
        flag(PAGE_VIEW).alias("has_page_view"),
        flag(ADD_TO_CART).alias("has_add_to_cart"),
        flag(PURCHASE).alias("has_purchase"),
    )


def funnel_summary(silver: DataFrame) -> DataFrame:
    """One row: users who ever viewed, added to cart and purchased."""
    flags = user_funnel_flags(silver)
    return flags.agg(
        F.sum("has_page_view").cast("bigint").alias("page_view_users"),
        F.sum("has_add_to_cart").cast("bigint").alias("add_to_cart_users"),
        F.sum("has_purchase").cast("bigint").alias("purchase_users"),
    ).withColumn("stage", F.lit("overall"))


# Reference SQL (DuckDB); ``with_silver`` supplies the silver CTE.

HOURLY_REVENUE_SQL = with_silver("""
SELECT event_date, event_hour, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(event_id) AS transaction_count
FROM silver WHERE event_type = 'purchase'
GROUP BY event_date, event_hour
ORDER BY event_date NULLS LAST, event_hour NULLS LAST
""")

PRODUCT_LEADERBOARD_SQL = with_silver("""
SELECT product_id, product_name, category, COUNT(event_id) AS event_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM silver WHERE product_id IS NOT NULL
GROUP BY product_id, product_name, category
ORDER BY event_count DESC, product_id NULLS LAST, category NULLS LAST
LIMIT 100
""")

USER_PROFILE_SQL = with_silver("""
SELECT user_id, COUNT(event_id) AS total_events,
       CAST(count_if(event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count_if(event_type = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_spent,
       MAX(event_time) AS last_activity
FROM silver GROUP BY user_id
""")

CATEGORY_TOTALS_SQL = with_silver("""
SELECT category, COUNT(event_id) AS total_events,
       CAST(count_if(event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count_if(event_type = 'add_to_cart') AS BIGINT) AS add_to_cart,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM silver WHERE category IS NOT NULL
GROUP BY category ORDER BY revenue DESC NULLS LAST, category
""")

USER_FUNNEL_FLAGS_SQL = with_silver("""
SELECT user_id,
       CAST(MAX(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS INTEGER) AS has_page_view,
       CAST(MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS has_add_to_cart,
       CAST(MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase
FROM silver GROUP BY user_id
""")

FUNNEL_SUMMARY_SQL = with_silver("""
, flags AS (
    SELECT user_id,
           MAX(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS v,
           MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
           MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM silver GROUP BY user_id)
SELECT CAST(SUM(v) AS BIGINT) AS page_view_users, CAST(SUM(c) AS BIGINT) AS add_to_cart_users,
       CAST(SUM(p) AS BIGINT) AS purchase_users, 'overall' AS stage
FROM flags
""")
