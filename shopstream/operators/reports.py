"""Reports over silver and gold: funnels, rankings, daily and hourly views.

Top-k reports sort with explicit tie-breaks, so Spark plans them as
``TakeOrderedAndProject`` (each task keeps its own k best, one task merges
them) and the result is deterministic. Window functions only run over small
pre-aggregated tables, or partitioned by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.money import fraction, money_sum, per_unit, percent, ratio2
from shopstream.functions.timestamps import utc_hour_start
from shopstream.operators.filters import filter_present, filter_since
from shopstream.operators.gold import ADD_TO_CART, PAGE_VIEW, PURCHASE, count_type
from shopstream.operators.silver import with_silver


def funnel_counts(silver: DataFrame) -> DataFrame:
    """views, add_to_carts and purchases per (product_id, category)."""
    return (
        filter_present(silver, "product_id")
        .groupBy("product_id", "category")
        .agg(
            count_type(PAGE_VIEW).alias("views"),
            count_type(ADD_TO_CART).alias("add_to_carts"),
            count_type(PURCHASE).alias("purchases"),
        )
    )


def _by_keys(*first):
    return [*first, F.col("product_id").asc_nulls_last(), F.col("category").asc_nulls_last()]


def product_funnel(silver: DataFrame, k: int = 100) -> DataFrame:
    """Top k products by views with view-to-cart and cart-to-purchase rates."""
    counts = funnel_counts(silver)
    return counts.select(
        "product_id", "category", "views", "add_to_carts", "purchases",
        percent(F.col("add_to_carts"), F.col("views")).alias("view_to_cart_rate"),
        percent(F.col("purchases"), F.col("add_to_carts")).alias("cart_to_purchase_rate"),
    ).orderBy(*_by_keys(F.col("views").desc())).limit(k)


def top_funnel_counts(silver: DataFrame, k: int = 5) -> DataFrame:
    """Top k products by views with cart and purchase counts, no rates."""
    counts = funnel_counts(silver)
    return counts.select(
        "product_id", "category", "views", F.col("add_to_carts").alias("carts"), "purchases"
    ).orderBy(*_by_keys(F.col("views").desc())).limit(k)


def product_view_counts(silver: DataFrame) -> DataFrame:
    return (
        silver.filter((F.col("event_type") == PAGE_VIEW) & F.col("product_id").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def top_viewed_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products."""
    return product_view_counts(silver).orderBy(*_by_keys(F.col("view_count").desc())).limit(k)


def ranked_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products numbered 1..k; ties keep distinct ranks."""
    top = top_viewed_products(silver, k)
    order = Window.orderBy(*_by_keys(F.col("view_count").desc()))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "category", "view_count")


def _with_fractions(counts: DataFrame) -> DataFrame:
    return counts.select(
        "product_id", "category", "views", "add_to_carts", "purchases",
        fraction(F.col("add_to_carts"), F.col("views")).alias("view_to_cart_conversion"),
        fraction(F.col("purchases"), F.col("views")).alias("view_to_purchase_conversion"),
        fraction(F.col("purchases"), F.col("add_to_carts")).alias("cart_to_purchase_conversion"),
    )


def funnel_ratios(silver: DataFrame) -> DataFrame:
    """Every product's counts and three conversion fractions as decimal(10,4)."""
    return _with_fractions(funnel_counts(silver))


def top_purchased_products(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most purchases, with conversion fractions."""
    return funnel_ratios(silver).orderBy(*_by_keys(F.col("purchases").desc())).limit(k)


def funnel_percentages(silver: DataFrame) -> DataFrame:
    """Every product's counts and three conversion rates as percentages."""
    return funnel_counts(silver).select(
        "product_id", "category", "views", "add_to_carts", "purchases",
        percent(F.col("add_to_carts"), F.col("views")).alias("view_to_cart_conversion_pct"),
        percent(F.col("purchases"), F.col("views")).alias("view_to_purchase_conversion_pct"),
        percent(F.col("purchases"), F.col("add_to_carts")).alias("cart_to_purchase_conversion_pct"),
    )


# Product status rules, applied in this order; the first match wins.
DEFAULT_STATUS_THRESHOLDS = {
    "high_views": 100, "low_sales": 5,
    "some_views": 50, "low_carts": 10,
    "many_carts": 20, "few_purchases": 3,
}


def product_status(silver: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Labels every product by its funnel counts; views descending."""
    t = {**DEFAULT_STATUS_THRESHOLDS, **(thresholds or {})}
    v, c, p = F.col("views"), F.col("add_to_carts"), F.col("purchases")
    status = (
        F.when((v > t["high_views"]) & (p < t["low_sales"]), "High View, Low Sales")
        .when((v > t["some_views"]) & (c < t["low_carts"]), "Low Cart Addition")
        .when((c > t["many_carts"]) & (p < t["few_purchases"]), "Cart Abandonment")
        .otherwise("Good Performer")
    )
    return funnel_counts(silver).select(
        "product_id", "category", "views", "purchases", status.alias("product_status")
    ).orderBy(*_by_keys(F.col("views").desc()))


def catalog_funnel(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Funnel for every catalog product, zero counts for products without events.

    Counts are aggregated per product first, so the join sees at most one row
    per product on each side; AQE broadcasts whichever side is small at run
    time and falls back to a sort-merge join otherwise.
    """
    counts = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count_type(PAGE_VIEW).alias("views"),
            count_type(ADD_TO_CART).alias("add_to_carts"),
            count_type(PURCHASE).alias("purchases"),
        )
    )
    joined = catalog.select("product_id", "category").join(counts, "product_id", "left")
    views, carts, purchases = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["views", "add_to_carts", "purchases"])
    return joined.select(
        "product_id", "category",
        views.alias("views"), carts.alias("add_to_carts"), purchases.alias("purchases"),
        percent(carts, views).alias("view_to_cart_rate"),
        percent(purchases, carts).alias("cart_to_purchase_rate"),
    )


def category_daily(silver: DataFrame) -> DataFrame:
    """Per (event_date, category): all events and the three funnel counts."""
    return (
        filter_present(silver, "category")
        .groupBy("event_date", "category")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            count_type(PAGE_VIEW).alias("page_views"),
            count_type(ADD_TO_CART).alias("add_to_carts"),
            count_type(PURCHASE).alias("purchases"),
        )
    )


def sort_category_daily(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("event_date").asc_nulls_last(), F.col("event_count").desc(), F.col("category"))


def category_daily_rank(daily: DataFrame) -> DataFrame:
    """Ranks categories within each day by events; ties share a rank."""
    by_day = Window.partitionBy("event_date").orderBy(F.col("event_count").desc())
    return daily.select("event_date", "category", "event_count", F.rank().over(by_day).cast("int").alias("daily_rank"))


def category_events_since(daily: DataFrame, since: str | dt.date = "2025-03-15") -> DataFrame:
    """Events per category from ``since`` onward, re-aggregated from daily counts."""
    return (
        filter_since(daily, since)
        .groupBy("category")
        .agg(F.sum("event_count").cast("bigint").alias("event_count"))
    )


def category_revenue(silver: DataFrame) -> DataFrame:
    """Purchase revenue, purchase count and average order value per category."""
    agg = (
        silver.filter((F.col("event_type") == PURCHASE) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum(F.col("amount")).alias("total_category_revenue"), F.count(F.lit(1)).alias("transaction_count"))
    )
    return agg.select(
        "category", "total_category_revenue", "transaction_count",
        per_unit(F.col("total_category_revenue"), F.col("transaction_count")).alias("avg_order_value"),
    ).orderBy(F.col("total_category_revenue").desc_nulls_last(), F.col("category"))


def daily_activity(silver: DataFrame) -> DataFrame:
    """Exact distinct users, distinct sessions and events per event_date.

    Events are first counted per session, so the distinct counts expand a row per
    session instead of one per event.
    """
    sessions = silver.groupBy("event_date", "user_id", "session_id").agg(F.count(F.lit(1)).alias("events"))
    return sessions.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.sum("events").alias("total_events"),
    )


def sessions_per_user(daily: DataFrame) -> DataFrame:
    """Average sessions per user per day, newest first."""
    return daily.select(
        "event_date", "unique_users", "unique_sessions",
        ratio2(F.col("unique_sessions"), F.col("unique_users")).alias("avg_sessions_per_user"),
    ).orderBy(F.col("event_date").desc_nulls_last())


def daily_user_trend(daily: DataFrame) -> DataFrame:
    """Distinct users per day and the change from the previous day with data.

    The window runs over one row per day, so its single partition stays small.
    """
    days = daily.filter(F.col("event_date").isNotNull()).select(
        F.col("event_date").alias("date"), F.col("unique_users").alias("user_count")
    )
    prev = F.lag("user_count").over(Window.orderBy("date"))
    return days.select("date", "user_count", (F.col("user_count") - prev).alias("user_change")).orderBy(
        F.col("date").desc()
    )


def approx_daily_activity(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users and sessions per day (relative std. error ``rsd``).

    The sketches merge across tasks, so no distinct values are shuffled.
    """
    return silver.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions"),
        F.count(F.lit(1)).alias("total_events"),
    )


def daily_kpi_summary(silver: DataFrame) -> DataFrame:
    """One dashboard row per day: users, sessions, events, purchasers, revenue, AOV."""
    is_purchase = F.col("event_type") == PURCHASE
    sessions = (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id", "session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_purchase).alias("bought"),
            money_sum(F.when(is_purchase, F.col("amount"))).alias("paid"),
        )
    )
    agg = sessions.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.sum("events").alias("total_events"),
        F.count_distinct(F.when(F.col("bought") > 0, F.col("user_id"))).alias("purchasers"),
        F.sum("bought").alias("purchases"),
        money_sum(F.col("paid")).alias("revenue"),
    )
    return agg.withColumn("avg_order_value", per_unit(F.col("revenue"), F.col("purchases"))).orderBy("event_date")


def hourly_order_value(hourly: DataFrame) -> DataFrame:
    """Hourly revenue with average order value."""
    return hourly.select(
        "event_date", "event_hour", "total_revenue", "transaction_count",
        per_unit(F.col("total_revenue"), F.col("transaction_count")).alias("avg_order_value"),
    )


def latest_revenue_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent revenue hours."""
    return hourly.orderBy(F.col("event_date").desc_nulls_last(), F.col("event_hour").desc_nulls_last()).limit(k)


def available_dates(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL event dates, newest first."""
    return silver.select("event_date").filter(F.col("event_date").isNotNull()).distinct().orderBy(F.col("event_date").desc())


def data_freshness(silver: DataFrame) -> DataFrame:
    """The newest parsed event time."""
    return silver.agg(F.max("event_time").alias("latest_event_time"))


PREVIEW_COLUMNS = [
    "timestamp", "user_id", "session_id", "event_type", "product_id", "quantity", "price",
    "category", "search_query", "event_time", "event_hour", "event_date",
]


def preview_rows(silver: DataFrame, n: int = 20) -> DataFrame:
    """Any n silver rows for a quick look."""
    return silver.select(*PREVIEW_COLUMNS).limit(n)


def volume_drop_alerts(
    spark: SparkSession,
    silver: DataFrame,
    since: str = "2025-03-01 00:00:00",
    until: str = "2025-03-31 00:00:00",
    lookback: int = 24,
    drop: float = 0.5,
) -> DataFrame:
    """Hourly events and purchases with alerts when an hour falls below ``drop``
    times the mean of its ``lookback`` preceding hours.

    Hours come from a spine over [since, until), so empty hours count as 0. The
    trailing window runs over one row per hour of the range.
    """
    lo = F.to_timestamp(F.lit(since + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    hi = F.to_timestamp(F.lit(until + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    spine = spark.range(1).select(
        F.explode(F.sequence(lo, hi - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    ).filter(F.col("hour_start") < hi)
    hourly = (
        silver.filter(F.col("event_time").isNotNull() & (F.col("event_time") >= lo) & (F.col("event_time") < hi))
        .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == PURCHASE).alias("purchases"))
    )
    filled = spine.join(hourly, "hour_start", "left").select(
        "hour_start",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )
    trailing = Window.orderBy("hour_start").rowsBetween(-lookback, -1)
    full = F.count(F.lit(1)).over(trailing) == lookback
    ev_avg = F.when(full, F.avg("events").over(trailing))
    pu_avg = F.when(full, F.avg("purchases").over(trailing))
    out = filled.select("hour_start", "events", "purchases", ev_avg.alias("events_avg"), pu_avg.alias("purchases_avg"))
    return out.select(
        "*",
        F.coalesce(F.col("events") < drop * F.col("events_avg"), F.lit(False)).alias("events_alert"),
        F.coalesce(F.col("purchases") < drop * F.col("purchases_avg"), F.lit(False)).alias("purchase_alert"),
    )


# Reference SQL (DuckDB). Decimal results are rounded half up with integer
# arithmetic, since DuckDB's decimal division returns DOUBLE.
_FUNNEL_COUNTS = """
, counts AS (
    SELECT product_id, category,
           CAST(count_if(event_type = 'page_view') AS BIGINT) AS views,
           CAST(count_if(event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
           CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
    FROM silver WHERE product_id IS NOT NULL GROUP BY product_id, category)
"""


def _pct_sql(a: str, b: str) -> str:
    return f"ROUND(CASE WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / {b} END * 100, 2)"


def _fraction_sql(a: str, b: str) -> str:
    return (f"CAST(CASE WHEN {b} <> 0 THEN CAST((20000 * CAST({a} AS HUGEINT) + {b}) // (2 * {b}) AS DECIMAL(18,0))"
            f" * CAST(0.0001 AS DECIMAL(5,4)) END AS DECIMAL(10,4))")


def _per_unit_sql(money: str, n: str) -> str:
    return (f"CAST(CASE WHEN {n} <> 0 THEN CAST((2 * CAST({money} * 100 AS HUGEINT) + {n}) // (2 * {n}) AS DECIMAL(18,0))"
            f" * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2))")


PRODUCT_FUNNEL_SQL = with_silver(_FUNNEL_COUNTS + f"""
SELECT product_id, category, views, add_to_carts, purchases,
       {_pct_sql('add_to_carts', 'views')} AS view_to_cart_rate,
       {_pct_sql('purchases', 'add_to_carts')} AS cart_to_purchase_rate
FROM counts ORDER BY views DESC, product_id, category NULLS LAST LIMIT 100
""")

TOP_FUNNEL_COUNTS_SQL = with_silver(_FUNNEL_COUNTS + """
SELECT product_id, category, views, add_to_carts AS carts, purchases
FROM counts ORDER BY views DESC, product_id, category NULLS LAST LIMIT 5
""")

_VIEW_COUNTS = """
, views AS (
    SELECT product_id, category, COUNT(*) AS view_count FROM silver
    WHERE event_type = 'page_view' AND product_id IS NOT NULL GROUP BY product_id, category)
"""

TOP_VIEWED_PRODUCTS_SQL = with_silver(_VIEW_COUNTS + """
SELECT * FROM views ORDER BY view_count DESC, product_id, category NULLS LAST LIMIT 10
""")

RANKED_PRODUCTS_SQL = with_silver(_VIEW_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, product_id, category NULLS LAST) AS INTEGER) AS rank,
       product_id, category, view_count
FROM (SELECT * FROM views ORDER BY view_count DESC, product_id, category NULLS LAST LIMIT 10)
""")

_FRACTIONS = f"""
SELECT product_id, category, views, add_to_carts, purchases,
       {_fraction_sql('add_to_carts', 'views')} AS view_to_cart_conversion,
       {_fraction_sql('purchases', 'views')} AS view_to_purchase_conversion,
       {_fraction_sql('purchases', 'add_to_carts')} AS cart_to_purchase_conversion
FROM counts
"""

FUNNEL_RATIOS_SQL = with_silver(_FUNNEL_COUNTS + _FRACTIONS)

TOP_PURCHASED_PRODUCTS_SQL = with_silver(
    _FUNNEL_COUNTS + _FRACTIONS + "ORDER BY purchases DESC, product_id, category NULLS LAST LIMIT 20"
)

FUNNEL_PERCENTAGES_SQL = with_silver(_FUNNEL_COUNTS + f"""
SELECT product_id, category, views, add_to_carts, purchases,
       {_pct_sql('add_to_carts', 'views')} AS view_to_cart_conversion_pct,
       {_pct_sql('purchases', 'views')} AS view_to_purchase_conversion_pct,
       {_pct_sql('purchases', 'add_to_carts')} AS cart_to_purchase_conversion_pct
FROM counts
""")

PRODUCT_STATUS_SQL = with_silver(_FUNNEL_COUNTS + """
SELECT product_id, category, views, purchases,
       CASE WHEN views > 100 AND purchases < 5 THEN 'High View, Low Sales'
            WHEN views > 50 AND add_to_carts < 10 THEN 'Low Cart Addition'
            WHEN add_to_carts > 20 AND purchases < 3 THEN 'Cart Abandonment'
            ELSE 'Good Performer' END AS product_status
FROM counts ORDER BY views DESC, product_id, category NULLS LAST
""")

CATALOG_FUNNEL_SQL = with_silver(f"""
, counts AS (
    SELECT product_id,
           CAST(count_if(event_type = 'page_view') AS BIGINT) AS views,
           CAST(count_if(event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
           CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
    FROM silver WHERE product_id IS NOT NULL GROUP BY product_id),
filled AS (
    SELECT c.product_id, c.category, COALESCE(n.views, 0) AS views,
           COALESCE(n.add_to_carts, 0) AS add_to_carts, COALESCE(n.purchases, 0) AS purchases
    FROM product_catalog c LEFT JOIN counts n ON c.product_id = n.product_id)
SELECT product_id, category, views, add_to_carts, purchases,
       {_pct_sql('add_to_carts', 'views')} AS view_to_cart_rate,
       {_pct_sql('purchases', 'add_to_carts')} AS cart_to_purchase_rate
FROM filled
""")

_CATEGORY_DAILY = """
, daily AS (
    SELECT event_date, category, COUNT(*) AS event_count,
           CAST(count_if(event_type = 'page_view') AS BIGINT) AS page_views,
           CAST(count_if(event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
           CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
    FROM silver WHERE category IS NOT NULL GROUP BY event_date, category)
"""

CATEGORY_DAILY_SQL = with_silver(
    _CATEGORY_DAILY + "SELECT * FROM daily ORDER BY event_date NULLS LAST, event_count DESC, category"
)

EXPORT_REPORT_CSV_SQL = CATEGORY_DAILY_SQL + "\nLIMIT 1000"

CATEGORY_DAILY_RANK_SQL = with_silver(_CATEGORY_DAILY + """
SELECT event_date, category, event_count,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY event_count DESC) AS INTEGER) AS daily_rank
FROM daily
""")

CATEGORY_EVENTS_SINCE_SQL = with_silver(_CATEGORY_DAILY + """
SELECT category, CAST(SUM(event_count) AS BIGINT) AS event_count
FROM daily WHERE event_date >= DATE '2025-03-15' GROUP BY category
""")

CATEGORY_REVENUE_SQL = with_silver(f"""
, rev AS (
    SELECT category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_category_revenue, COUNT(*) AS transaction_count
    FROM silver WHERE event_type = 'purchase' AND category IS NOT NULL GROUP BY category)
SELECT category, total_category_revenue, transaction_count,
       {_per_unit_sql('total_category_revenue', 'transaction_count')} AS avg_order_value
FROM rev ORDER BY total_category_revenue DESC NULLS LAST, category
""")

_DAILY = """
, daily AS (
    SELECT event_date, COUNT(DISTINCT user_id) AS unique_users,
           COUNT(DISTINCT session_id) AS unique_sessions, COUNT(*) AS total_events
    FROM silver GROUP BY event_date)
"""

DAILY_ACTIVITY_SQL = with_silver(_DAILY + "SELECT * FROM daily ORDER BY event_date NULLS LAST")

SESSIONS_PER_USER_SQL = with_silver(_DAILY + """
SELECT event_date, unique_users, unique_sessions,
       ROUND(CASE WHEN unique_users <> 0 THEN CAST(unique_sessions AS DOUBLE) / unique_users END, 2)
           AS avg_sessions_per_user
FROM daily ORDER BY event_date DESC NULLS LAST
""")

DAILY_USER_TREND_SQL = with_silver(_DAILY + """
SELECT event_date AS date, unique_users AS user_count,
       unique_users - LAG(unique_users) OVER (ORDER BY event_date) AS user_change
FROM daily WHERE event_date IS NOT NULL ORDER BY date DESC
""")

DAILY_KPI_SUMMARY_SQL = with_silver(f"""
, kpi AS (
    SELECT event_date, COUNT(DISTINCT user_id) AS unique_users, COUNT(DISTINCT session_id) AS unique_sessions,
           COUNT(*) AS total_events,
           COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers,
           CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases,
           CAST(SUM(CASE WHEN event_type = 'purchase' THEN amount END) AS DECIMAL(18,2)) AS revenue
    FROM silver WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT *, {_per_unit_sql('revenue', 'purchases')} AS avg_order_value FROM kpi ORDER BY event_date
""")

_HOURLY = """
, hourly AS (
    SELECT event_date, event_hour, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_revenue,
           COUNT(event_id) AS transaction_count
    FROM silver WHERE event_type = 'purchase' GROUP BY event_date, event_hour)
"""

HOURLY_ORDER_VALUE_SQL = with_silver(_HOURLY + f"""
SELECT *, {_per_unit_sql('total_revenue', 'transaction_count')} AS avg_order_value
FROM hourly ORDER BY event_date NULLS LAST, event_hour NULLS LAST
""")

HOURLY_REVENUE_REPORT_SQL = with_silver(
    _HOURLY + "SELECT * FROM hourly ORDER BY event_date NULLS LAST, event_hour NULLS LAST"
)

LATEST_REVENUE_HOURS_SQL = with_silver(
    _HOURLY + "SELECT * FROM hourly ORDER BY event_date DESC NULLS LAST, event_hour DESC NULLS LAST LIMIT 10"
)

AVAILABLE_DATES_SQL = with_silver(
    "SELECT DISTINCT event_date FROM silver WHERE event_date IS NOT NULL ORDER BY event_date DESC"
)

DATA_FRESHNESS_SQL = with_silver("SELECT MAX(event_time) AS latest_event_time FROM silver")

VOLUME_DROP_ALERTS_SQL = with_silver("""
, spine AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-30 23:00:00',
                                  INTERVAL 1 HOUR)) AS hour_start),
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS events,
           CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
    FROM silver WHERE event_time >= TIMESTAMP '2025-03-01' AND event_time < TIMESTAMP '2025-03-31'
    GROUP BY 1),
filled AS (
    SELECT s.hour_start, COALESCE(h.events, 0) AS events, COALESCE(h.purchases, 0) AS purchases
    FROM spine s LEFT JOIN hourly h USING (hour_start)),
win AS (
    SELECT *,
           COUNT(*) OVER w AS n,
           AVG(events) OVER w AS ea,
           AVG(purchases) OVER w AS pa
    FROM filled
    WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT hour_start, events, purchases,
       CASE WHEN n = 24 THEN ea END AS events_avg,
       CASE WHEN n = 24 THEN pa END AS purchases_avg,
       COALESCE(CASE WHEN n = 24 THEN events < 0.5 * ea END, false) AS events_alert,
       COALESCE(CASE WHEN n = 24 THEN purchases < 0.5 * pa END, false) AS purchase_alert
FROM win ORDER BY hour_start
""")

