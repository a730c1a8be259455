"""What users do over time: carts left behind, searches that sell, retention, bots, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.money import money_sum
from shopstream.functions.timestamps import event_time_sql, parse_event_time, utc_date
from shopstream.operators.gold import ADD_TO_CART, PURCHASE
from shopstream.operators.silver import with_silver
from shopstream.schema import MONEY_TYPE

REMOVE_FROM_CART, SEARCH = "remove_from_cart", "search"


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Per user and product: what was put in the cart and not removed or bought at that time or later."""
    timed = silver.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    settled = (
        timed.filter(F.col("event_type").isin(REMOVE_FROM_CART, PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(F.max("event_time").alias("settled_at"))
    )
    added = timed.filter(F.col("event_type") == ADD_TO_CART).join(settled, ["user_id", "product_id"], "left")
    still_open = added.filter(F.col("settled_at").isNull() | (F.col("event_time") > F.col("settled_at")))
    return still_open.groupBy("user_id", "product_id").agg(
        F.sum("quantity").alias("quantity"),
        money_sum(F.col("price") * F.col("quantity")).alias("cart_value"),
        F.min("event_time").alias("first_added"),
        F.max("event_time").alias("last_added"),
    )


def search_text(query: Column) -> Column:
    """A search query in lower case with single spaces, so that case and spacing don't matter."""
    return F.trim(F.regexp_replace(F.lower(query), r"(?U)\s+", " "))


def credit_purchases(searches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each purchase with ``search_text``, its user's latest search strictly before it.

    Looks within the day first, then at the last search of earlier days. So a
    busy user's events are spread over days, and only one row per user and day
    meets in the second step.
    """
    moments = searches.filter(F.col("event_time").isNotNull()).groupBy("user_id", "event_date", "event_time").agg(
        F.min("search_text").alias("searched")
    )
    bought = purchases.select("user_id", "event_date", "event_time", "amount", F.lit(True).alias("is_purchase"))
    events = bought.unionByName(moments, allowMissingColumns=True)
    day = Window.partitionBy("user_id", "event_date").orderBy(F.unix_micros("event_time"))
    same_day = F.last("searched", ignorenulls=True).over(day.rangeBetween(Window.unboundedPreceding, -1))
    last_of_day = F.max_by("searched", F.when(F.col("searched").isNotNull(), F.col("event_time")))
    days = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("user_id", "event_date").agg(last_of_day.alias("last_search"))
        .select("user_id", "event_date", F.last("last_search", ignorenulls=True).over(days).alias("carried"))
    )
    credited = events.withColumn("same_day", same_day).filter("is_purchase").join(carried, ["user_id", "event_date"], "left")
    return credited.select("user_id", "event_time", "amount", F.coalesce("same_day", "carried").alias("search_text"))


def search_revenue(silver: DataFrame) -> DataFrame:
    """Per search text: searches, users, and the purchases and revenue credited to it; NULL for purchases without a search."""
    searches = silver.filter(F.col("event_type") == SEARCH).withColumn("search_text", search_text(F.col("search_query")))
    searches = searches.filter("search_text <> ''")
    purchases = credit_purchases(searches, silver.filter(F.col("event_type") == PURCHASE))
    demand = searches.groupBy("search_text").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )
    sales = purchases.groupBy("search_text").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    both = demand.unionByName(sales, allowMissingColumns=True).groupBy("search_text")
    return both.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("searches", "users", "purchases")),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many were active in that and each later week."""
    week = F.trunc(utc_date(parse_event_time(F.col("timestamp"))), "week")
    active = events.select("user_id", week.alias("week")).filter(F.col("week").isNotNull()).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    week_no = (F.date_diff("week", "cohort_week") / 7).cast("int")
    cohorts = active.withColumn("cohort_week", first).groupBy("cohort_week", week_no.alias("week_no")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_users", size).select(
        "cohort_week", "week_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def bot_accounts(silver: DataFrame, factor: int = 5) -> DataFrame:
    """Users with more than ``factor`` times a day's mean sessions on any day, and their part of all events."""
    sessions = silver.groupBy("user_id", "event_date", "session_id").agg(F.count(F.lit(1)).alias("events"))
    daily = sessions.groupBy("user_id", "event_date").agg(
        F.count("session_id").alias("sessions"), F.sum("events").alias("events")
    )
    days = daily.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.sum("sessions").alias("all_sessions"), F.count(F.lit(1)).alias("users")
    )
    # sessions > factor * all_sessions / users, in whole numbers
    flagged = F.col("sessions") * F.col("users") > F.lit(factor) * F.col("all_sessions")
    accounts = daily.join(days, "event_date", "left").groupBy("user_id").agg(
        F.count_if(flagged).alias("flagged_days"),
        F.max(F.when(F.col("event_date").isNotNull(), F.col("sessions"))).alias("max_sessions"),
        F.sum("events").alias("events"),
    )
    total = silver.agg(F.count(F.lit(1))).scalar()
    return accounts.filter("flagged_days > 0").withColumn("event_share", F.col("events") / total)


def bought_together(events: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` users both bought, with their lift over chance.

    Products with fewer buyers can't be in such a pair and leave before users'
    products are paired; pairs are counted within each task before the shuffle.
    """
    bought = events.filter((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull())
    bought = bought.select("user_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= min_buyers)
    popular = bought.join(buyers, "product_id")
    a = popular.select("user_id", F.col("product_id").alias("product_a"), F.col("buyers").alias("buyers_a"))
    b = popular.select("user_id", F.col("product_id").alias("product_b"), F.col("buyers").alias("buyers_b"))
    pairs = a.join(b, "user_id").filter("product_a < product_b").groupBy("product_a", "product_b", "buyers_a", "buyers_b").agg(
        F.count(F.lit(1)).alias("buyers_both")
    )
    users = bought.agg(F.count_distinct("user_id")).scalar()
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.filter(F.col("buyers_both") >= min_buyers).withColumn("lift", F.col("buyers_both").cast("double") * users / by_chance)


# Reference SQL (DuckDB) over the table event_log.
ABANDONED_CARTS_SQL = with_silver("""
SELECT user_id, product_id, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(price * quantity) AS DECIMAL(18,2)) AS cart_value,
       MIN(event_time) AS first_added, MAX(event_time) AS last_added
FROM silver a
WHERE event_type = 'add_to_cart' AND event_time IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.user_id = a.user_id AND s.product_id = a.product_id
                  AND s.event_type IN ('remove_from_cart', 'purchase') AND s.event_time >= a.event_time)
GROUP BY user_id, product_id
""")

SEARCH_REVENUE_SQL = with_silver(r"""
, searches AS (
    SELECT * FROM (SELECT user_id, event_time, trim(regexp_replace(lower(search_query), '[\s\p{Z}\x0B\x85]+', ' ', 'g')) AS search_text
                   FROM silver WHERE event_type = 'search') WHERE search_text <> ''),
purchases AS (SELECT row_number() OVER () AS id, user_id, event_time, amount FROM silver WHERE event_type = 'purchase'),
ranked AS (
    SELECT p.id, p.amount, s.search_text, row_number() OVER (PARTITION BY p.id ORDER BY s.event_time DESC NULLS LAST, s.search_text) AS n
    FROM purchases p LEFT JOIN searches s ON s.user_id = p.user_id AND s.event_time < p.event_time),
sales AS (SELECT search_text, COUNT(*) AS purchases, SUM(amount) AS revenue FROM ranked WHERE n = 1 GROUP BY search_text),
demand AS (SELECT search_text, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users FROM searches GROUP BY search_text)
SELECT coalesce(d.search_text, s.search_text) AS search_text, coalesce(searches, 0) AS searches, coalesce(users, 0) AS users,
       coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM demand d FULL JOIN sales s ON d.search_text = s.search_text
""")

USER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', et) AS DATE) AS week
    FROM (SELECT user_id, {event_time_sql('"timestamp"')} AS et FROM event_log) WHERE et IS NOT NULL),
cohorts AS (SELECT user_id, MIN(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, cohort_users, COUNT(*) AS active_users,
       COUNT(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

BOT_ACCOUNTS_SQL = with_silver("""
, daily AS (
    SELECT user_id, event_date, COUNT(DISTINCT session_id) AS sessions FROM silver WHERE event_date IS NOT NULL
    GROUP BY user_id, event_date),
judged AS (SELECT *, sessions > 5 * AVG(sessions) OVER (PARTITION BY event_date) AS flagged FROM daily),
events AS (SELECT user_id, COUNT(*) AS events FROM silver GROUP BY user_id)
SELECT user_id, CAST(count_if(flagged) AS BIGINT) AS flagged_days, MAX(sessions) AS max_sessions, events,
       events / (SELECT COUNT(*) FROM silver) AS event_share
FROM judged JOIN events USING (user_id) GROUP BY user_id, events HAVING count_if(flagged) > 0
""")

BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM event_log WHERE event_type = 'purchase' AND product_id IS NOT NULL),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS buyers_both
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, x.n AS buyers_a, y.n AS buyers_b, buyers_both,
       buyers_both * (SELECT COUNT(DISTINCT user_id) FROM bought) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b WHERE buyers_both >= 3
"""
