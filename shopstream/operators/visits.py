"""Visits: a user's events up to the next long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.operators.gold import PAGE_VIEW, PURCHASE, count_type
from shopstream.operators.silver import with_silver
from shopstream.schema import MONEY_TYPE

PAUSE_MINUTES = 30


def user_visits(silver: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit. A pause of exactly ``pause_minutes`` doesn't end it.

    Pauses are found within the hours of a user first. Then only one row for each unbroken
    part of an hour meets the user's others, to join parts that go on over the hour. So a
    crawler's events are never sorted in one place.
    """
    def long_pause(since: Column, until: Column) -> Column:
        return F.unix_micros(until) - F.unix_micros(since) > pause_minutes * 60_000_000

    hour = ["user_id", "event_date", "event_hour"]
    in_hour = Window.partitionBy(*hour).orderBy("event_time")
    breaks = F.coalesce(long_pause(F.lag("event_time").over(in_hour), F.col("event_time")), F.lit(False)).cast("int")
    events = silver.filter("event_time IS NOT NULL").withColumn("breaks", breaks).withColumn("part", F.sum("breaks").over(in_hour))

    of_user = Window.partitionBy("user_id").orderBy("first")
    parts = events.groupBy(*hour, "part").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    begins = F.coalesce(long_pause(F.lag("last").over(of_user), F.col("first")), F.lit(True))
    parts = parts.withColumn("begun", F.when(begins, F.col("first"))).withColumn("started_at", F.max("begun").over(of_user))

    return events.join(parts.select(*hour, "part", "started_at"), [*hour, "part"]).groupBy("user_id", "started_at").agg(
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        count_type(PAGE_VIEW).alias("page_views"),
        F.count_distinct("product_id").alias("products"),
        count_type(PURCHASE).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


# Reference SQL (DuckDB) over the table event_log.
USER_VISITS_SQL = with_silver(f"""
, timed AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM silver WHERE event_time IS NOT NULL),
numbered AS (
    SELECT *, count_if(COALESCE(pause > INTERVAL {PAUSE_MINUTES} MINUTE, false)) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM timed)
SELECT user_id, MIN(event_time) AS started_at, MAX(event_time) AS ended_at, COUNT(*) AS events,
       CAST(count_if(event_type = 'page_view') AS BIGINT) AS page_views, COUNT(DISTINCT product_id) AS products,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM numbered GROUP BY user_id, visit
""")
