"""Low-latency purchase revenue per event-time hour from streaming bronze.

A streaming aggregation over tumbling one-hour windows of event time, in
update mode: each micro-batch emits only the hours whose totals changed, and
the running totals live in the checkpoint's state store. There is no
watermark, so a purchase arriving any time later still updates its hour; state
holds one row per hour, which grows with the calendar, not with the data.

Updates are appended to a change table partitioned by batch id (a replayed
batch overwrites its own partition); the current revenue per hour is the
newest change of each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timestamps import parse_event_time
from shopstream.schema import BRONZE_SCHEMA, MONEY_TYPE
from shopstream.sources.sinks import overwrite_partitions
from shopstream.sources.tables import path_exists


def hourly_revenue_updates(bronze_stream: DataFrame) -> DataFrame:
    """Streaming revenue and purchases per UTC hour of valid event times."""
    purchases = bronze_stream.filter(F.col("event_type") == "purchase").select(
        parse_event_time(F.col("timestamp")).alias("event_time"),
        (F.col("price") * F.col("quantity")).alias("amount"),
    ).filter(F.col("event_time").isNotNull())
    return purchases.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.sum("amount").cast(MONEY_TYPE).alias("revenue"), F.count(F.lit(1)).alias("purchases")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "revenue", "purchases")


def start_hourly_revenue(
    spark: SparkSession, bronze_dir: str, changes_path: str, checkpoint: str, file_glob: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams the Parquet files of ``bronze_dir`` into the change table.

    ``file_glob`` picks files of a folder that also holds others.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = hourly_revenue_updates(reader.parquet(bronze_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), changes_path, ["batch_id"])

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_hourly_revenue(spark: SparkSession, changes_path: str) -> DataFrame:
    """The newest value of every hour in the change table."""
    schema = f"window_start timestamp, window_end timestamp, revenue {MONEY_TYPE.simpleString()}, purchases bigint, batch_id bigint"
    exists = path_exists(spark, changes_path)  # without a purchase nothing was written
    changes = spark.read.schema(schema).parquet(changes_path) if exists else spark.createDataFrame([], schema)
    latest = F.max_by(F.struct("window_end", "revenue", "purchases"), "batch_id")
    return changes.groupBy("window_start").agg(latest.alias("v")).select(
        "window_start", F.col("v.window_end").alias("window_end"), F.col("v.revenue").alias("revenue"),
        F.col("v.purchases").alias("purchases"),
    )


def _streaming_hourly_revenue_sql() -> str:
    from shopstream.functions.timestamps import event_time_sql

    return f"""
WITH timed AS (
    SELECT {event_time_sql('"timestamp"')} AS t, price * quantity AS amount FROM event_log WHERE event_type = 'purchase')
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS purchases
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2
"""


# Reference SQL (DuckDB): the final hourly totals over every bronze purchase.
STREAMING_HOURLY_REVENUE_SQL = _streaming_hourly_revenue_sql()
