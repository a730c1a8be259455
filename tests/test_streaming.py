"""Structured Streaming jobs against their batch equivalents."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.functions.timestamps import parse_event_time, utc_hour_start
from shopstream.operators.silver import build_silver
from shopstream.schema import MONEY_TYPE
from shopstream.sources.tables import read_table
from shopstream.streaming import hourly


def test_hourly_stream_equals_batch(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    events = read_table(spark, tiny_dir, "event_log")
    events.repartition(3).write.parquet(os.path.join(work, "bronze"))
    query = hourly.start_hourly_revenue(spark, os.path.join(work, "bronze"), os.path.join(work, "changes"),
                                        os.path.join(work, "ckpt"), max_files_per_trigger=1)
    query.awaitTermination()
    streamed = hourly.current_hourly_revenue(spark, os.path.join(work, "changes"))
    t = parse_event_time(F.col("timestamp"))
    batch = (events.filter((F.col("event_type") == "purchase") & t.isNotNull())
             .groupBy(utc_hour_start(t).alias("window_start"))
             .agg(F.sum(F.col("price") * F.col("quantity")).cast(MONEY_TYPE).alias("revenue"),
                  F.count(F.lit(1)).alias("purchases")))
    assert streamed.select("window_start", "revenue", "purchases").exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select("window_start", "revenue", "purchases")).count() == 0
    assert spark.read.parquet(os.path.join(work, "changes")).select("batch_id").distinct().count() >= 2
