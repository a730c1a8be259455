"""Ingest straight from a folder of landed files.

A run lists the folder, which gives each file's path and modification time without
opening it, and reads only the files that are new or rewritten since they were
committed. Parsed lines go to bronze and the others to quarantine, each with its
file and line number; the files are committed last, so a failed run is repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.json_lines import is_blank_line, strip_line_end
from shopstream.plans.etl import commit_bookmarks, fixed, next_run_id, read_bookmarks, replace_run
from shopstream.plans.lake import Lake
from shopstream.schema import BRONZE_SCHEMA, EVENT_FIELDS
from shopstream.sources.landing import list_landing_files, new_landing_files, read_landing_lines, with_parsed
from shopstream.sources.sinks import overwrite_layer
from shopstream.sources.tables import path_exists

_LINE_NO = T.StructField("line_no", T.IntegerType())
REJECTED_SCHEMA = "source_file string, line_no int, rejected string, run_id bigint"


def ingest_folder(spark: SparkSession, lake: Lake, root: str) -> int | None:
    """One run over the files under ``root``; returns its run id, or None where nothing is new."""
    current = read_bookmarks(spark, lake)
    new = fixed(new_landing_files(list_landing_files(spark, root), current).select("file_path", "modified_at"))
    paths = [row.file_path for row in new.collect()]
    if not paths:
        return None
    run_id = next_run_id(current)
    lines = fixed(with_parsed(read_landing_lines(spark, root, paths).filter(~is_blank_line(F.col("value")))))
    events = lines.filter("ev.is_object").select(*(F.col(f"ev.{c}").alias(c) for c in EVENT_FIELDS), "source_file", "line_no")
    replace_run(events, lake, run_id)
    rejected = lines.filter("NOT ev.is_object").select("source_file", "line_no", strip_line_end(F.col("value")).alias("rejected"))
    overwrite_layer(rejected, os.path.join(lake.quarantine, f"run_id={run_id}"))
    commit_bookmarks(spark, lake, current, new, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return run_id


def ingested_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every line that runs over a folder have read: its event fields, or its text as ``rejected``."""
    schema = T.StructType([*BRONZE_SCHEMA.fields, _LINE_NO])
    if not path_exists(spark, lake.bronze):
        return spark.createDataFrame([], schema).withColumn("rejected", F.lit(None).cast("string"))
    events = spark.read.schema(schema).parquet(lake.bronze)
    return events.unionByName(spark.read.schema(REJECTED_SCHEMA).parquet(lake.quarantine), allowMissingColumns=True)
