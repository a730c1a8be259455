"""Session settings and shared storage locations.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. Only a session on
the local machine may leave it unset and gets a private one.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and bucket timestamps in UTC, the time zone of every report."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shopstream-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    root = shared_root(spark)
    return os.path.join(root, "shopstream", f"{name}-{uuid.uuid4().hex[:12]}")
