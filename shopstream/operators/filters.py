"""Row filters shared by the reports.

They are plain predicates, so Catalyst pushes them into the Parquet scan (or,
on silver partitioned by day, prunes partitions) wherever the columns allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows whose event_type is exactly ``event_type``; case and spaces count."""
    return events.filter(F.col("event_type") == event_type)


def filter_present(events: DataFrame, *columns: str) -> DataFrame:
    """Rows where every given column is non-NULL (searches have no product)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return events.filter(cond)


def filter_since(events: DataFrame, since: str | dt.date, column: str = "event_date") -> DataFrame:
    """Rows on or after a date; NULL dates are excluded."""
    return events.filter(F.col(column) >= F.lit(since).cast("date"))
