"""Schemas of the event contract and of every layer table."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one landed event, in contract order.
EVENT_FIELDS = [
    "timestamp", "user_id", "session_id", "event_type", "product_id",
    "quantity", "price", "category", "search_query",
]

# Fields whose JSON value must be a string.
STRING_FIELDS = [
    "timestamp", "user_id", "session_id", "event_type", "product_id",
    "category", "search_query",
]

# The five event types of the contract.
EVENT_TYPES = ["page_view", "add_to_cart", "remove_from_cart", "purchase", "search"]

PRICE_TYPE = T.DecimalType(10, 2)
MONEY_TYPE = T.DecimalType(18, 2)
RATIO_TYPE = T.DecimalType(10, 4)

EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_FIELDS[:5]]
    + [
        T.StructField("quantity", T.LongType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("category", T.StringType()),
        T.StructField("search_query", T.StringType()),
    ]
)

# Bronze: the event plus where and when it was ingested.
BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("run_id", T.LongType())]
)

# Columns silver adds to the nine event fields.
SILVER_EXTRA = ["event_time", "event_hour", "event_date", "event_id", "amount", "product_name"]
SILVER_COLUMNS = EVENT_FIELDS + SILVER_EXTRA

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

BOOKMARK_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Landing path parts, zero-padded strings as they appear in the path.
PATH_PARTS = ["year", "month", "day", "hour", "minute"]

SILVER_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("amount", MONEY_TYPE),
        T.StructField("product_name", T.StringType()),
    ]
)
