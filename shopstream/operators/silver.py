"""Silver: the deduplicated, enriched event table.

A landed event may arrive several times: producer retries inside one file,
resends with a corrected quantity or price, and whole files ingested twice by
a run that failed before committing. Silver keeps one row per
``(user_id, session_id, timestamp text, event_type, product_id)`` with NULLs
matching. The survivor is the copy with the greatest price, then quantity,
category and search query, NULLs last, so the result does not depend on file
order or partitioning.

Dedup is an aggregation, not a window: ``max(struct(...))`` picks the
survivor. Events are shuffled by the dedup key first, so that tasks sort them
once and never a whole input file at a time, and only the nine event
fields are read from bronze. The key holds the timestamp text, so every copy
of an event falls on the same ``event_date`` and silver can be rebuilt one day
at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json_lines import is_blank_line
from shopstream.functions.money import purchase_amount
from shopstream.functions.timestamps import parse_event_time, utc_date, utc_hour
from shopstream.schema import EVENT_FIELDS, SILVER_COLUMNS, STRING_FIELDS

DEDUP_KEY = ["user_id", "session_id", "timestamp", "event_type", "product_id"]
SURVIVOR_ORDER = ["price", "quantity", "category", "search_query"]


#: Parts of a day that go to different tasks, so that no task gets a whole busy day.
DAY_PARTS = 8


def dedup_events(events: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row of the nine event fields per dedup key.

    ``dealt_by`` are columns that are equal in all copies of an event and by which the rows
    already lie together; the copies are then found without moving them.
    """
    best = F.max(F.struct(*SURVIVOR_ORDER)).alias("_best")
    kept = events.groupBy(*dealt_by, *DEDUP_KEY).agg(best)
    return kept.select(*[F.col(c) for c in DEDUP_KEY], *[F.col(f"_best.{c}").alias(c) for c in SURVIVOR_ORDER]).select(
        *EVENT_FIELDS
    )


def event_id(user_id: Column, session_id: Column, key: list[Column]) -> Column:
    """``<user>_<session>_<md5 of the dedup key>``; NULL without user or session."""
    digest = F.md5(F.to_json(F.array(*key)))
    return F.concat(user_id, F.lit("_"), session_id, F.lit("_"), digest)


def with_event_time(events: DataFrame) -> DataFrame:
    """Adds event_time, event_hour and event_date (UTC) from the timestamp text."""
    return (
        events.withColumn("event_time", parse_event_time(F.col("timestamp")))
        .withColumn("event_hour", utc_hour(F.col("event_time")))
        .withColumn("event_date", utc_date(F.col("event_time")))
    )


def enrich(events: DataFrame) -> DataFrame:
    """The six silver columns over deduplicated events."""
    timed = with_event_time(events)
    return timed.select(
        *EVENT_FIELDS,
        "event_time",
        "event_hour",
        "event_date",
        event_id(F.col("user_id"), F.col("session_id"), [F.col(c) for c in DEDUP_KEY]).alias("event_id"),
        purchase_amount(F.col("event_type"), F.col("price"), F.col("quantity")).alias("amount"),
        F.concat(F.lit("Product "), F.col("product_id")).alias("product_name"),
    )


def build_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows from any bronze DataFrame holding the nine event fields."""
    return enrich(dedup_events(bronze.select(*EVENT_FIELDS).repartition(*DEDUP_KEY))).select(*SILVER_COLUMNS)


def build_silver_by_day(bronze: DataFrame) -> DataFrame:
    """Silver whose rows lie in tasks by ``event_date``, to be written partitioned by it.

    All copies of an event have the same date, so the nine event fields move once, for
    dedup and write together, and the derived columns never do.
    """
    day = utc_date(parse_event_time(F.col("timestamp"))).alias("_day")
    part = F.pmod(F.xxhash64(*DEDUP_KEY), F.lit(DAY_PARTS)).alias("_part")
    dealt = bronze.select(*EVENT_FIELDS, day, part).repartition("_day", "_part")
    return enrich(dedup_events(dealt, ("_day", "_part"))).select(*SILVER_COLUMNS)


def normalize_blank_fields(raw: DataFrame) -> DataFrame:
    """Blank or whitespace-only text fields become NULL; all else is verbatim."""
    cols = [
        F.when(~is_blank_line(F.col(c)), F.col(c)).alias(c) if c in STRING_FIELDS else F.col(c)
        for c in raw.columns
    ]
    return raw.select(*cols)


def conform_declared_silver(silver: DataFrame) -> DataFrame:
    """Silver in the declared catalog shape, with year/month/day partition strings."""
    d = F.col("event_date")
    return silver.select(
        "timestamp",
        F.col("event_date").cast("date").alias("event_date"),
        F.col("event_hour").cast("int").alias("event_hour"),
        "user_id", "session_id", "event_type", "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        "category", "search_query",
        F.lpad(F.year(d).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day"),
    )


# Reference SQL (DuckDB) for silver over a table ``event_log``; the reports'
# reference SQL nests it as the CTE ``silver``.
SILVER_SQL = r"""
WITH ranked AS (
    SELECT "timestamp", user_id, session_id, event_type, product_id, quantity, price, category, search_query,
           row_number() OVER (
               PARTITION BY user_id, session_id, "timestamp", event_type, product_id
               ORDER BY price DESC NULLS LAST, quantity DESC NULLS LAST,
                        category DESC NULLS LAST, search_query DESC NULLS LAST) AS rn
    FROM event_log
),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
shaped AS (
    SELECT *,
           regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AS ok,
           regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$',
                          ['d', 't', 'f', 'z']) AS p
    FROM kept
),
parsed AS (
    SELECT * EXCLUDE (ok, p),
           CASE WHEN ok THEN make_timestamp(epoch_us(try_strptime(
               p.d || 'T' || p.t || '.' || rpad(substr(p.f, 2), 6, '0')
                   || CASE WHEN p.z IN ('', 'Z') THEN '+00:00' ELSE p.z END,
               '%Y-%m-%dT%H:%M:%S.%f%z'))) END AS event_time
    FROM shaped
)
SELECT "timestamp", user_id, session_id, event_type, product_id, quantity, price, category, search_query,
       event_time,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(event_time AS DATE) AS event_date,
       user_id || '_' || session_id || '_' || md5(to_json([user_id, session_id, "timestamp", event_type, product_id])) AS event_id,
       CASE WHEN event_type = 'purchase' THEN CAST(price * quantity AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS amount,
       'Product ' || product_id AS product_name
FROM parsed
"""


def with_silver(sql: str) -> str:
    """Reference SQL over the CTE ``silver``, which is built from ``event_log``."""
    return f"WITH silver AS ({SILVER_SQL})\n{sql}"


BUILD_SILVER_SQL = with_silver("SELECT * FROM silver")

NORMALIZE_BLANK_FIELDS_SQL = r"""
SELECT
    CASE WHEN NOT regexp_full_match("timestamp", '[\s\p{Z}\x0B\x85]*') THEN "timestamp" END AS "timestamp",
    CASE WHEN NOT regexp_full_match(user_id, '[\s\p{Z}\x0B\x85]*') THEN user_id END AS user_id,
    CASE WHEN NOT regexp_full_match(session_id, '[\s\p{Z}\x0B\x85]*') THEN session_id END AS session_id,
    CASE WHEN NOT regexp_full_match(event_type, '[\s\p{Z}\x0B\x85]*') THEN event_type END AS event_type,
    CASE WHEN NOT regexp_full_match(product_id, '[\s\p{Z}\x0B\x85]*') THEN product_id END AS product_id,
    quantity, price,
    CASE WHEN NOT regexp_full_match(category, '[\s\p{Z}\x0B\x85]*') THEN category END AS category,
    CASE WHEN NOT regexp_full_match(search_query, '[\s\p{Z}\x0B\x85]*') THEN search_query END AS search_query,
    source_file, run_id
FROM event_log
"""

CONFORM_DECLARED_SILVER_SQL = with_silver("""
SELECT "timestamp", event_date, event_hour, user_id, session_id, event_type, product_id, quantity, price,
       category, search_query,
       strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month, strftime(event_date, '%d') AS day
FROM silver
""")
