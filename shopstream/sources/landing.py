"""Landed JSON Lines: which files are new, and their lines parsed as events.

A landing zone is represented by two DataFrames: a *listing* of files
(``file_path``, ``size_bytes``, ``modified_at``) and their *lines*
(``source_file``, ``line_no``, ``value``). :func:`read_landing_lines` builds the
lines from real files on storage; deployments that already keep lines in a
table pass that table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopstream.functions.json_lines import is_blank_line, line_object, strip_line_end, typed_fields
from shopstream.functions.paths import path_parts, write_minute
from shopstream.functions.timestamps import event_time_sql, parse_event_time
from shopstream.schema import EVENT_FIELDS, EVENT_SCHEMA, EVENT_TYPES, PATH_PARTS
from shopstream.sources.tables import full_path, path_exists


def path_below(path: Column, root: str) -> Column:
    """A file's path within the folder ``root``, which has its full form."""
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of all files under ``root``, by their path within it. Opens none of them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return found.select(
        path_below(F.col("path"), full_path(spark, root)).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_landing_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Every physical line of the given files, numbered from 1 within its file.

    Only these files are opened. Gzipped files are decompressed by the text
    source; each is read by one task, since gzip cannot be split.
    """
    folder = full_path(spark, root)
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text([f"{folder}/{p}" for p in paths])
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    lines = raw.select(
        path_below(F.url_decode(encoded), folder).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    in_file = Window.partitionBy("source_file").orderBy("block", "place")
    return lines.select("source_file", F.row_number().over(in_file).alias("line_no"), "value")


def new_landing_files(files: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Listed files never committed, or rewritten since they were committed.

    Both sides hold one row per file; AQE broadcasts the smaller at run time.
    """
    seen = bookmarks.select("file_path", F.col("modified_at").alias("_bookmarked_at"))
    joined = files.join(seen, "file_path", "left")
    is_new = F.col("_bookmarked_at").isNull() | (F.col("modified_at") > F.col("_bookmarked_at"))
    return joined.filter(is_new).drop("_bookmarked_at")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files (a semi join on the path)."""
    paths = files.select(F.col("file_path").alias("source_file"))
    return lines.join(paths, "source_file", "left_semi")


def with_parsed(lines: DataFrame) -> DataFrame:
    """Adds ``ev``, the typed parse of each line (see ``typed_fields``).

    The parsed object passes through ``explode``, so that it is made once a line and not again for each field.
    """
    parsed = lines.select("*", F.explode(F.array(line_object(F.col("value")))).alias("_object"))
    return parsed.withColumn("ev", typed_fields(F.col("_object"))).drop("_object")


def parsed_events(lines: DataFrame) -> DataFrame:
    """Nine typed event fields and source_file for every line that is one JSON object."""
    parsed = with_parsed(lines)
    return parsed.filter(F.col("ev.is_object")).select(*[F.col(f"ev.{c}").alias(c) for c in EVENT_FIELDS], "source_file")


def read_raw_events(lines: DataFrame) -> DataFrame:
    """Nine typed fields per non-blank line, with the line text as
    ``corrupt_record`` when it is not a JSON object or a field has the wrong type."""
    parsed = with_parsed(lines.filter(~is_blank_line(F.col("value"))))
    bad = ~F.col("ev.is_object") | F.col("ev.wrong_type")
    return parsed.select(
        *[F.col(f"ev.{c}").alias(c) for c in EVENT_FIELDS],
        "source_file",
        F.when(bad, strip_line_end(F.col("value"))).alias("corrupt_record"),
    )


def _minute(value: str | dt.datetime) -> F.Column:
    text = value.strftime("%Y-%m-%d %H:%M") if isinstance(value, dt.datetime) else value
    return F.to_timestamp(F.lit(f"{text}:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def read_landing_partitions(
    lines: DataFrame, since: str | dt.datetime = "2025-03-29 00:00", until: str | dt.datetime = "2025-03-30 00:00"
) -> DataFrame:
    """Parsed events of files written in [since, until), by their path's minute.

    The window is tested on the path parts alone, so on a landing folder laid
    out as ``year=/month=/day=/hour=/minute=`` the same filter prunes folders.
    """
    minute = write_minute(F.col("source_file"))
    chosen = lines.filter((minute >= _minute(since)) & (minute < _minute(until)))
    events = parsed_events(chosen)
    return events.select(*EVENT_FIELDS, *path_parts(F.col("source_file")))


# Rejection codes, in the order they are reported.
REJECTION_CODES = [
    "bad_event_type", "bad_timestamp", "missing_amount", "missing_id",
    "missing_product", "missing_query", "not_json", "wrong_type",
]


def rejection_reasons(lines: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted contract rules a line breaks (empty if valid)."""
    parsed = with_parsed(lines)

    def ev(c: str) -> F.Column:
        return F.col(f"ev.{c}")

    def present(c: str) -> F.Column:
        return ev(c).isNotNull() & ~is_blank_line(ev(c))

    t = ev("event_type")
    not_json = ~ev("is_object")
    checks = {
        "wrong_type": ev("wrong_type"),
        "bad_timestamp": parse_event_time(ev("timestamp")).isNull(),
        "missing_id": ~(present("user_id") & present("session_id")),
        "bad_event_type": ~F.coalesce(t.isin(*EVENT_TYPES), F.lit(False)),
        "missing_product": F.coalesce(t != "search", F.lit(True)) & ~(present("product_id") & present("category")),
        "missing_amount": F.coalesce(t.isin("add_to_cart", "remove_from_cart", "purchase"), F.lit(False))
        & (ev("quantity").isNull() | ev("price").isNull()),
        "missing_query": F.coalesce(t == "search", F.lit(False)) & ~present("search_query"),
    }
    codes = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks.items()])))
    reasons = F.when(not_json, F.array(F.lit("not_json"))).otherwise(codes)
    return parsed.withColumn("reasons", reasons)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line once, with ``status`` 'valid' or 'rejected'.

    Valid lines carry the nine typed fields; rejected lines carry their text
    and reasons. Splitting by a column instead of two filters keeps the parse
    and the rules to one evaluation per line: a filter on the reasons would be
    pushed below the projection and re-evaluate the parse for every reference.
    """
    judged = rejection_reasons(lines)
    valid = F.size("reasons") == 0
    return judged.select(
        *[F.when(valid, F.col(f"ev.{c}")).alias(c) for c in EVENT_FIELDS],
        "source_file", "line_no",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(~valid, F.col("reasons")).alias("reasons"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


def write_judged_lines(lines: DataFrame, path: str) -> tuple[str, str]:
    """Writes valid events and rejected lines in one pass, partitioned by
    status; returns the (valid events, quarantine) table locations."""
    judged_lines(lines).write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=valid", f"{path}/status=rejected"


def read_valid_events(spark: SparkSession, path: str) -> DataFrame:
    """The valid events at ``path``; none if every line was rejected."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines at ``path``; none if every line was valid."""
    schema = "source_file string, line_no int, value string, reasons array<string>"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def landing_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: parsed events, malformed lines and its earliest event's
    type, category and product; plus an ``ALL`` row of totals."""
    parsed = with_parsed(lines_of(lines, files))
    obj = F.col("ev.is_object")
    t = parse_event_time(F.col("ev.timestamp"))
    valid_time = obj & t.isNotNull()
    sample = F.min_by(
        F.when(valid_time, F.struct(F.col("ev.event_type").alias("event_type"), F.col("ev.category").alias("category"),
                                    F.col("ev.product_id").alias("product_id"))),
        F.when(valid_time, F.struct(t.alias("t"), F.col("line_no").alias("n"))),
    )
    per_file = parsed.groupBy("source_file").agg(
        F.count_if(obj).alias("events"),
        F.count_if(~obj & ~is_blank_line(F.col("value"))).alias("malformed"),
        sample.alias("s"),
    )
    listed = files.select(F.col("file_path").alias("file")).join(
        per_file.withColumnRenamed("source_file", "file"), "file", "left"
    )
    rows = listed.select(
        "file",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
        F.col("s.event_type").alias("event_type"),
        F.col("s.category").alias("category"),
        F.col("s.product_id").alias("product_id"),
    )
    total = rows.agg(
        F.lit("ALL").alias("file"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("product_id"),
    )
    return rows.unionByName(total)


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Unknown top-level keys and unknown event types among JSON-object lines."""
    objects = with_parsed(lines).filter(F.col("ev.is_object"))
    keys = objects.select(
        "source_file",
        F.explode(F.array_distinct(F.json_object_keys(strip_line_end(F.col("value"))))).alias("value"),
    ).filter(~F.col("value").isin(*EVENT_FIELDS))
    key_rows = keys.groupBy("value").agg(F.count(F.lit(1)).alias("line_count"), F.min("source_file").alias("first_file"))
    types = objects.select("source_file", F.col("ev.event_type").alias("value")).filter(
        F.col("value").isNotNull() & ~F.col("value").isin(*EVENT_TYPES)
    )
    type_rows = types.groupBy("value").agg(F.count(F.lit(1)).alias("line_count"), F.min("source_file").alias("first_file"))
    return key_rows.select(F.lit("key").alias("kind"), "value", "line_count", "first_file").unionByName(
        type_rows.select(F.lit("event_type").alias("kind"), "value", "line_count", "first_file")
    )



# Reference SQL (DuckDB) over the tables landing_files, file_bookmarks and
# landing_lines. ``typed`` holds each line's JSON document and typed fields.
_BLANK_SQL = r"regexp_full_match(value, '[\s\p{Z}\x0B\x85]*')"
_STRING_TYPED = ",\n".join(
    f"CASE WHEN json_type(j, '$.{c}') = 'VARCHAR' THEN j ->> '$.{c}' END AS {c}" for c in
    ["timestamp", "user_id", "session_id", "event_type", "product_id"]
)
_TYPED_LINES_SQL = f"""
typed AS (
    SELECT source_file, line_no, value, j,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           {_STRING_TYPED},
           CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$.quantity' AS BIGINT) END AS quantity,
           CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(j ->> '$.price' AS DECIMAL(10,2)) END AS price,
           CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j ->> '$.category' END AS category,
           CASE WHEN json_type(j, '$.search_query') = 'VARCHAR' THEN j ->> '$.search_query' END AS search_query,
           (json_type(j, '$.timestamp') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.user_id') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.session_id') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.event_type') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.product_id') NOT IN ('VARCHAR', 'NULL') OR json_type(j, '$.category') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.search_query') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.quantity') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
            OR json_type(j, '$.price') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')) AS wrong_raw
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM lines))
"""
_NINE = "\"timestamp\", user_id, session_id, event_type, product_id, quantity, price, category, search_query"
_NEW_FILES_SQL = """
new_files AS (
    SELECT f.file_path, f.modified_at FROM landing_files f LEFT JOIN file_bookmarks b USING (file_path)
    WHERE b.file_path IS NULL OR f.modified_at > b.modified_at)
"""

READ_RAW_EVENTS_SQL = f"""
WITH lines AS (SELECT * FROM landing_lines), {_TYPED_LINES_SQL}
SELECT {", ".join(f"CASE WHEN is_object THEN {c} END AS {c}" for c in _NINE.replace('"', '').split(", "))},
       source_file,
       CASE WHEN NOT is_object OR coalesce(wrong_raw, false) THEN regexp_replace(value, '\\r$', '') END AS corrupt_record
FROM typed WHERE NOT {_BLANK_SQL}
"""

READ_LANDING_PARTITIONS_SQL = f"""
WITH lines AS (
    SELECT * FROM landing_lines
    WHERE try_strptime(regexp_extract(source_file, 'year=(\\d{{4}})', 1) || '-' || regexp_extract(source_file, 'month=(\\d{{2}})', 1)
            || '-' || regexp_extract(source_file, 'day=(\\d{{2}})', 1) || ' ' || regexp_extract(source_file, 'hour=(\\d{{2}})', 1)
            || ':' || regexp_extract(source_file, 'minute=(\\d{{2}})', 1), '%Y-%m-%d %H:%M')
          >= TIMESTAMP '2025-03-29 00:00:00'
      AND try_strptime(regexp_extract(source_file, 'year=(\\d{{4}})', 1) || '-' || regexp_extract(source_file, 'month=(\\d{{2}})', 1)
            || '-' || regexp_extract(source_file, 'day=(\\d{{2}})', 1) || ' ' || regexp_extract(source_file, 'hour=(\\d{{2}})', 1)
            || ':' || regexp_extract(source_file, 'minute=(\\d{{2}})', 1), '%Y-%m-%d %H:%M')
          < TIMESTAMP '2025-03-30 00:00:00'),
{_TYPED_LINES_SQL}
SELECT {_NINE},
       regexp_extract(source_file, 'year=(\\d{{4}})', 1) AS year, regexp_extract(source_file, 'month=(\\d{{2}})', 1) AS month,
       regexp_extract(source_file, 'day=(\\d{{2}})', 1) AS day, regexp_extract(source_file, 'hour=(\\d{{2}})', 1) AS hour,
       regexp_extract(source_file, 'minute=(\\d{{2}})', 1) AS minute
FROM typed WHERE is_object
"""

INGEST_NEW_FILES_SQL = f"""
WITH {_NEW_FILES_SQL},
lines AS (SELECT * FROM landing_lines WHERE source_file IN (SELECT file_path FROM new_files)),
{_TYPED_LINES_SQL}
SELECT {_NINE}, source_file FROM typed WHERE is_object
"""

_PRESENT = "({c} IS NOT NULL AND NOT regexp_full_match({c}, '[\\s\\p{{Z}}\\x0B\\x85]*'))"
QUARANTINE_EVENTS_SQL = f"""
WITH lines AS (SELECT * FROM landing_lines), {_TYPED_LINES_SQL},
judged AS (
    SELECT source_file, line_no, value,
           CASE WHEN NOT is_object THEN ['not_json'] ELSE list_sort(list_filter([
               CASE WHEN coalesce(wrong_raw, false) THEN 'wrong_type' END,
               CASE WHEN ({event_time_sql('"timestamp"')}) IS NULL THEN 'bad_timestamp' END,
               CASE WHEN NOT ({_PRESENT.format(c='user_id')} AND {_PRESENT.format(c='session_id')}) THEN 'missing_id' END,
               CASE WHEN coalesce(event_type NOT IN ('page_view', 'add_to_cart', 'remove_from_cart', 'purchase', 'search'), true)
                    THEN 'bad_event_type' END,
               CASE WHEN coalesce(event_type <> 'search', true)
                     AND NOT ({_PRESENT.format(c='product_id')} AND {_PRESENT.format(c='category')}) THEN 'missing_product' END,
               CASE WHEN coalesce(event_type IN ('add_to_cart', 'remove_from_cart', 'purchase'), false)
                     AND (quantity IS NULL OR price IS NULL) THEN 'missing_amount' END,
               CASE WHEN coalesce(event_type = 'search', false) AND NOT {_PRESENT.format(c='search_query')}
                    THEN 'missing_query' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM typed)
SELECT * FROM judged WHERE len(reasons) > 0
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH {_NEW_FILES_SQL},
lines AS (SELECT * FROM landing_lines WHERE source_file IN (SELECT file_path FROM new_files)),
{_TYPED_LINES_SQL},
timed AS (SELECT *, CASE WHEN is_object THEN {event_time_sql('"timestamp"')} END AS t FROM typed),
per_file AS (
    SELECT source_file, CAST(count_if(is_object) AS BIGINT) AS events,
           CAST(count_if(NOT is_object AND NOT {_BLANK_SQL}) AS BIGINT) AS malformed
    FROM timed GROUP BY source_file),
firsts AS (
    SELECT source_file, event_type, category, product_id,
           row_number() OVER (PARTITION BY source_file ORDER BY t, line_no) AS rn
    FROM timed WHERE t IS NOT NULL),
rows AS (
    SELECT n.file_path AS file, COALESCE(p.events, 0) AS events, COALESCE(p.malformed, 0) AS malformed,
           s.event_type, s.category, s.product_id
    FROM new_files n LEFT JOIN per_file p ON p.source_file = n.file_path
    LEFT JOIN (SELECT * FROM firsts WHERE rn = 1) s ON s.source_file = n.file_path)
SELECT * FROM rows
UNION ALL
SELECT 'ALL', CAST(COALESCE(SUM(events), 0) AS BIGINT), CAST(COALESCE(SUM(malformed), 0) AS BIGINT), NULL, NULL, NULL FROM rows
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH lines AS (SELECT * FROM landing_lines), {_TYPED_LINES_SQL},
objects AS (SELECT * FROM typed WHERE is_object),
keys AS (SELECT source_file, unnest(list_distinct(json_keys(j))) AS value FROM objects)
SELECT 'key' AS kind, value, COUNT(*) AS line_count, MIN(source_file) AS first_file FROM keys
WHERE value NOT IN ('timestamp', 'user_id', 'session_id', 'event_type', 'product_id', 'quantity', 'price', 'category',
                    'search_query')
GROUP BY value
UNION ALL
SELECT 'event_type', event_type, COUNT(*), MIN(source_file) FROM objects
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'remove_from_cart', 'purchase', 'search')
GROUP BY event_type
"""


def read_landing_folder(
    spark: SparkSession, root: str, since: str | dt.datetime | None = None, until: str | dt.datetime | None = None
) -> DataFrame:
    """Lines of the landing files under ``root`` written in [since, until).

    The folder is read with partition discovery, the five path parts typed as
    strings, and the window becomes a filter on those parts, so Spark lists and
    opens only the minute folders inside it. Returns ``source_file``,
    ``value`` and the five parts.
    """
    schema = "value string, " + ", ".join(f"{p} string" for p in PATH_PARTS)
    raw = spark.read.schema(schema).option("basePath", root).text(root)
    parts = [F.col(p) for p in PATH_PARTS]
    minute = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3], F.lit(":"), parts[4])
    if since is not None:
        raw = raw.filter(minute >= _minute_text(since))
    if until is not None:
        raw = raw.filter(minute < _minute_text(until))
    return raw.select(F.col("_metadata.file_path").alias("source_file"), "value", *PATH_PARTS)


def _minute_text(value: str | dt.datetime) -> str:
    """``yyyy-MM-dd HH:mm``, which orders like the zero-padded path parts."""
    moment = value if isinstance(value, dt.datetime) else dt.datetime.strptime(value, "%Y-%m-%d %H:%M")
    if moment.second or moment.microsecond:
        raise ValueError(f"landing folders hold whole minutes, so they can't be cut at {value}")
    return moment.strftime("%Y-%m-%d %H:%M")
