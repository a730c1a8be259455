"""Writing layers and exports.

Every write is a Spark job: tasks write their own files in parallel and the
driver only commits. Overwrites replace a whole table; partitioned layers use
dynamic partition overwrite so a rewrite touches only the partitions present
in the new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.config import shared_root
from shopstream.functions.paths import path_parts
from shopstream.schema import EVENT_FIELDS, EVENT_SCHEMA, PATH_PARTS


# Ids and digests make up most of an event. This codec stores them in much less room than the default one.
CODEC = "zstd"


def fixed(rows: DataFrame) -> DataFrame:
    """The rows written once, so that a file which arrives or changes meanwhile isn't committed unread."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Groups rows by output partition before a partitioned write.

    The REBALANCE hint shuffles on the partition columns, so each task writes
    few files per partition, and lets AQE split a partition that is too large
    (a busy day, say) across several tasks instead of one.
    """
    return df.hint("rebalance", *partition_by)


def overwrite_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, dealt: bool = False) -> None:
    """Replace the table at ``path`` with ``df``. Rows that are ``dealt`` already lie in tasks as they shall lie in files."""
    if partition_by and not dealt:
        df = clustered(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], dealt: bool = False) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        (df if dealt else clustered(df, partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Partitioned Parquet, replacing what was at ``path``."""
    overwrite_layer(df, path, partition_by)


def export_csv(df: DataFrame, path: str, limit: int | None = 1000) -> None:
    """CSV with a header; NULL is an empty field, and quoted text keeps commas,
    quotes, line breaks and surrounding spaces. ``limit`` keeps the first rows
    of an ordered report; the limited rows are written by one task."""
    out = df.limit(limit) if limit is not None else df
    (
        out.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads back what :func:`export_csv` wrote, with the given column types.

    An unquoted empty field is NULL, a quoted one blank text; the marker only has
    to differ from any text, so that blank text isn't taken for NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_table(df: DataFrame, name: str, fallback_location: str | None = None) -> DataFrame:
    """Saves a large result as a managed table, replacing an earlier one.

    A session catalog kept in memory forgets its tables when the session ends
    while their files stay in the warehouse, and Spark refuses to create a
    managed table over such a leftover folder. The leftover is not deleted: the
    table is then created over ``fallback_location`` instead.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) or fallback_location is None:
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    try:
        df.write.mode("overwrite").saveAsTable(name)
    except Exception as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        df.write.mode("overwrite").option("path", fallback_location).saveAsTable(name)
    return spark.table(name)


def write_landing(events: DataFrame, root: str) -> None:
    """Events as gzipped JSON Lines in minute folders of their source_file.

    Each line holds all nine fields; NULL is written as JSON ``null``.
    """
    parts = path_parts(F.col("source_file"))
    out = events.select(*EVENT_FIELDS, *parts)
    (
        clustered(out, PATH_PARTS).write.mode("overwrite")
        .partitionBy(*PATH_PARTS)
        .option("compression", "gzip")
        .option("ignoreNullFields", False)
        .json(root)
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON Lines with the nine-field schema and the folder parts."""
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField(p, T.StringType()) for p in PATH_PARTS])
    return spark.read.schema(schema).json(root)


# Reference SQL (DuckDB) for what the landing write reads back.
def _part_sql(name: str, width: int) -> str:
    return f"NULLIF(regexp_extract(source_file, '(?:^|/){name}=(\\d{{{width}}})(?:/|$)', 1), '') AS {name}"


WRITE_LANDING_FILES_SQL = f"""
SELECT "timestamp", user_id, session_id, event_type, product_id, quantity, price, category, search_query,
       {_part_sql('year', 4)}, {_part_sql('month', 2)}, {_part_sql('day', 2)}, {_part_sql('hour', 2)}, {_part_sql('minute', 2)}
FROM event_log
"""


# Reference SQL (DuckDB): rows per written partition of both layers.
def _partition_counts_sql() -> str:
    from shopstream.operators.silver import with_silver

    parts = " || '/' || ".join(
        f"'{n}=' || NULLIF(regexp_extract(source_file, '(?:^|/){n}=(\\d{{{w}}})(?:/|$)', 1), '')"
        for n, w in [("year", 4), ("month", 2), ("day", 2), ("hour", 2), ("minute", 2)]
    )
    return with_silver(f"""
SELECT 'bronze' AS layer, {parts} AS partition, COUNT(*) AS row_count FROM event_log GROUP BY 2
UNION ALL
SELECT 'silver', 'event_date=' || CAST(event_date AS VARCHAR), COUNT(*) FROM silver GROUP BY 2
""")


PARTITION_COUNTS_SQL = _partition_counts_sql()
