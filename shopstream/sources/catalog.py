"""Publishing layers as external tables in the session catalog.

Tables are declared over their stored Parquet locations in three namespaces,
``bronze``, ``silver`` and ``gold``, so SQL users can list and query them.
Registering again replaces the declarations; the data is never touched. A managed
table of the same name, whose data would go with it, is an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

NAMESPACES = ["bronze", "silver", "gold"]


def register_table(spark: SparkSession, namespace: str, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Declares ``namespace.name`` over the Parquet data at ``path``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        if spark.catalog.getTable(f"{namespace}.{name}").tableType == "MANAGED":
            raise ValueError(f"{namespace}.{name} is a managed table; replacing it would delete its data")
        spark.sql(f"DROP TABLE {namespace}.{name}")
    schema = spark.read.parquet(path).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{namespace}.{name}")


def register_layers(spark: SparkSession, tables: list[tuple[str, str, str, list[str] | None]]) -> DataFrame:
    """Registers (namespace, name, path, partition columns) tables and returns
    the listing with row counts, each counted by SQL through the catalog."""
    for namespace, name, path, partition_by in tables:
        register_table(spark, namespace, name, path, partition_by)
    listed = []
    for namespace in NAMESPACES:
        for table in spark.catalog.listTables(namespace):
            if any(namespace == ns and table.name == n for ns, n, _, _ in tables):
                listed.append((namespace, table.name))
    counts = [
        spark.sql(f"SELECT '{ns}' AS namespace, '{name}' AS table_name, COUNT(*) AS row_count FROM {ns}.{name}")
        for ns, name in listed
    ]
    return reduce(DataFrame.unionByName, counts)


def _gold_counts_sql() -> str:
    """DuckDB reference: rows of silver and of the five gold tables."""
    return """
    SELECT 'silver' AS layer, 'events_cleaned' AS table_name, COUNT(*) AS row_count FROM silver
    UNION ALL SELECT 'gold', 'hourly_revenue', COUNT(*) FROM
        (SELECT DISTINCT event_date, event_hour FROM silver WHERE event_type = 'purchase')
    UNION ALL SELECT 'gold', 'top_products', LEAST(100, COUNT(*)) FROM
        (SELECT DISTINCT product_id, category FROM silver WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'gold', 'user_activity', COUNT(*) FROM (SELECT DISTINCT user_id FROM silver)
    UNION ALL SELECT 'gold', 'category_performance', COUNT(*) FROM
        (SELECT DISTINCT category FROM silver WHERE category IS NOT NULL)
    UNION ALL SELECT 'gold', 'conversion_funnel', 1
    """


def _with_bronze_silver(bronze_sql: str, body: str) -> str:
    from shopstream.operators.silver import SILVER_SQL

    silver = SILVER_SQL.replace("FROM event_log", "FROM bronze")
    return f"WITH bronze AS ({bronze_sql}), silver AS ({silver})\n{body}"


REGISTERED_TABLE_COUNTS_SQL = _with_bronze_silver(
    "SELECT * FROM event_log",
    "SELECT CASE layer WHEN 'silver' THEN 'silver' ELSE 'gold' END AS namespace, table_name, row_count FROM ("
    + _gold_counts_sql()
    + ") UNION ALL SELECT 'bronze', 'events', COUNT(*) FROM event_log",
)

LAYER_COUNTS_SQL = _with_bronze_silver(
    "SELECT * FROM event_log",
    "SELECT layer, table_name, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM ("
    + _gold_counts_sql()
    + " UNION ALL SELECT 'bronze', 'events', COUNT(*) FROM event_log)",
)
