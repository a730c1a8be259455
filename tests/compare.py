"""Result comparison: a Spark DataFrame against DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ["event_log", "landing_lines", "landing_files", "file_bookmarks", "product_catalog", "churn_labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop: tuple[str, ...] = ()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(con, sql: str, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()]


def assert_same(df, con, sql: str, drop: tuple[str, ...] = (), ordered: bool = False) -> None:
    """Same columns and the same multiset (or sequence) of rows."""
    cols, expected = sql_rows(con, sql, drop)
    assert [c for c in df.columns if c not in drop] == cols
    actual = rows_of(df, drop)
    if ordered:
        assert actual == expected
        return
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
