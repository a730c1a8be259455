"""Ingest from a landing folder and the audit of published gold, on small files made up for the tests."""

from __future__ import annotations

import gzip
import os

from shopstream.plans import etl, gold_audit
from shopstream.plans.folder_ingest import ingest_folder, ingested_lines
from shopstream.plans.lake import Lake
from shopstream.sources.sinks import overwrite_layer
from tests.fixtures import edge_bronze

EVENT = '{"timestamp": "2025-03-01T10:00:00Z", "user_id": "u_1", "event_type": "page_view"}'


def _land(root, name, text, at):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    os.utime(path, (at, at))


def _read(spark, lake, run_id):
    rows = ingested_lines(spark, lake).filter(f"run_id = {run_id}").collect()
    return sorted((r.source_file, r.line_no, r.user_id, r.rejected) for r in rows)


def test_opens_only_new_and_rewritten_files(spark, tmp_path):
    root, lake = tmp_path / "landing", Lake(str(tmp_path / "lake"))
    odd_name = "hour=01/b +1%.jsonl.gz"
    _land(root, "hour=01/a.jsonl.gz", f"{EVENT}\r\n\n{{broken\r\n{EVENT} xyz\n{EVENT}", 1_000)
    _land(root, odd_name, "", 1_000)
    first = ingest_folder(spark, lake, str(root))
    a = "hour=01/a.jsonl.gz"
    assert _read(spark, lake, first) == [(a, 1, "u_1", None), (a, 3, None, "{broken"), (a, 4, None, f"{EVENT} xyz"), (a, 5, "u_1", None)]
    assert ingest_folder(spark, lake, str(root)) is None

    _land(root, odd_name, EVENT, 2_000)
    (root / a).write_bytes(b"not gzip: reading this again would fail")
    os.utime(root / a, (1_000, 1_000))
    second = ingest_folder(spark, lake, str(root))
    assert _read(spark, lake, second) == [(odd_name, 1, "u_1", None)]
    assert ingest_folder(spark, lake, str(root)) is None
    assert len(_read(spark, lake, first)) == 4


def test_first_run_over_empty_files_only(spark, tmp_path):
    root, lake = tmp_path / "landing", Lake(str(tmp_path / "lake"))
    _land(root, "a.jsonl.gz", "\n", 1_000)
    ingest_folder(spark, lake, str(root))
    assert ingested_lines(spark, lake).count() == lake.read_bronze(spark).count() == 0
    assert ingest_folder(spark, lake, str(root)) is None


def test_audit_shows_damaged_and_missing_gold(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    edge_bronze(spark).selectExpr("*", "'f' AS source_file", "1L AS run_id").write.parquet(bronze)
    lake = Lake(str(tmp_path / "lake"), base_bronze=bronze)
    etl.rebuild_silver(spark, lake)
    etl.rebuild_gold(spark, lake)

    def audit():
        return {r.table_name: (r.stored_rows, r.expected_rows, r.missing, r.extra, r.changed) for r in gold_audit.audit_gold(spark, lake).collect()}

    assert all(found[2:] == (0, 0, 0) and found[0] == found[1] > 0 for found in audit().values())
    users = lake.read_gold(spark, "user_activity").collect()
    schema = lake.read_gold(spark, "user_activity").schema
    users[0] = (users[0].user_id, 99, *users[0][2:])
    overwrite_layer(spark.createDataFrame([*users[:-1], users[1]], schema), lake.gold("user_activity"))
    os.rename(lake.gold("conversion_funnel"), str(tmp_path / "elsewhere"))
    found = audit()
    assert found["user_activity"] == (5, 5, 1, 1, 1)
    assert found["conversion_funnel"] == (0, 1, 1, 0, 0)
