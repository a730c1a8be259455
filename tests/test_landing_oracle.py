"""Landing-line parsing and bronze audits against their reference SQL.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys (``odd``, beside the scale folders).
"""

from __future__ import annotations

import os

import pytest

from shopstream import jobs
from shopstream.operators import quality
from shopstream.sources import landing
from tests.compare import assert_same, duck

CASES = {
    "read_raw_events": (jobs.read_raw_events, landing.READ_RAW_EVENTS_SQL),
    "read_landing_partitions": (jobs.read_landing_partitions, landing.READ_LANDING_PARTITIONS_SQL),
    "ingest_new_files": (jobs.ingest_new_files, landing.INGEST_NEW_FILES_SQL),
    "quarantine_events": (jobs.quarantine_events, landing.QUARANTINE_EVENTS_SQL),
    "landing_file_audit": (jobs.landing_file_audit, landing.LANDING_FILE_AUDIT_SQL),
    "schema_drift_report": (jobs.schema_drift_report, landing.SCHEMA_DRIFT_REPORT_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "dedup_audit": (jobs.dedup_audit, quality.DEDUP_AUDIT_SQL),
    "reprocessing_audit": (jobs.reprocessing_audit, quality.REPROCESSING_AUDIT_SQL),
    "expired_landing_files": (jobs.expired_landing_files, quality.EXPIRED_LANDING_FILES_SQL),
    "changed_landing_files": (jobs.changed_landing_files, quality.CHANGED_LANDING_FILES_SQL),
    "unknown_product_events": (jobs.unknown_product_events, quality.UNKNOWN_PRODUCT_EVENTS_SQL),
    "late_event_report": (jobs.late_event_report, quality.LATE_EVENT_REPORT_SQL),
}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("tables_dir", _dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
