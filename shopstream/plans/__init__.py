"""Multi-step jobs: the ETL run, ingest, recovery and incremental refresh."""
