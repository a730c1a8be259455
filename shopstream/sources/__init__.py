"""Readers and writers: Parquet tables, landed JSON Lines, CSV, catalog."""
