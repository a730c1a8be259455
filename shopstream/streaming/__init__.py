"""Structured Streaming jobs: continuous ingest and low-latency hourly revenue."""
