"""Structured Streaming jobs: staged ingest and running dashboard totals."""
