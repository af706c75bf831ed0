"""Structured Streaming jobs: case snapshots, ingest on arrival, daily filings."""
