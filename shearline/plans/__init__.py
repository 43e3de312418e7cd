"""Stored tables and the daily jobs: ingest, refresh, report and the full daily run."""
