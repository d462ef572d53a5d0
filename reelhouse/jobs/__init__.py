"""Ingestion jobs: backfill, daily import, catch-up and table snapshots."""
