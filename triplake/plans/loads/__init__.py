"""Ingestion of monthly files into tables: landing, full refreshes, keyed merges and backfills."""
