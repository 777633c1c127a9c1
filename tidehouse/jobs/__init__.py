"""Batch jobs that write tables: loads, backfills and maintenance."""
