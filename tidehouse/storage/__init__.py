"""Storage layer: Parquet tables with atomic, idempotent writes."""
