"""Tidehouse: a Spark ingestion layer for a real-time e-commerce data warehouse."""

__version__ = "0.1.0"
