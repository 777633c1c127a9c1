"""Queries on the order and receipt files."""
