"""Queries that maintain, read and audit the dimension tables."""
