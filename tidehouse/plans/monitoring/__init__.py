"""Queries that monitor feed health."""
