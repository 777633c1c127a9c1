"""Queries on routing rules and change data capture (CDC) routing."""
