"""Queries that clean and audit the behaviour log topic."""
