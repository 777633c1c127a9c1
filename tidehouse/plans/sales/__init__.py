"""Queries on orders and revenue."""
