"""Data sources: the feed archive, topics, CSV files and the rule database."""
