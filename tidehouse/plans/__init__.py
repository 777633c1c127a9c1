"""Named queries over an archive directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that wraps a job runs it over the whole archive and reads its output back from a scratch
directory. Queries expressible in SQL have an equivalent DuckDB statement in an adjacent file of
the same name.
"""
