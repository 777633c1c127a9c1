"""Aggregates with map-side combining, so a hot key sends its reducer only one row per mapper."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def total(value: str | Column) -> Column:
    """Sum integer values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(amount: str | Column) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return F.coalesce(
        F.sum(amount).cast(MONEY_TOTAL_TYPE), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )


def first_non_null(col_name: str, order_by: str | Column = "seq") -> Column:
    """Return a column's first non-null value, ordered by `order_by`."""
    return F.min_by(col_name, F.nvl2(col_name, order_by, F.lit(None)))


def last_non_null(col_name: str, order_by: str | Column = "seq") -> Column:
    """Return a column's last non-null value, ordered by `order_by`."""
    return F.max_by(col_name, F.nvl2(col_name, order_by, F.lit(None)))
