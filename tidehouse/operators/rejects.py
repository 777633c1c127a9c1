"""Filters for accepted and rejected rows. Every parser marks a rejected row with a `reason`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected(
    df: DataFrame, feed: str | Column, raw_col: str | Column = "raw"
) -> DataFrame:
    """Return the rejected rows in the quarantine table schema: `feed`, `seq`, `reason`, `raw`."""
    raw_col = F.col(raw_col) if isinstance(raw_col, str) else raw_col
    return df.filter(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "seq", "reason", raw_col.alias("raw")
    )


def raw_if_rejected(source_col: str) -> Column:
    """Return the source text as `raw` for rejected rows only, to keep accepted rows small."""
    return F.when(F.col("reason").isNotNull(), F.col(source_col)).alias("raw")
