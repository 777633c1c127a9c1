"""Read headerless CSV files as numbered lines for the order and receipt feeds.

A feed is a single file or a directory of files, of any name and size. Files are natural-sorted by
full file name, with digit sequences compared numerically: `orders-9.csv` sorts before
`orders-10.csv`, and dated files before `orders.csv`. Lines are left unparsed so that malformed
records can be preserved verbatim; `tidehouse.operators.payments` applies the fixed schemas.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidehouse.operators.joins import skew_join
from tidehouse.storage.scratch import materialize


def _with_file_metadata(text_df: DataFrame, feed: str) -> DataFrame:
    # Spark reports URI-encoded file names. Escape "+" so that it isn't decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(
        F.lit(feed).alias("feed"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _natural_sort_key(file_name: Column) -> Column:
    def encode_token(token: Column) -> Column:
        digits = F.ltrim(token, F.lit("0"))
        length_prefixed = F.concat(
            F.lpad(F.length(digits).cast("string"), 4, "0"), digits
        )
        return F.when(token.rlike("^[0-9]"), length_prefixed).otherwise(token)

    tokens = F.regexp_extract_all(file_name, F.lit("[0-9]+|[^0-9]+"), 0)
    return F.array_join(F.transform(tokens, encode_token), "")


def watch_files(spark: SparkSession, path: str, feed: str, **options) -> DataFrame:
    """Stream lines from a file, or from files arriving in a directory, for `number_lines`."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    # Use a glob so that the path can be either a single file or a directory.
    pattern = (
        parent + separator + "{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) + "}"
    )
    return _with_file_metadata(spark.readStream.options(**options).text(pattern), feed)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a gapless, 1-based `seq` per feed. `lines` must come directly from the file scan.

    Large files are read in parallel splits. Lines are numbered within each split, then offset
    using a cumulative sum of line counts, computed over one row per split.
    """
    split_keys = ["feed", "file_name", "split"]
    indexed = materialize(lines.withColumn("row", F.monotonically_increasing_id()))
    window = Window.partitionBy("feed").orderBy(
        _natural_sort_key(F.col("file_name")), *split_keys[1:]
    )
    offsets = (
        indexed.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            *split_keys,
            (F.sum("lines").over(window) - F.col("last_row")).alias("shift")
        )
    )
    seq = (F.col("row") + F.col("shift")).alias("seq")
    return skew_join(indexed, materialize(offsets), split_keys).select(
        "feed", "file_name", seq, "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files in a directory, into `seq` and `line` columns."""
    return number_lines(_with_file_metadata(spark.read.text(path), feed="")).select(
        "seq", "line"
    )
