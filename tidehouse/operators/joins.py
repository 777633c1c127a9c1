"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.storage.scratch import materialize

TILE_SIZE = 256

_ROUTE = "#route"
_TILE = "#tile"


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    operator relies on the join's partitioning. This fails when a side was just aggregated by the
    join key or the result is about to be. Adding a hash of the keys as an extra join key gives the
    join its own partitioning. No join hint is used: a side is broadcast only if it is small enough.
    """
    column_types = {field.name: field.dataType for field in left.schema.toNullable()}
    key_hash = F.xxhash64(*(F.col(key).cast(column_types[key]) for key in join_keys))
    joined = left.withColumn(_ROUTE, key_hash).join(
        right.withColumn(_ROUTE, key_hash), [_ROUTE, *join_keys], how
    )
    return joined.drop(_ROUTE)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Perform a salted inner equi-join for keys that may have many rows on both sides.

    Such a key has a small input but a huge output, so AQE wouldn't split it. Its right rows, which
    must be distinct, are hashed into tiles (salt buckets), and its left rows are replicated to each
    tile. No task then emits much more than `tile_size` rows per input row.
    """
    hot_keys = materialize(
        right.groupBy(*join_keys).count().filter(F.col("count") > tile_size)
    )
    num_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return skew_join(df, hot_keys, join_keys).select(*df.columns, salt.alias(_TILE))

    replicated_left = add_salt(left, F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), num_tiles))
    return skew_join(replicated_left, salted_right, [*join_keys, _TILE], "inner").drop(
        _TILE
    )


def filter_referenced(
    table: DataFrame, key: str, batch: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the rows of `table` whose `key` appears in the `foreign_key` column of `batch`.

    A left join can't broadcast its left side, so it would shuffle an entire large table even for a
    small batch. This semi-join can broadcast the batch's keys when there are few enough.
    """
    return table.join(
        batch.select(F.col(foreign_key).alias(key)).distinct(), key, "left_semi"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
