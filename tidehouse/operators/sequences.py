"""Ordered per-key operators that avoid sending all rows of a key to a single task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidehouse.operators.joins import union_by_name
from tidehouse.storage.scratch import materialize

_CHUNK = "#chunk"
_CARRIED = "#carried"


class RunningAggregate(NamedTuple):
    """An associative aggregate over the preceding or following rows with the same key."""

    combine: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    looks_ahead: bool


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def greatest_before(value: Column) -> RunningAggregate:
    """Max of preceding rows: the previous non-null value for a struct led by the sort columns."""
    return RunningAggregate(F.max, F.greatest, value, looks_ahead=False)


def least_after(value: Column) -> RunningAggregate:
    """Min of following rows: the next non-null value for a struct led by the sort columns."""
    return RunningAggregate(F.min, F.least, value, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, _add, value, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, _add, value, looks_ahead=True)


def _window_frame(
    keys: Sequence[str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    direction = F.desc if looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_other_chunks(
    chunked: DataFrame, keys: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """For each chunk of a multi-chunk key, aggregate that key's preceding or following chunks."""
    chunk_totals = chunked.groupBy(*keys, _CHUNK).agg(
        *(agg.combine(agg.value).alias(name) for name, agg in aggs.items())
    )
    carry_cols = [
        agg.combine(F.col(name))
        .over(_window_frame(keys, [_CHUNK], agg.looks_ahead))
        .alias(name)
        for name, agg in aggs.items()
    ]
    chunks_per_key = F.count("*").over(Window.partitionBy(*keys))
    return (
        chunk_totals.select(*keys, _CHUNK, *carry_cols, chunks_per_key.alias("#chunks"))
        .filter(F.col("#chunks") > 1)
        .select(F.struct(*keys, _CHUNK, *aggs).alias(_CARRIED))
    )


def with_running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, like a window function, but split hot keys into chunks.

    Range partitioning on `keys` and `order` produces evenly sized chunks. Windows are evaluated
    within each chunk, then merged with the partial aggregates of the other chunks through a
    broadcast join. Only a chunk's first and last keys can span chunks, so the broadcast has at
    most two rows per chunk.

    `order` must be unique within a key. Range partitioning samples its input before shuffling
    it, so `df` should be cheap to compute twice.
    """
    chunked = materialize(
        df.repartitionByRange(*keys, *order).withColumn(_CHUNK, F.spark_partition_id())
    )
    chunk_keys = [*keys, _CHUNK]
    num_chunks = max(len(chunked.inputFiles()), 1)
    windowed = chunked.repartitionById(num_chunks, _CHUNK).withColumns(
        {
            name: agg.combine(agg.value).over(
                _window_frame(chunk_keys, order, agg.looks_ahead)
            )
            for name, agg in aggs.items()
        }
    )
    if num_chunks == 1:
        # A small micro-batch fits in one chunk, so there are no cross-chunk aggregates to join.
        local_cols = {
            name: agg.merge(F.col(name), F.lit(None)) for name, agg in aggs.items()
        }
        return windowed.withColumns(local_cols).drop(_CHUNK)
    join_cond = reduce(
        and_, (F.col(name).eqNullSafe(F.col(_CARRIED)[name]) for name in chunk_keys)
    )
    merged_cols = {
        name: agg.merge(F.col(name), F.col(_CARRIED)[name])
        for name, agg in aggs.items()
    }
    return (
        windowed.join(
            F.broadcast(_aggregate_other_chunks(chunked, keys, aggs)), join_cond, "left"
        )
        .withColumns(merged_cols)
        .drop(_CARRIED, _CHUNK)
    )


def join_nearest_as_of(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each row to the nearest `earlier` (or simultaneous) and `later` lookup row by `ts`.

    `df` must have a `seq` column. `lookup` must be unique on `keys` and `ts`; its other columns
    are included in both structs.
    """
    value_cols = [name for name in lookup.columns if name not in (*keys, "ts")]
    timeline = union_by_name(
        df, lookup.select(*keys, "ts", F.struct("ts", *value_cols).alias("mark"))
    )
    lookup_row = F.col("mark")
    with_nearest = with_running(
        timeline,
        keys,
        ["ts", "seq"],
        earlier=greatest_before(lookup_row),
        later=least_after(lookup_row),
    )
    return with_nearest.filter(lookup_row.isNull()).drop("mark")


def merge_intervals(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Group a key's intervals at most `max_gap` apart, adding the group's start as `chain_start`.

    The intervals, from `start_ts` to `end_ts`, must be pre-aggregated by time bucket, so that a
    key's row count scales with its time span rather than its event count.
    """
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = prev_max_end.isNull() | (
        F.col("start_ts") - prev_max_end > max_gap
    )
    with_starts = intervals.withColumn(
        "chain_start", F.when(is_chain_start, F.col("start_ts"))
    )
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column = "seq"
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order).alias("first")
    )
    return first_rows.select(*keys, "first.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key with a 1-based `place`. Spark prunes before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
