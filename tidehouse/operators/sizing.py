"""Shuffle partition sizing, so that each task can sort its partition in memory.

Spark's default partition count ignores input size, and adaptive query execution uses compressed
sizes, which are small for JSON. With either, a large batch would spill in every sort and window.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total

TASK_BYTES = 32 << 20
MAX_TASK_BYTES = 256 << 20
# Approximate per-row overhead for keys and sort bookkeeping, excluding the text payload.
_ROW_BYTES = 100
_DIRECT_SHUFFLE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


def estimate_row_bytes(text: str | Column, num_rows: int | Column = 1) -> Column:
    """Estimate the memory needed to sort a row containing `text`, optionally split into `num_rows`."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + num_rows * _ROW_BYTES
    )


def estimate_sort_partitions(df: DataFrame, row_bytes: Column) -> int:
    """Estimate a partition count from the sum of `row_bytes`, with at least one partition per core.

    Above the bypass merge threshold, shuffle map tasks must also sort their output. Partitions
    therefore grow from `TASK_BYTES` to `MAX_TASK_BYTES` before their count exceeds that threshold.
    """
    sc = df.sparkSession.sparkContext
    total_bytes = df.agg(total(row_bytes)).first()[0]
    bypass_threshold = int(sc.getConf().get(_DIRECT_SHUFFLE_SETTING, "200"))
    target_partitions = min(ceil(total_bytes / TASK_BYTES), bypass_threshold)
    return max(
        sc.defaultParallelism, target_partitions, ceil(total_bytes / MAX_TASK_BYTES)
    )
