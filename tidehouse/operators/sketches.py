"""Approximate counting with mergeable sketches, which avoids shuffling the raw keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Per-partition sketches are merged in this many groups rather than in a single task.
SKETCH_MERGERS = 256


def build_daily_device_sketches(logs: DataFrame) -> DataFrame:
    """Return the number of `logs` and a HyperLogLog sketch of their `devices` for each `day`."""
    # Hash the device id because it may be empty, and the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("mid"), DISTINCT_SKETCH_BITS).alias("devices")
    return (
        logs.dropna(subset="ts").groupBy("day").agg(F.count("*").alias("logs"), sketch)
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active devices for each day that has a sketch."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("logs"))).alias("logs"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("devices"))).alias(
                "daily_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("weekly_devices"),
        )
        .dropna(subset="logs")
    )


def find_hot_keys(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every `key` that accounts for at least `min_share` of the rows of its `key_kind`.

    The sketches are sized to keep the error below a quarter of `min_share`, so keys with half
    that share or less are never returned.
    """
    max_items_tracked = F.lit(round(30 / min_share))
    top_keys = F.call_function(
        "approx_top_k", F.col("key"), max_items_tracked, max_items_tracked
    )
    return (
        occurrences.withColumn("merger", F.spark_partition_id() % SKETCH_MERGERS)
        .groupBy("key_kind", "merger")
        .agg(F.count("*").alias("rows"), top_keys.alias("frequent"))
        .withColumn("population", F.sum("rows").over(Window.partitionBy("key_kind")))
        .select(
            "key_kind", "population", F.inline("frequent").alias("hot_key", "count")
        )
        .groupBy("key_kind", "hot_key", "population")
        .agg(F.sum("count").alias("occurrences"))
        .filter(F.col("occurrences") >= 0.75 * min_share * F.col("population"))
    )
