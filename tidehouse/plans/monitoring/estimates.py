"""Approximate metrics from mergeable sketches, whose size doesn't grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.times import date_from_millis
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.logs import is_page_view
from tidehouse.operators.payments import ORDER_FEED, is_pay, parse_orders
from tidehouse.operators.sketches import (
    active_devices,
    build_daily_device_sketches,
    find_hot_keys,
)
from tidehouse.plans.inputs import read_deliveries, read_logs
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import publish

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active devices from one stored sketch per day."""
    sketches = build_daily_device_sketches(read_logs(spark, data_dir))
    return active_devices(publish(sketches, scratch_path(spark)))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery lag per topic and arrival day."""
    quantiles = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        read_deliveries(spark, data_dir)
        .groupBy("feed", date_from_millis(F.col("arrival_ms")).alias("arrival_day"))
        .agg(
            F.count("lag_ms").alias("messages"),
            F.max("lag_ms").alias("max_lag_ms"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p90_ms"),
            quantiles[2].alias("p99_ms"),
        )
        .filter(F.col("messages") > 0)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, products, users and transactions that make up about 1% or more of their feed."""

    def explode_keys(df: DataFrame, **key_arrays: Column) -> DataFrame:
        keys_by_kind = F.map_from_arrays(
            F.lit(list(key_arrays)), F.array(*key_arrays.values())
        )
        exploded = df.select(F.explode(keys_by_kind).alias("key_kind", "keys"))
        return exploded.select("key_kind", F.explode("keys").alias("key")).dropna()

    log_keys = explode_keys(
        read_logs(spark, data_dir),
        device=F.array("mid"),
        sku=F.when(is_page_view(), F.col("displays.item")),
    )
    order_keys = explode_keys(
        parse_orders(read_table(spark, data_dir, ORDER_FEED)).filter("valid"),
        user=F.array(F.col("user_id").cast("string")),
        transaction=F.array(F.when(is_pay(), F.col("tx_id"))),
    )
    return find_hot_keys(union_by_name(log_keys, order_keys))
