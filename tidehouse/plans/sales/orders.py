"""Order tables, last-touch attribution and market basket analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.times import DAY_MS, SECOND_MS
from tidehouse.operators.baskets import find_frequent_pairs
from tidehouse.operators.changes import data, line_amount
from tidehouse.operators.joins import skew_join
from tidehouse.operators.logs import impressions
from tidehouse.operators.sequences import first_per_key, join_nearest_as_of
from tidehouse.plans.inputs import read_records, read_views
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.storage.keyed import KeyedTable
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.orders import start_order_lifecycle, start_wide_orders

ATTRIBUTION_WINDOW_MS = DAY_MS


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and their lines into one wide table with user, area and product attributes."""
    work_dir = scratch_path(spark)
    wide_orders = AppendTable(spark, f"{work_dir}/wide")
    messages = stream_table(spark, data_dir, "db_changes")
    read_dimension = partial(read_table, spark, data_dir)
    start_wide_orders(
        messages, read_dimension, wide_orders, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return wide_orders.read()


def order_lifecycle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed order changes into one row per order, with its status and milestone times."""
    work_dir = scratch_path(spark)
    orders = KeyedTable(spark, f"{work_dir}/orders", ["order_id"])
    messages = stream_table(spark, data_dir, "db_changes")
    start_order_lifecycle(messages, orders, f"{work_dir}/checkpoint").awaitTermination()
    return orders.read()


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order line to the buyer's last impression of its SKU in the prior 24 hours."""
    amount = line_amount(data("quantity"), data("unit_price")).alias("amount")
    details = read_records(
        spark, data_dir, "order_detail", "order_id", "sku_id", amount
    ).drop("ts")
    orders = (
        read_records(spark, data_dir, "order_info", "user_id")
        .dropna(subset="ts")
        .select(
            F.col("record_id").alias("order_id"),
            "user_id",
            (F.col("ts") * SECOND_MS).alias("ts"),
        )
    )
    join_keys = ["user_id", "sku_id"]
    lines = materialize(
        skew_join(details, orders, ["order_id"], "inner").select(
            F.col("record_id").alias("detail_id"), *join_keys, "amount", "ts", "seq"
        )
    )
    all_impressions = impressions(
        read_views(spark, data_dir), "uid", "ts", "seq", "page_id"
    )
    matched_impressions = skew_join(
        all_impressions.withColumnsRenamed({"uid": "user_id", "item": "sku_id"}),
        lines.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    candidates = first_per_key(
        matched_impressions, [*join_keys, "ts"], F.struct("seq", "pos")
    )
    last_touch = F.when(
        F.col("ts") - F.col("earlier.ts") <= ATTRIBUTION_WINDOW_MS, F.col("earlier")
    )
    return join_nearest_as_of(lines, candidates, join_keys).select(
        *("detail_id", "sku_id", "user_id", "amount"),
        last_touch["seq"].alias("log_seq"),
        *(last_touch[name].alias(name) for name in ("pos", "page_id", "kind")),
        (F.col("ts") - last_touch["ts"]).alias("lead_ms"),
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    lines = read_records(spark, data_dir, "order_detail", "order_id", "sku_id")
    purchases = lines.select(
        F.col("order_id").alias("basket"), F.col("sku_id").alias("item")
    )
    basket_items = materialize(purchases.dropna().distinct())
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = F.col("baskets") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    return (
        find_frequent_pairs(basket_items)
        .withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
        .withColumn("lift", lift)
    )
