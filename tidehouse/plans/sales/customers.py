"""Customer profiles, open cart totals and user data erasure."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import first_non_null, money_total, total
from tidehouse.functions.texts import as_money
from tidehouse.jobs.erasure import ROW_KEYS, erase_closed_accounts
from tidehouse.operators.changes import data, records
from tidehouse.operators.dimensions import lookup_by_id
from tidehouse.operators.joins import union_by_name
from tidehouse.plans.inputs import (
    read_changes,
    read_logs,
    read_rule_history,
    create_seeded_store,
)
from tidehouse.sources.archive import read_all_columns, read_table, stream_table
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import publish
from tidehouse.streaming.carts import CartTotals, start_cart_totals


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table: each user's activity, orders, refunds and favourite brand.

    The sources are keyed by user, unioned, and combined in a single aggregation.
    """
    changes = read_changes(spark, data_dir, "order_info", "order_detail", "refund_info")
    amount_cols = (as_money(data(name)).alias(name) for name in ("total", "amount"))
    sales_records = materialize(
        records(changes, "user_id", "order_id", "sku_id", *amount_cols)
    )
    orders = sales_records.filter(F.col("source_table") == "order_info")

    def get_records_with_buyer(table: str) -> DataFrame:
        table_records = sales_records.filter(F.col("source_table") == table).drop(
            "user_id"
        )
        return lookup_by_id(
            table_records, orders, "order_id", "user_id", key="record_id"
        )

    activity = (
        read_logs(spark, data_dir)
        .groupBy(F.col("uid").alias("user_id"))
        .agg(
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("day").alias("active_days"),
        )
    )
    products = read_table(spark, data_dir, "dim_sku")
    lines_with_brand = lookup_by_id(
        get_records_with_buyer("order_detail"), products, "sku_id", "brand"
    )
    facts = union_by_name(
        read_table(spark, data_dir, "dim_user").select(
            F.col("id").alias("user_id"), "tier"
        ),
        activity,
        orders.select("user_id", "record_id", "total", "ts"),
        get_records_with_buyer("refund_info").select("user_id", "amount"),
        lines_with_brand.dropna(subset="brand").groupBy("user_id", "brand").count(),
    )
    profiles = (
        facts.filter(F.col("user_id") != "")
        .groupBy("user_id")
        .agg(
            F.max("tier").alias("tier"),
            *(total(name).alias(name) for name in ("devices", "active_days")),
            F.count("record_id").alias("orders"),
            money_total("total").alias("spent"),
            F.min("ts").alias("first_order_ts"),
            F.max("ts").alias("last_order_ts"),
            money_total("amount").alias("refunded"),
            first_non_null("brand", F.struct(-F.col("count"), "brand")).alias(
                "top_brand"
            ),
        )
    )
    return publish(profiles, scratch_path(spark))


def open_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes to maintain open cart totals per category at current prices."""
    work_dir = scratch_path(spark)
    totals = CartTotals(spark, f"{work_dir}/totals")
    start_cart_totals(
        stream_table(spark, data_dir, "db_changes"),
        partial(read_rule_history, spark, data_dir),
        create_seeded_store(spark, data_dir, "dim_sku"),
        totals,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return totals.read()


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archives and user dimension without closed accounts, and report each erased row."""
    tables = {name: read_all_columns(spark, data_dir, name) for name in ROW_KEYS}
    return erase_closed_accounts(tables, scratch_path(spark))
