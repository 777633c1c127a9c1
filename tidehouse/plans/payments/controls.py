"""Financial controls: reconciliation, duplicate payments, unpaid orders and the ledger check."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import MONEY_TOTAL_TYPE
from tidehouse.functions.texts import as_money
from tidehouse.operators.changes import data
from tidehouse.operators.payments import DEFAULT_BOUNDS, ORDER_FEED, is_pay
from tidehouse.plans.inputs import REPLAY_PERIOD_MS, read_payment_events, read_records
from tidehouse.sources.archive import stream_table
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.payments import start_duplicate_payments
from tidehouse.streaming.timeouts import TimeoutTable, start_unpaid_orders


def _summarise_transactions(events: DataFrame) -> DataFrame:
    """Count distinct payments and receipts per transaction.

    Payment or receipt details are null unless that side has exactly one distinct event.
    """

    def value_if_unique(col_name: str, condition: Column) -> Column:
        return F.when(
            F.count_if(condition) == 1, F.max(F.when(condition, F.col(col_name)))
        )

    return (
        events.drop("seq")
        .distinct()
        .groupBy("tx_id")
        .agg(
            F.count_if(is_pay()).alias("payments"),
            F.count_if(~is_pay()).alias("receipts"),
            value_if_unique("user_id", is_pay()).alias("user_id"),
            value_if_unique("ts", is_pay()).alias("pay_ts"),
            value_if_unique("channel", ~is_pay()).alias("channel"),
            value_if_unique("ts", ~is_pay()).alias("receipt_ts"),
        )
    )


def payment_reconcile_by_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reconciliation status per transaction, flagging non-unique ids on either side."""
    transactions = _summarise_transactions(read_payment_events(spark, data_dir))
    gap = F.col("receipt_ts") - F.col("pay_ts")
    status = (
        F.when(F.greatest("payments", "receipts") > 1, "repeated_key")
        .when(F.col("receipts") == 0, "pay_only")
        .when(F.col("payments") == 0, "receipt_only")
        .when(gap.between(-DEFAULT_BOUNDS.before, DEFAULT_BOUNDS.after), "matched")
        .otherwise("out_of_window")
    )
    return transactions.select(
        "tx_id", status.alias("status"), *transactions.columns[1:]
    )


def payment_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger entries against payment events and receipts for each transaction."""
    amount = as_money(data("amount")).alias("amount")
    ledger = (
        read_records(spark, data_dir, "payment_info", "tx_id", "channel", amount)
        .filter(F.col("tx_id") != "")
        .groupBy("tx_id")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("booked_amount"),
            F.max("channel").alias("booked_channel"),
        )
    )
    count_cols = ["bookings", "payments", "receipts"]
    status = (
        F.when(F.col("bookings") == 0, "not_booked")
        .when(F.col("receipts") == 0, "not_received")
        .when(F.col("payments") == 0, "no_pay_event")
        .when(F.greatest(*count_cols) > 1, "repeated")
        .when(~F.col("booked_channel").eqNullSafe(F.col("channel")), "channel_differs")
        .otherwise("agreed")
    )
    return (
        ledger.join(
            _summarise_transactions(read_payment_events(spark, data_dir)),
            "tx_id",
            "full",
        )
        .fillna(0, count_cols)
        .withColumn("status", status)
        .select("tx_id", "status", "bookings", "booked_amount", "payments", "receipts")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments and flag those that reuse a transaction id."""
    work_dir = scratch_path(spark)
    duplicates = AppendTable(spark, f"{work_dir}/flagged")
    orders = stream_table(spark, data_dir, ORDER_FEED)
    start_duplicate_payments(
        orders, duplicates, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return duplicates.read()


def unpaid_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and return the orders that weren't paid within 15 minutes."""
    work_dir = scratch_path(spark)
    unpaid = TimeoutTable(spark, f"{work_dir}/unpaid", REPLAY_PERIOD_MS)
    orders = stream_table(spark, data_dir, ORDER_FEED)
    start_unpaid_orders(orders, unpaid, f"{work_dir}/checkpoint").awaitTermination()
    return unpaid.expired().withColumnRenamed("ts", "created_ts")
