"""Individual payment matching steps, for ad hoc queries and debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.operators.payments import (
    ORDER_FEED,
    join_within_bounds,
    pair_columns,
    parse_orders,
    payment_events,
    with_watermark,
)
from tidehouse.operators.reconcile import reconcile
from tidehouse.plans.inputs import read_payment_events, read_payment_lines
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import publish


def pay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order feed to payment events."""
    payments = payment_events(parse_orders(read_table(spark, data_dir, ORDER_FEED)))
    return payments.select("seq", "user_id", "tx_id", "ts")


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line with its event time, the watermark at arrival and a late flag."""
    watermarked = with_watermark(read_payment_lines(spark, data_dir))
    return watermarked.select("feed", "seq", "ts", "watermark_ts", "late")


def pay_receipt_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to every receipt from 3 s before to 5 s after it, including late events."""
    return join_within_bounds(read_payment_events(spark, data_dir)).select(
        "tx_id", *pair_columns()
    )


def _get_outcomes_by_status(
    spark: SparkSession, data_dir: str, status: str
) -> DataFrame:
    outcomes = reconcile(read_payment_events(spark, data_dir))
    return outcomes.filter(F.col("status") == status).drop("status")


def reconcile_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment-receipt pairs matched by one-to-one reconciliation."""
    return _get_outcomes_by_status(spark, data_dir, "matched")


def unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that timed out without a matching receipt."""
    unmatched = _get_outcomes_by_status(spark, data_dir, "unmatched_pay")
    return unmatched.select("tx_id", "pay_seq", "user_id", "pay_ts")


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that timed out without a matching payment."""
    unmatched = _get_outcomes_by_status(spark, data_dir, "unmatched_receipt")
    return unmatched.select("tx_id", "receipt_seq", "channel", "receipt_ts")


def outcome_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the complete files in batch and write one row per outcome, partitioned by status."""
    outcomes = reconcile(read_payment_events(spark, data_dir))
    return publish(outcomes, scratch_path(spark), ["status"])
