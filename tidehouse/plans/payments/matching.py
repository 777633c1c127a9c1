"""Matching payments to receipts: the interval join and one-to-one reconciliation."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.times import date_from_seconds
from tidehouse.operators.pairing import to_unmatched_outcomes
from tidehouse.operators.payments import (
    DEFAULT_BOUNDS,
    MatchBounds,
    join_within_bounds,
    payment_events,
    sweep_bounds,
    with_watermark,
)
from tidehouse.operators.reconcile import (
    explain_unmatched,
    get_unmatched_events,
    reconcile,
    second_pass,
)
from tidehouse.plans.inputs import (
    REPLAY_PERIOD_MS,
    read_payment_events,
    read_payment_lines,
    stream_payment_feeds,
)
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import AppendTable, VersionedTable, publish
from tidehouse.streaming.payments import start_payment_join
from tidehouse.streaming.reconcile import (
    OutcomeTable,
    start_reconciliation,
    start_reconciliation_on_arrival,
)

SWEPT_BEFORE_S = (0, 3, 10, 60)
SWEPT_AFTER_S = (1, 5, 30, 300, 3600)


def payment_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and join each payment to the receipts from 3 s before to 5 s after it."""
    work_dir = scratch_path(spark)
    pairs = AppendTable(spark, f"{work_dir}/pairs")
    quarantine = AppendTable(spark, f"{work_dir}/quarantine")
    feeds = stream_payment_feeds(spark, data_dir)
    start_payment_join(
        *feeds, pairs, quarantine, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return pairs.read().select(
        "pay_seq", "receipt_seq", "tx_id", "user_id", "pay_ts", "channel", "receipt_ts"
    )


def payment_join_backfill(
    spark: SparkSession, data_dir: str, bounds: MatchBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return all pairs within `bounds`, flagging those the stream missed because of late data."""
    lines = with_watermark(read_payment_lines(spark, data_dir))
    events = materialize(payment_events(lines, "late"))
    return join_within_bounds(events, bounds).select(
        F.col("pay.seq").alias("pay_seq"),
        F.col("receipt.seq").alias("receipt_seq"),
        "tx_id",
        "pay.user_id",
        "receipt.channel",
        (F.col("receipt.ts") - F.col("pay.ts")).alias("gap_s"),
        (F.col("pay.late") | F.col("receipt.late")).alias("missed_live"),
    )


def match_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched payments and receipts for each candidate match window."""
    candidate_bounds = [
        MatchBounds(*bounds) for bounds in product(SWEPT_BEFORE_S, SWEPT_AFTER_S)
    ]
    return sweep_bounds(read_payment_events(spark, data_dir), candidate_bounds)


def payment_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds, match them one to one, and return one row per outcome."""
    work_dir = scratch_path(spark)
    outcomes = OutcomeTable(spark, f"{work_dir}/outcomes", REPLAY_PERIOD_MS)
    quarantine = AppendTable(spark, f"{work_dir}/quarantine")
    feeds = stream_payment_feeds(spark, data_dir)
    start_reconciliation(
        *feeds, outcomes, quarantine, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return outcomes.read()


def payment_reconcile_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events from both streams on arrival and return one row per outcome, including timeouts.

    The statuses `unmatched_pay` and `unmatched_receipt` are the alerts. Events still pending when
    the input ends also time out.
    """
    work_dir = scratch_path(spark)
    outcomes = AppendTable(spark, f"{work_dir}/outcomes", ["status"])
    pending = VersionedTable(spark, f"{work_dir}/waiting")
    quarantine = AppendTable(spark, f"{work_dir}/quarantine")
    start_reconciliation_on_arrival(
        *stream_payment_feeds(spark, data_dir),
        outcomes,
        pending,
        quarantine,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return outcomes.read().unionByName(to_unmatched_outcomes(pending.read()))


def unmatched_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched payment and receipt with its nearest candidate and mismatch reason."""
    events = materialize(read_payment_events(spark, data_dir))
    return explain_unmatched(get_unmatched_events(reconcile(events)), events)


def reconcile_second_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unmatched events with a one-hour tolerance; those still unmatched remain open."""
    outcomes = second_pass(
        get_unmatched_events(reconcile(read_payment_events(spark, data_dir)))
    )
    gap = (F.col("receipt_ts") - F.col("pay_ts")).alias("gap_s")
    published = publish(outcomes, scratch_path(spark), ["status"])
    return published.select("status", "tx_id", "pay_seq", "receipt_seq", gap)


def reconcile_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts, match rate and mean settlement delay per day and payment channel."""
    status = F.col("status")
    return (
        reconcile(read_payment_events(spark, data_dir))
        .groupBy(
            date_from_seconds(F.coalesce("pay_ts", "receipt_ts")).alias("day"),
            "channel",
        )
        .agg(
            F.count_if(status == "matched").alias("matched"),
            F.count_if(status == "unmatched_pay").alias("unmatched_pays"),
            F.count_if(status == "unmatched_receipt").alias("unmatched_receipts"),
            F.count_if(status == "superseded").alias("superseded"),
            (F.count_if(status == "matched") / F.count("*")).alias("match_rate"),
            F.avg(F.col("receipt_ts") - F.col("pay_ts")).alias("mean_gap_s"),
        )
    )
