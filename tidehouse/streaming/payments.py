"""Streaming jobs on the order and receipt files: late data, payment joins and duplicate payments."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.payments import (
    DEFAULT_BOUNDS,
    MAX_OUT_OF_ORDER_S,
    MatchBounds,
    can_still_pair,
    join_within_bounds,
    pair_columns,
    parse_feeds,
    parse_orders,
    payment_events,
    time_reached,
    with_watermark,
)
from tidehouse.operators.rejects import rejected
from tidehouse.session import run_concurrently
from tidehouse.storage.journal import Batch, Journal
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.runner import track_min_seq_per_key, start_multi_stream_job

_log = logging.getLogger(__name__)


def start_late_lines(
    orders: DataFrame,
    receipts: DataFrame,
    late_lines_table: AppendTable,
    checkpoint: str,
    *,
    disorder_s: int = MAX_OUT_OF_ORDER_S,
    interval: str | None = None,
) -> StreamingQuery:
    """Record lines that arrive behind their feed's watermark. State is one timestamp per feed."""
    progress = Journal(orders.sparkSession, f"{checkpoint}/time_reached")

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        if progress.has_applied(batch):
            return
        late_df = with_watermark(lines, disorder_s, progress.state()).filter("late")
        lateness = (F.col("watermark_ts") - F.col("ts")).alias("behind_s")
        late_lines_table.append(
            late_df.select("feed", "seq", "tx_id", "ts", "watermark_ts", lateness),
            batch,
        )
        progress.commit(time_reached(lines, progress.state()), batch)

    lines = parse_feeds(orders, receipts).select("feed", "seq", "valid", "tx_id", "ts")
    return start_multi_stream_job(process_batch, checkpoint, interval, lines=lines)


def start_payment_join(
    orders: DataFrame,
    receipts: DataFrame,
    pairs_table: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    bounds: MatchBounds = DEFAULT_BOUNDS,
    disorder_s: int = MAX_OUT_OF_ORDER_S,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each payment to every receipt for the same transaction within `bounds`.

    Late lines are excluded from the join: their count is logged and they go to `quarantine` with
    the reason `late`. An event stays in state until the other feed's watermark passes the end of
    its match window, so the relative speed of the feeds affects only the state size.
    """
    spark = orders.sparkSession
    pending_table = VersionedTable(spark, f"{checkpoint}/waiting")

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        if pending_table.has_applied(batch):
            return
        previous_feed_times = pending_table.properties().get("reached", {})
        watermarked_df = materialize(
            with_watermark(lines, disorder_s, previous_feed_times)
        )
        late_df = watermarked_df.filter("late").withColumn("reason", F.lit("late"))
        events = pending_table.plus(
            payment_events(watermarked_df.filter("not late"), F.lit(True).alias("new"))
        )
        new_pairs = (
            join_within_bounds(events, bounds)
            .filter(F.col("pay.new") | F.col("receipt.new"))
            .select("tx_id", *pair_columns())
        )
        rejects = rejected(union_by_name(lines, late_df), F.col("feed"), "line")
        feed_times, late_count, *_ = run_concurrently(
            spark,
            lambda: time_reached(watermarked_df, previous_feed_times),
            late_df.count,
            lambda: pairs_table.append(new_pairs, batch),
            lambda: quarantine.append(rejects, batch),
        )
        _log.info("batch %d had %d late lines", batch.number, late_count)
        retained_df = events.filter(
            can_still_pair(F.col("ts") + bounds.wait() + disorder_s, feed_times)
        )
        pending_table.replace(
            retained_df.withColumn("new", F.lit(False)), batch, reached=feed_times
        )

    return start_multi_stream_job(
        process_batch, checkpoint, interval, lines=parse_feeds(orders, receipts)
    )


def count_late_lines(quarantine: AppendTable) -> DataFrame:
    """Count the late lines per feed that the payment join has quarantined so far."""
    return quarantine.read().filter(F.col("reason") == "late").groupBy("feed").count()


def start_duplicate_payments(
    orders: DataFrame,
    duplicates_table: AppendTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Flag every payment after a transaction's first as resend, other_user or repeat_charge."""

    def process_batch(
        batch: Batch, payments: DataFrame, originals: DataFrame, firsts: DataFrame
    ) -> None:
        duplicate_kind = (
            F.when(F.col("unseen").isNull(), "resend")
            .when(F.col("user_id") != F.col("original_user_id"), "other_user")
            .otherwise("repeat_charge")
        )
        gap = F.col("ts") - F.col("original_ts")
        duplicates = (
            skew_join(payments, originals, ["tx_id"])
            .filter(F.col("seq") != F.col("original_seq"))
            .join(firsts.select("seq", F.lit(True).alias("unseen")), "seq", "left")
            .select(
                *payments.columns,
                "original_seq",
                gap.alias("gap_s"),
                duplicate_kind.alias("kind"),
            )
        )
        duplicates_table.append(duplicates, batch)

    payments = payment_events(parse_orders(orders)).select(
        "seq", "tx_id", "user_id", "ts"
    )
    originals = payments.groupBy("tx_id").agg(
        *(
            F.min_by(name, "seq").alias(f"original_{name}")
            for name in ("seq", "user_id", "ts")
        )
    )
    first_seqs = track_min_seq_per_key(payments, "tx_id", "user_id", "ts")
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        payments=payments,
        originals=originals,
        firsts=first_seqs,
    )
