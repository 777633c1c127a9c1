"""Streaming reconciliation: exact matching by event time, or low-latency matching on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.times import HOUR_MS, SECOND_MS
from tidehouse.operators.pairing import to_unmatched_outcomes
from tidehouse.operators.payments import (
    DEFAULT_BOUNDS,
    MAX_OUT_OF_ORDER_S,
    FEEDS,
    MatchBounds,
    can_still_pair,
    parse_feeds,
    payment_events,
    time_reached,
)
from tidehouse.operators.reconcile import (
    join_revision_windows,
    get_unmatched_events,
    opened_ts,
    pair_on_arrival,
    reconcile,
    recompute_outcomes,
    revision_windows,
    with_deadline,
)
from tidehouse.operators.rejects import raw_if_rejected, rejected
from tidehouse.session import run_concurrently
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import DatedTable, diff_rows
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.runner import start_multi_stream_job

_FIRST_HORIZON_S = 60
_HORIZON_GROWTH = 32


class OutcomeTable(DatedTable):
    """Reconciliation outcomes assuming no further input, partitioned by status."""

    def __init__(self, spark: SparkSession, path: str, period_ms: int = HOUR_MS):
        super().__init__(spark, path, ["pay_seq", "receipt_seq"], ["status"], period_ms)

    def still_waiting(self) -> DataFrame:
        """Return the unmatched events whose deadline the other feed hasn't reached yet."""
        properties = self.properties()
        deadline = F.col("ts") + MatchBounds(*properties["bounds"]).wait()
        return get_unmatched_events(self.read()).filter(
            can_still_pair(deadline, properties["reached"])
        )

    def add(
        self,
        events: DataFrame,
        bounds: MatchBounds,
        batch: Batch,
        feed_times: dict[str, int],
    ) -> None:
        """Reconcile new events together with the stored events whose outcomes they can affect.

        Every event belongs to exactly one outcome, so no separate state is needed. Only changed
        outcomes are written.
        """
        changes = (
            self._changes(events, bounds) if self.holds() else reconcile(events, bounds)
        )
        opened_ms = opened_ts() * SECOND_MS
        self.revise(
            changes, opened_ms, opened_ms, batch, reached=feed_times, bounds=bounds
        )

    def _changes(self, events: DataFrame, bounds: MatchBounds) -> DataFrame:
        """Compute outcome changes in a window after each new event, widening it as needed.

        If no outcome changes in a window's final wait period, no later outcome can change either.
        """
        horizon_s = _FIRST_HORIZON_S
        while True:
            windows = materialize(revision_windows(events, bounds, horizon_s))
            start_ms, end_ms = (
                F.col(name) * SECOND_MS for name in ("read_from", "read_to")
            )
            stored_df = self.near(windows, ["tx_id"], start_ms, end_ms)
            diff_df = diff_rows(*recompute_outcomes(events, stored_df, windows, bounds))
            remaining_s = F.col("reopen_to") - opened_ts()
            changes = materialize(
                join_revision_windows(diff_df, windows, opened_ts()).filter(
                    remaining_s >= 0
                )
            )
            if changes.filter(remaining_s <= max(bounds)).isEmpty():
                return changes.select(diff_df.columns)
            horizon_s *= _HORIZON_GROWTH


def _parse_feed_lines(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    return (
        parse_feeds(orders, receipts).select("*", raw_if_rejected("line")).drop("line")
    )


def start_reconciliation(
    orders: DataFrame,
    receipts: DataFrame,
    outcome_table: OutcomeTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    bounds: MatchBounds = DEFAULT_BOUNDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Match payments and receipts one-to-one by event time, however late they arrive.

    A late event can change earlier outcomes, so they are updated rather than appended.
    """

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        if outcome_table.has_applied(batch):
            return
        feed_times, _ = run_concurrently(
            lines.sparkSession,
            lambda: time_reached(lines, outcome_table.properties().get("reached", {})),
            lambda: quarantine.append(rejected(lines, F.col("feed")), batch),
        )
        outcome_table.add(payment_events(lines), bounds, batch, feed_times)

    return start_multi_stream_job(
        process_batch, checkpoint, interval, lines=_parse_feed_lines(orders, receipts)
    )


def start_reconciliation_on_arrival(
    orders: DataFrame,
    receipts: DataFrame,
    outcome_table: AppendTable,
    pending_table: VersionedTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    bounds: MatchBounds = DEFAULT_BOUNDS,
    disorder_s: int = MAX_OUT_OF_ORDER_S,
    interval: str | None = None,
) -> StreamingQuery:
    """Match an event as soon as its counterpart arrives, without checking the time gap.

    An event stays in `pending_table` until it is matched, oldest first, or until the slower feed
    passes its deadline and it is reported as unmatched. A feed's time is the maximum timestamp in
    its latest batch, so a bad timestamp only affects it until the next batch. Outcomes are final.
    All rows in a batch arrive at once, so a backlog produces fewer timeouts than the live feeds.
    """

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        if pending_table.has_applied(batch):
            return
        events = pending_table.plus(with_deadline(payment_events(lines), bounds))
        outcomes, batch_feed_times, _ = run_concurrently(
            lines.sparkSession,
            lambda: materialize(pair_on_arrival(events)),
            lambda: time_reached(lines, {}),
            lambda: quarantine.append(rejected(lines, F.col("feed")), batch),
        )
        feed_times = pending_table.properties().get("reached", {}) | batch_feed_times
        watermark = min(feed_times.get(feed, 0) for feed in FEEDS) - disorder_s
        unmatched_df = with_deadline(get_unmatched_events(outcomes), bounds)
        is_pending = F.col("until") >= watermark
        matched_df = outcomes.filter(F.col("status") == "matched")
        outcome_table.append(
            matched_df.unionByName(
                to_unmatched_outcomes(unmatched_df.filter(~is_pending))
            ),
            batch,
        )
        pending_table.replace(
            unmatched_df.filter(is_pending), batch, reached=feed_times
        )

    return start_multi_stream_job(
        process_batch, checkpoint, interval, lines=_parse_feed_lines(orders, receipts)
    )
