"""One-to-one reconciliation of payments with receipts, and diagnostics for unmatched events."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.times import slot_start
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.pairing import (
    SLOT_S,
    in_turn,
    oldest_first,
    one_at_a_time,
    match_events,
)
from tidehouse.operators.payments import (
    DEFAULT_BOUNDS,
    PAY,
    RECEIPT,
    MatchBounds,
    is_pay,
)
from tidehouse.operators.sequences import merge_intervals, join_nearest_as_of
from tidehouse.storage.scratch import materialize

SECOND_PASS_ALLOWANCE_S = 3_600
SECOND_PASS_STATUS = {
    "matched": "recovered",
    "unmatched_pay": "open_pay",
    "unmatched_receipt": "open_receipt",
}


def reconcile(events: DataFrame, bounds: MatchBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Assign each event to exactly one outcome: matched, unmatched or superseded.

    Each transaction's events are ordered by event time, then side (payments first), then `seq`. An
    event matches the buffered event from the other side, if there is one. Otherwise it is buffered,
    supersedes any buffered event from its own side, and sets a deadline. Whichever event is
    buffered when that deadline fires is reported as unmatched.
    """
    if min(bounds) < 0:
        raise ValueError(f"waits can't be negative: {bounds}")
    events_with_deadline = events.withColumns(
        {"since": F.col("ts"), "until": F.col("ts") + bounds.wait()}
    )
    return match_events(
        events_with_deadline, partial(one_at_a_time, longest_wait_s=max(bounds))
    )


def with_deadline(events: DataFrame, bounds: MatchBounds) -> DataFrame:
    """Prepare events for `pair_on_arrival` by adding an `until` deadline based on event time."""
    epoch_start = F.lit(0).cast("long")
    return events.withColumns(
        {"since": epoch_start, "until": F.col("ts") + bounds.wait()}
    )


def pair_on_arrival(events: DataFrame) -> DataFrame:
    """Match the available events in arrival order, without checking event time."""
    return match_events(events, in_turn)


def outcomes_to_events(outcomes: DataFrame) -> DataFrame:
    """Unpivot outcomes into their original payment and receipt events."""

    def build_event(side: str, user_id: Column, channel: Column) -> Column:
        return F.struct(
            F.col(f"{side}_ts").alias("ts"),
            F.lit(side).alias("side"),
            F.col(f"{side}_seq").alias("seq"),
            user_id.alias("user_id"),
            channel.alias("channel"),
        )

    event_structs = F.array(
        build_event(PAY, F.col("user_id"), F.lit(None)),
        build_event(RECEIPT, F.lit(None), F.col("channel")),
    )
    events = outcomes.select("tx_id", event_structs.alias("events")).select(
        "tx_id", F.inline("events")
    )
    return events.filter(F.col("seq").isNotNull())


def opened_ts() -> Column:
    """Return the timestamp of an outcome's earlier event, which is the one that waited."""
    return F.least("pay_ts", "receipt_ts")


def revision_windows(
    events: DataFrame, bounds: MatchBounds, horizon_s: int
) -> DataFrame:
    """Return the time ranges per transaction that new events may affect, up to `horizon_s` later.

    Outcomes opened between `reopen_from` and `reopen_to` are recomputed, which requires reading
    the stored outcomes between `read_from` and `read_to`.
    """
    max_wait_s = max(bounds)
    slots = events.groupBy("tx_id", slot_start(F.col("ts"), SLOT_S)).agg(
        (F.min("ts") - max_wait_s).alias("start_ts"),
        (F.max("ts") + max_wait_s + horizon_s).alias("end_ts"),
    )
    # Merge nearby windows so that the rest are far enough apart to be matched independently.
    merged_slots = merge_intervals(slots, "tx_id", 4 * max_wait_s + 2 * SLOT_S)
    return merged_slots.groupBy("tx_id", F.col("chain_start").alias("reopen_from")).agg(
        (F.min("start_ts") - max_wait_s).alias("read_from"),
        F.max("end_ts").alias("reopen_to"),
        (F.max("end_ts") + max_wait_s).alias("read_to"),
    )


def join_revision_windows(
    df: DataFrame, windows: DataFrame, ts: Column, margin_s: int = 0
) -> DataFrame:
    """Inner join each row to the revision window of its transaction that contains `ts`."""
    is_in_window = ts.between(F.col("read_from"), F.col("read_to") + margin_s)
    return skew_join(df, windows, ["tx_id"], "inner").filter(is_in_window)


def recompute_outcomes(
    events: DataFrame,
    stored_outcomes: DataFrame,
    windows: DataFrame,
    bounds: MatchBounds,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored outcomes that `windows` reopen, and their recomputed replacements.

    The reopened outcomes' events are reconciled together with the new `events`. Outcomes before a
    window contribute only their `pending` deadlines.
    """
    window_outcomes = materialize(
        join_revision_windows(stored_outcomes, windows, opened_ts())
    )
    is_reopened = opened_ts() >= F.col("reopen_from")
    wait_s = F.when(opened_ts() == F.col("pay_ts"), bounds.after).otherwise(
        bounds.before
    )
    pending_deadlines = (
        window_outcomes.filter(~is_reopened)
        .groupBy(windows.columns)
        .agg(F.collect_set(opened_ts() + wait_s).alias("pending"))
    )
    reopened_outcomes = window_outcomes.filter(is_reopened).select(
        stored_outcomes.columns
    )
    windows_with_pending = windows.join(pending_deadlines, windows.columns, "left")
    replay_events = join_revision_windows(
        union_by_name(events, outcomes_to_events(reopened_outcomes)),
        windows_with_pending,
        F.col("ts"),
        max(bounds),
    )
    return reopened_outcomes, reconcile(
        materialize(replay_events.select(*events.columns, "pending")), bounds
    )


def get_unmatched_events(outcomes: DataFrame) -> DataFrame:
    """Return the events that timed out without a match."""
    return outcomes_to_events(outcomes.filter(F.col("status").startswith("unmatched")))


def second_pass(
    events: DataFrame, allowance_s: int = SECOND_PASS_ALLOWANCE_S
) -> DataFrame:
    """Rematch unmatched events FIFO within `allowance_s` as recovered, open_pay or open_receipt."""
    ts = F.col("ts")
    events_with_deadline = materialize(
        events.withColumns({"since": ts, "until": ts + allowance_s})
    )
    outcomes = match_events(
        events_with_deadline, partial(oldest_first, wait_s=allowance_s)
    )
    return outcomes.replace(SECOND_PASS_STATUS, subset="status")


def explain_unmatched(
    unmatched: DataFrame, events: DataFrame, bounds: MatchBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Annotate each unmatched event with its nearest counterpart in `events` and a `cause`."""
    opposite_side = F.when(is_pay(), RECEIPT).otherwise(PAY).alias("side")
    counterparts = events.groupBy("tx_id", opposite_side, "ts").agg(
        F.min("seq").alias("seq")
    )
    ts = F.col("ts")
    earlier = F.col("earlier")
    later = F.col("later")
    later_is_nearer = earlier.isNull() | (later["ts"] - ts < ts - earlier["ts"])
    nearest = F.when(later_is_nearer, later).otherwise(earlier)
    gap = (nearest["ts"] - ts) * F.when(is_pay(), 1).otherwise(-1)
    cause = (
        F.when(nearest.isNull(), "no_counterpart")
        .when(gap < -bounds.before, "receipt_early")
        .when(gap > bounds.after, "receipt_late")
        .otherwise("contended")
    )
    unmatched_events = materialize(unmatched.select("side", "seq", "tx_id", "ts"))
    join_keys = ["tx_id", "side"]
    candidates = skew_join(
        counterparts,
        unmatched_events.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return join_nearest_as_of(unmatched_events, candidates, join_keys).select(
        *unmatched_events.columns,
        nearest["seq"].alias("other_seq"),
        gap.alias("gap_s"),
        cause.alias("cause"),
    )
