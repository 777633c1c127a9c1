"""Streaming jobs that detect events with no timely follow-up: bounces and unpaid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.times import HOUR_MS, SECOND_MS
from tidehouse.operators.follow_ups import FollowUp
from tidehouse.operators.logs import page_views
from tidehouse.operators.payments import is_pay, parse_orders
from tidehouse.operators.rejects import accepted
from tidehouse.operators.sequences import first_per_key
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import DatedTable, diff_rows
from tidehouse.storage.scratch import materialize
from tidehouse.streaming.runner import share_via_shuffle, start_multi_stream_job

BOUNCE_LIMIT_MS = 10 * SECOND_MS
PAYMENT_LIMIT_S = 15 * 60


class TimeoutTable(DatedTable):
    """Events that have no follow-up yet, each with its `deadline_ts`."""

    def __init__(self, spark: SparkSession, path: str, period_ms: int = HOUR_MS):
        super().__init__(spark, path, ["seq"], period_ms=period_ms)

    def expired(self, now: int | None = None) -> DataFrame:
        """Return events with a deadline before `now`, or all events if it is None (end of input)."""
        df = self.read()
        return df if now is None else df.filter(F.col("deadline_ts") < now)


def _start_timeouts(
    events: DataFrame,
    follow_up_join: FollowUp,
    unit_ms: int,
    dedup_keys: list[str],
    table: TimeoutTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Track events without a follow-up in `table`; the `follows` column marks the follow-ups.

    The state store retains the follow-ups' slot summaries indefinitely, so an event is evaluated
    however late it arrives. A late follow-up deletes the events it matches from the table.
    """

    def process_batch(batch: Batch, openers: DataFrame, slots: DataFrame) -> None:
        openers = openers.withColumn("deadline_ts", F.col("ts") + follow_up_join.latest)
        table.create(openers.schema)
        start_ms = (F.col("slot") - follow_up_join.earliest) * unit_ms
        end_ms = start_ms + follow_up_join.width * unit_ms - 1
        stored_df = materialize(
            table.near(slots, follow_up_join.keys, start_ms, end_ms)
        )
        flagged_df = follow_up_join.mark(
            openers.unionByName(stored_df), slots, "followed"
        )
        unmatched_df = first_per_key(flagged_df.filter(~F.col("followed")), dedup_keys)
        event_ms = F.col("ts") * unit_ms
        table.revise(
            diff_rows(stored_df, unmatched_df.select(openers.columns)),
            event_ms,
            event_ms,
            batch,
        )

    events = share_via_shuffle(events)
    start_events = events.filter(~F.col("follows")).drop("follows")
    slots = follow_up_join.slots(events, F.col("follows"))
    return start_multi_stream_job(
        process_batch, checkpoint, interval, openers=start_events, slots=slots
    )


def start_bounces(
    messages: DataFrame,
    bounces_table: TimeoutTable,
    checkpoint: str,
    *,
    limit_ms: int = BOUNCE_LIMIT_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Track landing views (no previous page) with no next page on the device within `limit_ms`."""
    is_follow_up = F.col("last_page_id").isNotNull().alias("follows")
    views = page_views(messages).select(
        "seq", "mid", "ts", "page_id", "channel", is_follow_up
    )
    next_page_join = FollowUp(["mid"], 0, limit_ms)
    return _start_timeouts(
        views, next_page_join, 1, ["seq"], bounces_table, checkpoint, interval
    )


def start_unpaid_orders(
    orders: DataFrame,
    unpaid_table: TimeoutTable,
    checkpoint: str,
    *,
    limit_s: int = PAYMENT_LIMIT_S,
    interval: str | None = None,
) -> StreamingQuery:
    """Track created orders with no payment by the same user within `limit_s`."""
    events = (
        accepted(parse_orders(orders))
        .filter(is_pay() | (F.col("action") == "create"))
        .select("user_id", "ts", "seq", F.col("side").isNotNull().alias("follows"))
    )
    payment_join = FollowUp(["user_id"], 0, limit_s)
    dedup_keys = ["user_id", "ts"]
    return _start_timeouts(
        events, payment_join, SECOND_MS, dedup_keys, unpaid_table, checkpoint, interval
    )
