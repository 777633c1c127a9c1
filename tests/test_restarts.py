"""Batch boundaries, restarts and replays don't change what a streaming job produces.

Each query runs several times on one checkpoint while its feeds grow, at different paces. The last
run must give what a single pass over everything gives.
"""

import inspect
import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import brute_force
from tests.support import SCHEMAS, assert_rows, deliver, run_sql
from tidehouse.operators.reconcile import outcomes_to_events
from tidehouse.plans import inputs
from tidehouse.plans.catalogue import Query, discover_queries
from tidehouse.storage.files import Location

FEED_SPLIT_FRACTIONS = {
    "app_logs": (0.03, 0.3, 0.7),
    "db_changes": (0.05, 0.4, 0.7),
    "order_log": (0.3, 0.38, 0.9),
    "receipt_log": (0.0, 0.45, 0.6),
}
STREAMS_WITH_SQL = [
    "change_routing_job",
    "daily_unique_visitors",
    "device_registry_merge",
    "dim_fresh_enrich",
    "duplicate_payments",
    "json_topic_table",
    "late_payment_lines",
    "log_resend_dedup",
    "open_cart_totals",
    "order_lifecycle_merge",
    "order_wide",
    "payment_join_job",
    "payment_reconcile_job",
    "topic_sink",
    "traffic_windows",
    "trending_skus",
    "unpaid_order_timeouts",
    "visitor_bounces",
    "visitor_sessions",
]


class Crash(Exception):
    """A failure made up for the test."""


def crash_after_each_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail whenever an output has just become visible, so every step of a batch is replayed."""
    publish_as = Location.publish_as

    def publish_and_crash(draft: Location, target: Location) -> None:
        publish_as(draft, target)
        raise Crash

    monkeypatch.setattr(Location, "publish_as", publish_and_crash)


@pytest.fixture
def run_in_parts(
    spark, rough_archive, tmp_path, monkeypatch
) -> Callable[[Query], DataFrame]:
    live = tmp_path / "live"
    live.mkdir()
    for name in SCHEMAS.keys() - FEED_SPLIT_FRACTIONS.keys():
        shutil.copy(Path(rough_archive) / f"{name}.parquet", live)

    def deliver_part(part: int) -> None:
        for name, cuts in FEED_SPLIT_FRACTIONS.items():
            rows = brute_force.read_topic_rows(rough_archive, name)
            ends = [round(share * len(rows)) for share in (0, *cuts, 1)]
            deliver(live, name, reversed(rows[ends[part] : ends[part + 1]]))

    def run_until_it_survives(query: Query) -> None:
        for _ in range(10):
            try:
                query(spark, str(live))
                return
            except StreamingQueryException as error:
                assert Crash.__name__ in str(error)
        pytest.fail("replays keep writing anew")

    def run(query: Query) -> DataFrame:
        monkeypatch.setattr(
            inspect.getmodule(query), "scratch_path", lambda _: f"{tmp_path}/work"
        )
        monkeypatch.setattr(inputs, "scratch_path", lambda _: f"{tmp_path}/store")
        for part in range(2):
            deliver_part(part)
            query(spark, str(live))
        deliver_part(2)
        with monkeypatch.context() as failing:
            crash_after_each_commit(failing)
            run_until_it_survives(query)
        deliver_part(3)
        return query(spark, str(live))

    return run


def test_log_split_in_parts_publishes_each_message_once(run_in_parts, rough_archive):
    rows = run_in_parts(discover_queries()["log_split_job"]).collect()
    published = {
        (row.topic, row.seq, row.pos): brute_force.parse_json_object(row.message)
        for row in rows
    }
    assert len(rows) == len(published)
    assert published == brute_force.split_logs(rough_archive)


def test_on_arrival_in_parts_gives_each_event_one_outcome(run_in_parts, rough_archive):
    outcomes = run_in_parts(discover_queries()["payment_reconcile_on_arrival"])
    events = brute_force.payment_events(rough_archive)
    expected = [(event["tx_id"], event["side"], event["seq"]) for event in events]
    assert_rows(outcomes_to_events(outcomes).select("tx_id", "side", "seq"), expected)
