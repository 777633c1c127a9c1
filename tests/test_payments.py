"""Joining and reconciling payments. All lines are made up for the tests."""

import logging
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, deliver, lines
from tidehouse.operators.pairing import get_run_boundaries
from tidehouse.operators.payments import MatchBounds, join_within_bounds
from tidehouse.operators.reconcile import reconcile, second_pass
from tidehouse.plans.inputs import stream_payment_feeds
from tidehouse.session import configured
from tidehouse.storage.journal import Batch
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.payments import count_late_lines, start_payment_join
from tidehouse.streaming.reconcile import (
    OutcomeTable,
    start_reconciliation,
    start_reconciliation_on_arrival,
)

EVENT_SCHEMA = (
    "tx_id string, ts bigint, side string, seq bigint, user_id bigint, channel string"
)

# Each key lists payments (P) and receipts (R) with their event times in seconds. Each value holds
# the expected interval join row count and the outcomes as (status, pay_ts, receipt_ts).
SCENARIOS = {
    "R97 P100": (1, [("matched", 100, 97)]),
    "P100 R105": (1, [("matched", 100, 105)]),
    "R100 P100": (1, [("matched", 100, 100)]),
    "R96 P100": (0, [("unmatched_receipt", None, 96), ("unmatched_pay", 100, None)]),
    "P100 R106": (0, [("unmatched_pay", 100, None), ("unmatched_receipt", None, 106)]),
    "P100 R101 R102": (2, [("matched", 100, 101), ("unmatched_receipt", None, 102)]),
    "P100 P101 R102": (2, [("superseded", 100, None), ("matched", 101, 102)]),
    "P100 R101 P104 R107": (
        3,
        [
            ("matched", 100, 101),
            ("unmatched_pay", 104, None),
            ("unmatched_receipt", None, 107),
        ],
    ),
    "P100 P104 R107": (
        1,
        [
            ("superseded", 100, None),
            ("unmatched_pay", 104, None),
            ("unmatched_receipt", None, 107),
        ],
    ),
}


def event(seq: int, tx_id: str, side: str, ts: int) -> dict:
    side_fields = (
        {"user_id": seq % 5} if side == "pay" else {"channel": ["card", None][seq % 2]}
    )
    return {"seq": seq, "tx_id": tx_id, "side": side, "ts": ts, **side_fields}


def random_events(seed: int) -> list[dict]:
    """Generate skewed transactions across time buckets, from one event to dozens per second."""
    rng = Random(seed)
    tx_specs = [
        ("dense", 600, 590, 620),
        ("busy", 1500, 0, 1900),
        ("sparse", 300, 0, 9000),
    ]
    tx_specs += [(f"t{i}", 1 + i % 4, 594, 606) for i in range(100)]
    event_fields = [
        (tx_id, rng.choice(["pay", "receipt"]), rng.randrange(start_ts, end_ts))
        for tx_id, count, start_ts, end_ts in tx_specs
        for _ in range(count)
    ]
    return [event(seq, *fields) for seq, fields in enumerate(event_fields)]


def test_join_and_reconciliation_scenarios(spark):
    event_fields = [
        (scenario, "pay" if token[0] == "P" else "receipt", int(token[1:]))
        for scenario in SCENARIOS
        for token in scenario.split()
    ]
    events_df = spark.createDataFrame(
        [event(seq, *fields) for seq, fields in enumerate(event_fields)], EVENT_SCHEMA
    )
    pairs_df = join_within_bounds(events_df)
    assert_rows(
        pairs_df.groupBy("tx_id").count(),
        [(scenario, count) for scenario, (count, _) in SCENARIOS.items() if count],
    )
    assert_rows(
        reconcile(events_df).select("tx_id", "status", "pay_ts", "receipt_ts"),
        [
            (scenario, *outcome)
            for scenario, (_, outcomes) in SCENARIOS.items()
            for outcome in outcomes
        ],
    )


@pytest.mark.parametrize(
    "bounds", [MatchBounds(), MatchBounds(0, 0), MatchBounds(700, 2)]
)
def test_reconciliation_matches_brute_force(spark, bounds):
    events = random_events(bounds.before)
    outcomes_df = reconcile(spark.createDataFrame(events, EVENT_SCHEMA), bounds)
    assert_rows(outcomes_df, brute_force.reconcile(events, *bounds))


@pytest.mark.parametrize("allowance", [0, 4, 3600])
def test_second_pass_matches_brute_force(spark, allowance):
    events = random_events(allowance)
    outcomes_df = second_pass(spark.createDataFrame(events, EVENT_SCHEMA), allowance)
    assert_rows(outcomes_df, brute_force.second_pass(events, allowance))


def test_duplicate_events_are_pruned_before_matching(spark):
    duplicates = [
        event(seq, "t", ["pay", "receipt"][seq % 2], 100) for seq in range(5_000)
    ]
    events_df = spark.createDataFrame(duplicates, EVENT_SCHEMA)
    pending_df = events_df.selectExpr(
        "*", "ts AS since", "ts AS until", "array(0) AS pending"
    )
    assert_rows(
        get_run_boundaries(pending_df).select("seq"), [(0,), (1,), (4_998,), (4_999,)]
    )
    assert_rows(reconcile(events_df), brute_force.reconcile(duplicates))


@pytest.mark.parametrize("disorder", [0, 6, 10_000])
def test_incremental_reconciliation_matches_brute_force(spark, tmp_path, disorder):
    rng = Random(disorder)
    table = OutcomeTable(spark, tmp_path)
    events = [
        event(seq, f"t{seq % 60}", rng.choice(["pay", "receipt"]), ts)
        for seq, ts in enumerate(rng.choices(range(86_380, 86_420), k=1_500))
    ]
    events.sort(key=lambda row: row["ts"] + rng.uniform(0, disorder))
    for batch_id, start in enumerate(range(0, len(events), 300)):
        batch_df = spark.createDataFrame(events[start : start + 300], EVENT_SCHEMA)
        table.add(batch_df, MatchBounds(), Batch("job", batch_id), {})
    assert_rows(table.read(), brute_force.reconcile(events))


def test_continuously_active_transaction_does_not_rewrite_old_partitions(
    spark, tmp_path
):
    table = OutcomeTable(spark, tmp_path)
    events = [
        event(ts, "t", ["pay", "receipt"][ts % 2], ts) for ts in range(86300, 86500)
    ]
    partition_files = []
    for batch_id, batch_rows in enumerate([events[:151], events[151:]]):
        table.add(
            spark.createDataFrame(batch_rows, EVENT_SCHEMA),
            MatchBounds(),
            Batch("job", batch_id),
            {},
        )
        partition_files.append(
            {file for file in table.read().inputFiles() if "=23_23" in file}
        )
    assert partition_files[0] == partition_files[1] != set()
    assert_rows(table.read(), brute_force.reconcile(events))


@pytest.mark.parametrize(
    ("settle", "walk"),
    [(reconcile, brute_force.reconcile), (second_pass, brute_force.second_pass)],
)
def test_continuously_active_transaction_does_not_skew_partitions(spark, settle, walk):
    rng = Random(5)
    sides = ["pay", "receipt"] * 15_000 + rng.choices(["pay", "receipt"], k=20_000)
    events = [
        event(seq, "monitor", side, 2 * seq + 3) for seq, side in enumerate(sides)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        outcomes_df = settle(spark.createDataFrame(events, EVENT_SCHEMA))
        rows = outcomes_df.select("*", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(walk(events))
    assert max(Counter(row[-1] for row in rows).values()) < 0.2 * len(rows)


def test_late_event_updates_all_affected_outcomes(spark, tmp_path):
    table = OutcomeTable(spark, tmp_path)
    # Receipts match the preceding payment until a late-arriving earlier receipt shifts every pair.
    events = [
        event(ts, "t", ["pay", "receipt"][ts % 2], ts) for ts in range(3_599, 5_000)
    ]
    for batch_id, batch_rows in enumerate([events[1:], events[:1]]):
        table.add(
            spark.createDataFrame(batch_rows, EVENT_SCHEMA),
            MatchBounds(),
            Batch("job", batch_id),
            {},
        )
    assert_rows(table.read(), brute_force.reconcile(events))
    assert table.read().filter("receipt_ts < pay_ts").count() > 600


@pytest.mark.parametrize(
    "bounds", [MatchBounds(0, 0), MatchBounds(-2, 4), MatchBounds(20, 1)]
)
def test_interval_join_supports_arbitrary_bounds(spark, bounds):
    rows = [row for row in random_events(1) if row["tx_id"] != "dense"]
    events_df = spark.createDataFrame(rows, EVENT_SCHEMA)
    expected = [
        (pay["seq"], receipt["seq"])
        for pay in rows
        for receipt in rows
        if (pay["side"], receipt["side"], pay["tx_id"])
        == ("pay", "receipt", receipt["tx_id"])
        and -bounds.before <= receipt["ts"] - pay["ts"] <= bounds.after
    ]
    pairs_df = join_within_bounds(events_df, bounds)
    assert_rows(
        pairs_df.select(F.col("pay.seq").alias("pay_seq"), "receipt.seq"), expected
    )


class PaymentFileFeeds:
    """File-based order and receipt streams. Each call to `add` appends one file to each feed."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._count = 0

    def add(self, orders: list[str], receipts: list[str]) -> tuple:
        self._count += 1
        for feed, raw_lines in {"order_log": orders, "receipt_log": receipts}.items():
            deliver(self._folder, feed, lines(*raw_lines, first=1_000 * self._count))
        return stream_payment_feeds(self._spark, self._folder)


def test_join_job_quarantines_invalid_and_late_lines_and_evicts_expired_state(
    spark, tmp_path, caplog
):
    pairs, quarantine = (
        AppendTable(spark, tmp_path / name) for name in ("pairs", "quarantine")
    )
    feeds = PaymentFileFeeds(spark, tmp_path).add(
        [
            "1,create,,110",
            "1,pay,a,107",
            "1,pay,b,106",
            "1,pay,,110",
            "x,pay,c,999",
            "1,pay,d,200",
        ],
        ["a,card,108", "b,card,108", "a,card", "e,card,201"],
    )
    checkpoint = tmp_path / "checkpoint"
    with caplog.at_level(logging.INFO, "tidehouse"):
        start_payment_join(
            *feeds, pairs, quarantine, checkpoint, disorder_s=3
        ).awaitTermination()
    assert_rows(pairs.read().select("tx_id"), [("a",)])
    assert_rows(
        quarantine.read().select("reason", "raw"),
        [
            ("late", "1,pay,b,106"),
            ("no_tx_id", "1,pay,,110"),
            ("bad_user_id", "x,pay,c,999"),
            ("too_few_fields", "a,card"),
        ],
    )
    assert "1 late lines" in caplog.text
    assert_rows(count_late_lines(quarantine), [("order_log", 1)])
    pending_df = VersionedTable(spark, checkpoint / "waiting").read()
    assert_rows(pending_df.select("tx_id"), [("d",), ("e",)])


def test_late_event_updates_outcomes_across_midnight(spark, tmp_path):
    file_feeds = PaymentFileFeeds(spark, tmp_path)
    table = OutcomeTable(spark, tmp_path / "outcomes")
    quarantine = AppendTable(spark, tmp_path / "quarantine")

    def run_batch(orders, receipts):
        feeds = file_feeds.add(orders, receipts)
        start_reconciliation(
            *feeds, table, quarantine, tmp_path / "checkpoint"
        ).awaitTermination()
        return table.read().select("tx_id", "status")

    assert_rows(run_batch(["1,pay,a,86399"], []), [("a", "unmatched_pay")])
    assert_rows(table.still_waiting().select("tx_id"), [("a",)])
    assert_rows(
        run_batch([], ["b,card,500000"]),
        [("a", "unmatched_pay"), ("b", "unmatched_receipt")],
    )
    assert_rows(table.still_waiting().select("tx_id"), [("b",)])
    assert_rows(
        run_batch([], ["a,card,86404"]), [("a", "matched"), ("b", "unmatched_receipt")]
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that reconciles one batch on arrival and returns all outcomes so far."""
    file_feeds = PaymentFileFeeds(spark, tmp_path)
    state_table = VersionedTable(spark, tmp_path / "waiting")
    outcomes, quarantine = (
        AppendTable(spark, tmp_path / name) for name in ("out", "quarantine")
    )

    def run_batch(orders, receipts):
        start_reconciliation_on_arrival(
            *file_feeds.add(orders, receipts),
            outcomes,
            state_table,
            quarantine,
            tmp_path / "checkpoint",
        ).awaitTermination()
        return outcomes.read().select("tx_id", "status")

    return run_batch


def test_on_arrival_matches_immediately_and_alerts_after_slower_feed_passes_deadline(
    arrive,
):
    matched = [("a", "matched"), ("b", "matched")]
    assert_rows(
        arrive(["1,pay,a,100", "1,pay,b,100", "1,pay,c,100"], ["a,x,106"]), matched[:1]
    )
    assert_rows(arrive(["1,create,,106"], ["b,x,900"]), matched)
    assert_rows(arrive(["1,create,,107"], []), [*matched, ("c", "unmatched_pay")])


@pytest.mark.parametrize(
    ("orders", "receipts"), [(["1,create,,1900000000"], []), ([], ["z,x,1900000000"])]
)
def test_far_future_timestamp_does_not_prevent_other_matches(arrive, orders, receipts):
    initial_outcomes_df = arrive(
        [*orders, "1,pay,a,100", "1,pay,b,101"], [*receipts, "a,x,101", "c,x,102"]
    )
    assert_rows(initial_outcomes_df, [("a", "matched")])
    arrive(["1,pay,c,103", "1,pay,d,200"], ["b,x,104", "e,x,200"])
    assert_rows(
        arrive(["1,pay,e,201"], ["d,x,202"]), [(tx_id, "matched") for tx_id in "abcde"]
    )
