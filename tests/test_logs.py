"""The new-visitor repair, the log split and the log tables. All logs are made up for the tests."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START_MS,
    assert_rows,
    deliver,
    get_final_plan,
    create_df,
    log,
    messages,
    collect_tuples,
)
from tidehouse.functions.times import DAY_MS, HOUR_MS
from tidehouse.jobs.backfill import DetailTables, backfill_logs
from tidehouse.jobs.ingest import LandedFeed, ingest_logs
from tidehouse.operators.logs import (
    get_first_visit_days,
    repair_split_logs,
    repair_flags,
    parse_valid_logs,
)
from tidehouse.sources.archive import stream_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.logs import start_log_split
from tidehouse.streaming.timeouts import TimeoutTable, start_bounces

NEXT_DAY = START_MS + DAY_MS
SHANGHAI_MIDNIGHT = START_MS + 16 * HOUR_MS


@pytest.mark.parametrize(
    ("sent", "zone", "expected"),
    [
        (
            [("1", START_MS), ("1", START_MS), ("1", NEXT_DAY), ("1", START_MS)],
            "UTC",
            "1101",
        ),
        ([("1", NEXT_DAY), ("1", START_MS)], "UTC", "10"),
        ([("0", START_MS), ("1", NEXT_DAY), ("y", START_MS)], "UTC", "01y"),
        ([(1, SHANGHAI_MIDNIGHT - 1), (1, SHANGHAI_MIDNIGHT)], "UTC", "11"),
        ([(1, SHANGHAI_MIDNIGHT - 1), (1, SHANGHAI_MIDNIGHT)], "Asia/Shanghai", "10"),
    ],
)
def test_first_arriving_new_visitor_log_sets_first_visit_day(
    spark, sent, zone, expected
):
    rows = messages(*(log("d", flag, ts) for flag, ts in sent))
    logs_df = parse_valid_logs(create_df(spark, "app_logs", rows), zone)
    repaired_df = (
        repair_flags(logs_df, get_first_visit_days(logs_df))
        .orderBy("seq")
        .select("is_new")
    )
    assert "".join(flag for (flag,) in repaired_df.collect()) == expected


def test_split_publishes_valid_logs_and_quarantines_invalid_records(spark, tmp_path):
    unrelated_fields = {"is_new": "1", "rate": 0.25, "gap": None}
    displays = [{"item": 1, "page_id": "own"}, "text", {"item": None}]
    payloads = [
        log("d", "1", start={}, displays=displays),
        log(
            "d",
            "1",
            NEXT_DAY,
            page={"page_id": "home"},
            displays=displays,
            a=unrelated_fields,
            note=None,
        ),
        log("d", "0", start=None, displays=[{}]),
        '{"common":',
        log(None),
        log("e", "1", None),
    ]
    deliver(tmp_path, "app_logs", messages(*payloads))
    topics = FolderTopics(spark, tmp_path / "topics")
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    source = stream_table(spark, tmp_path, "app_logs")
    start_log_split(
        source, topics, quarantine, tmp_path / "checkpoint"
    ).awaitTermination()

    rows = topics.read().collect()
    assert {(row.topic, row.seq, row.pos): json.loads(row.payload) for row in rows} == {
        ("dwd_start_log", 1, 0): payloads[0],
        ("dwd_page_log", 2, 0): log(
            "d",
            "0",
            NEXT_DAY,
            page={"page_id": "home"},
            displays=displays,
            a=unrelated_fields,
        ),
        ("dwd_display_log", 2, 1): {"item": 1, "page_id": "home"},
        ("dwd_display_log", 2, 3): {"page_id": "home"},
        ("dwd_page_log", 3, 0): log("d", "0", displays=[{}]),
    }
    assert_rows(
        quarantine.read().drop("feed"),
        [
            (2, "display_not_object", '"text"'),
            (3, "display_without_page", "{}"),
            (4, "not_object", payloads[3]),
            (5, "no_mid", json.dumps(payloads[4])),
            (6, "claim_without_ts", json.dumps(payloads[5])),
        ],
    )


def test_partial_backfill_overwrites_only_selected_days(spark, tmp_path):
    details = DetailTables(spark, tmp_path / "details")
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    day1 = date(2025, 3, 12)
    day2 = date(2025, 3, 13)
    day3 = date(2025, 3, 14)

    def backfill(*payloads, days=None):
        backfill_logs(
            create_df(spark, "app_logs", messages(*payloads)),
            details,
            quarantine,
            days=days,
        )
        return details.table("dwd_page_log").select("mid", "day", "is_new")

    original_logs = [
        log("a", "1"),
        log("b", ts=NEXT_DAY + DAY_MS),
        log("c", ts=None),
        "broken",
    ]
    original_logs[0]["displays"] = [7]
    all_rows = [("a", day1, "1"), ("b", day3, "0"), ("c", None, "0")]
    assert_rows(backfill(*original_logs), all_rows)
    assert_rows(backfill(*original_logs), all_rows)
    invalid_display = (1, "display_not_object")
    assert_rows(
        quarantine.read().select("seq", "reason"), [invalid_display, (4, "not_object")]
    )

    corrected_logs = [
        log("a", "1"),
        log("x"),
        log("a", "1", NEXT_DAY),
        log("y", ts=None),
    ]
    dated_rows = [("a", day1, "1"), ("a", day2, "0")]
    assert_rows(
        backfill(*corrected_logs, days=[day2, day3]), [*dated_rows, ("c", None, "0")]
    )
    assert_rows(backfill(*corrected_logs, days=[None]), [*dated_rows, ("y", None, "0")])
    assert_rows(quarantine.read().select("seq", "reason"), [invalid_display])


def test_backfill_reads_each_log_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = create_df(spark, "app_logs", messages(log("a", "1"), log("b"), "broken"))
    details = DetailTables(spark, tmp_path / "d")
    quarantine = VersionedTable(spark, tmp_path / "q")
    backfill_logs(raw_df.mapInArrow(count_rows, raw_df.schema), details, quarantine)
    assert rows_read.value == 3


def test_only_new_visitor_logs_are_joined_with_first_visit_days(spark):
    logs_df = parse_valid_logs(
        create_df(spark, "app_logs", messages(log("a", "1"), log("a")))
    ).drop("doc")
    new_visitor_df, other_df = (
        materialize(logs_df.filter(f"is_new = '{flag}'")) for flag in "10"
    )
    plan = get_final_plan(
        repair_split_logs(
            new_visitor_df, other_df, get_first_visit_days(new_visitor_df)
        )
    )
    # In the plan text, lines of every Union branch except the last start with a colon.
    branches = plan.split("Union")[1]
    last_branch = "".join(
        line for line in branches.splitlines() if not line.strip().startswith(":")
    )
    assert "Join" in branches and "FileScan" in last_branch
    assert "Join" not in last_branch and "Exchange" not in last_branch


def test_ingestion_preserves_unknown_fields_and_their_types(spark, tmp_path):
    payload = log(
        trace={"id": 2**60 + 1, "hops": [1, None, "2"], "ok": True}, note=None
    )
    feed = LandedFeed(spark, tmp_path)
    ingest_logs(create_df(spark, "app_logs", messages(payload, "[]")), feed)
    [(doc, extra_keys)] = collect_tuples(
        feed.typed().select(F.to_json("doc"), "extra_keys")
    )
    assert (json.loads(doc), extra_keys) == (payload, "note,trace")
    assert_rows(feed.quarantine(), [(2, "not_object", "[]")])


def test_ingestion_preserves_numbers_exceeding_variant_precision(spark, tmp_path):
    payload = log(10**45 + 1, displays=[{"item": 10**50}])
    feed = LandedFeed(spark, tmp_path)
    ingest_logs(create_df(spark, "app_logs", messages(payload)), feed)
    [(mid, [item], exact_json)] = collect_tuples(
        feed.typed().select("mid", "displays.item", "exact_json")
    )
    assert (mid, item, json.loads(exact_json)) == (
        str(10**45 + 1),
        str(10**50),
        payload,
    )


def test_bounce_is_reported_at_deadline_and_retracted_by_late_view(spark, tmp_path):
    bounces = TimeoutTable(spark, tmp_path / "bounces")

    def run_batch(rows):
        deliver(tmp_path, "app_logs", rows)
        source = stream_table(spark, tmp_path, "app_logs")
        start_bounces(source, bounces, tmp_path / "checkpoint").awaitTermination()

    run_batch(messages(log(ts=NEXT_DAY - 1, page={"page_id": "home"})))
    assert bounces.expired(now=NEXT_DAY + 9_999).count() == 0
    assert bounces.expired(now=NEXT_DAY + 10_000).count() == 1
    next_page = {"page_id": "cart", "last_page_id": "home"}
    run_batch(messages(log(ts=NEXT_DAY + 9_999, page=next_page), first=2))
    assert bounces.expired().count() == 0
