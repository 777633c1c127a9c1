"""Tests that the CLI runs each job with the given paths and options."""

from datetime import date

import pytest

from tests.support import (
    START_MS,
    assert_rows,
    change,
    deliver,
    messages,
    rule,
    write_archive,
)
from tidehouse.cli import main
from tidehouse.jobs.backfill import DetailTables
from tidehouse.jobs.ingest import LandedFeed
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.reconcile import OutcomeTable
from tidehouse.streaming.replica import Replica


@pytest.fixture
def stream_options(tmp_path) -> list[str]:
    return ["--output", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/checkpoint"]


@pytest.fixture
def payment_files(tmp_path) -> list[str]:
    for feed, line in {"orders": "1,pay,a,100", "receipts": "a,card,108"}.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "1.csv").write_text(line)
    return [f"{tmp_path}/orders", f"{tmp_path}/receipts"]


def test_list(capsys):
    main(["list"])
    assert "visitor_sessions" in capsys.readouterr().out


def test_query(spark, rough_archive, tmp_path):
    main(["query", "match_window_sweep", rough_archive, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20


def test_split_logs(spark, rough_archive, tmp_path, stream_options):
    main(["split-logs", f"{rough_archive}/app_logs*", *stream_options])
    published_df = FolderTopics(spark, tmp_path / "out/topics").read()
    assert published_df.select("topic").distinct().count() == 3


def test_route_changes(spark, rough_archive, tmp_path, stream_options):
    source = f"{rough_archive}/db_changes*"
    main(
        ["route-changes", source, rough_archive, *stream_options, "--seed", "dim_area"]
    )
    store = DimensionStore(spark, tmp_path / "out/dimensions")
    assert {"dim_area", "dim_sku"} <= set(store.names())


def test_route_changes_with_rules_from_cdc_topic(spark, tmp_path, stream_options):
    cart_rule = rule("cart", "insert", "kafka", "dwd_cart", "id")
    rule_update = {
        "before": cart_rule,
        "after": cart_rule | {"sink_table": "dwd_cart_v2"},
    }
    archive = write_archive(tmp_path / "archive", route_rules=[{"seq": 7, **cart_rule}])
    rule_batches = [
        [],
        [{"op": "u", "source": {"ts_ms": START_MS + 2_000}, **rule_update}, "broken"],
    ]
    for seq, batch in enumerate(rule_batches, 1):
        deliver(tmp_path / "rules", "db_changes", messages(*batch) * 2)
        deliver(
            tmp_path, "db_changes", messages(change("cart", "insert", id=1), first=seq)
        )
        rule_topic_args = ["--rule-topic", f"{tmp_path}/rules/db_changes.parquet"]
        source = f"{tmp_path}/db_changes.parquet"
        main(["route-changes", source, archive, *stream_options, *rule_topic_args])
    published_df = (
        FolderTopics(spark, tmp_path / "out/topics").read().select("topic", "seq")
    )
    assert_rows(published_df, [("dwd_cart", 1), ("dwd_cart_v2", 2)])
    ledger_df = VersionedTable(spark, tmp_path / "out/rule_ledger").read()
    assert_rows(
        ledger_df.select("phase", "rule_seq", "facts"),
        [("snapshot", 7, 1), ("change", 1, 1)],
    )
    quarantine_df = AppendTable(spark, tmp_path / "out/quarantine").read()
    assert_rows(quarantine_df, [("rule_changes", 2, "not_object", "broken")])


def test_replicate(spark, tmp_path, stream_options):
    def make_envelope(op, ts_s, table="cart", **row):
        return {
            "op": op,
            "source": {"table": table, "ts_ms": 1000 * ts_s},
            "after": row,
        }

    events = [
        make_envelope("u", 9, id=1, size=None, note="new"),
        make_envelope("c", 5, id=1, size=2, sku=3),
    ]
    events += [
        "broken",
        make_envelope("x", 1, id=1),
        make_envelope("c", 1, None, id=1),
        make_envelope("c", 1),
    ]
    deliver(tmp_path, "db_changes", messages(*events))
    main(["replicate", f"{tmp_path}/db_changes.parquet", *stream_options])
    [row] = Replica(spark, tmp_path / "out/replica").table("cart").collect()
    assert row.fields == {"id": "1", "sku": "3", "note": "new"}
    assert FolderTopics(spark, tmp_path / "out/topics").read().count() == 2
    reasons_df = (
        AppendTable(spark, tmp_path / "out/quarantine").read().dropna().select("reason")
    )
    assert_rows(
        reasons_df, [("not_object",), ("unknown_op",), ("no_table",), ("no_id",)]
    )


def test_backfill_facts_replay_changes_and_compact_tables(
    spark, rough_archive, tmp_path, capsys
):
    main(["backfill-facts", rough_archive, "--output", str(tmp_path)])
    backfilled_count = FolderTopics(spark, tmp_path / "topics").read().count()
    main(["replay-changes", rough_archive, "--output", str(tmp_path)])
    assert (
        0 < backfilled_count < FolderTopics(spark, tmp_path / "topics").read().count()
    )
    main(["compact-tables", str(tmp_path)])
    assert capsys.readouterr().out == ""


def test_erase_users_is_idempotent_and_preserves_schema(spark, rough_archive, tmp_path):
    main(["erase-users", rough_archive, "--output", f"{tmp_path}/once"])
    main(["erase-users", f"{tmp_path}/once", "--output", f"{tmp_path}/twice"])
    assert VersionedTable(spark, tmp_path / "once/erased").read().count() > 0
    assert VersionedTable(spark, tmp_path / "twice/erased").read().count() == 0
    original_df = spark.read.parquet(f"{rough_archive}/app_logs.parquet")
    assert (
        spark.read.parquet(f"{tmp_path}/twice/app_logs.parquet").schema
        == original_df.schema
    )


def test_join_payments(spark, payment_files, tmp_path, stream_options):
    main(["join-payments", *payment_files, *stream_options, "--after", "8"])
    assert_rows(
        AppendTable(spark, tmp_path / "out/pairs").read().select("tx_id"), [("a",)]
    )


def test_reconcile_payments(spark, payment_files, tmp_path, stream_options):
    main(["reconcile-payments", *payment_files, *stream_options, "--after", "8"])
    outcomes_df = OutcomeTable(spark, tmp_path / "out/outcomes").read()
    assert_rows(outcomes_df.select("status"), [("matched",)])


def test_ingest_payments(spark, payment_files, tmp_path):
    main(["ingest-payments", *payment_files, "--output", f"{tmp_path}/out"])
    receipts_df = LandedFeed(spark, tmp_path / "out/receipt_log").typed()
    assert_rows(receipts_df.select("tx_id", "channel", "ts"), [("a", "card", 108)])


def test_backfill_logs(spark, rough_archive, tmp_path):
    main(
        [
            "backfill-logs",
            rough_archive,
            "--output",
            str(tmp_path),
            "--days",
            "2025-03-13",
        ]
    )
    days_df = DetailTables(spark, tmp_path / "details").read().select("day").distinct()
    assert_rows(days_df, [(date(2025, 3, 13),)])
