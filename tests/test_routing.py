"""Routing changes by rules. All changes and rules are made up for the tests."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_MS,
    assert_rows,
    change,
    deliver,
    get_final_plan,
    create_df,
    history,
    messages,
    rule,
    rule_change,
    collect_tuples,
)
from tidehouse.jobs.backfill import backfill_facts, compact_archive, replay_parked
from tidehouse.jobs.ingest import publish_rule_feed
from tidehouse.operators.envelopes import to_changes
from tidehouse.operators.rejects import accepted
from tidehouse.operators.routing import route
from tidehouse.operators.rules import build_rule_history, build_rule_versions
from tidehouse.plans.inputs import read_rule_history, read_rule_versions
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.sources.rule_feeds import get_or_create_snapshot, parse_envelopes
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.routing import RoutingSinks, start_change_routing
from tidehouse.streaming.topic_tables import start_table_sink

CART_RULE = rule("cart", "insert", "kafka", "dwd_cart", "id, name,note")
REROUTED_CART_RULE = CART_RULE | {"sink_table": "dwd_cart_v2"}
USER_RULE = rule("user", "insert", "hbase", "dim_user", "id,name")


def changes(spark, *payloads):
    return create_df(spark, "db_changes", messages(*payloads))


def test_each_change_has_one_routing_outcome(spark):
    cases = [
        ("[]", "not_object", None),
        (change(None, "insert", id=1), "filtered", None),
        (change("\t\N{EM SPACE}", "insert", id=1), "filtered", None),
        ({"table": "cart", "type": "insert", "data": None}, "filtered", None),
        (change("\N{NO-BREAK SPACE}", "insert"), "unrouted", None),
        (change("cart", None), "unrouted", None),
        (change("CART", "insert"), "unrouted", None),
        (change("review", "insert", id=1), "bad_rule", None),
        (change("cart", "insert"), "fact", "{}"),
        (
            change("cart", "bootstrap-insert", id=1, name="a", note=None),
            "fact",
            '{"id":1}',
        ),
        (change("cart", "insert", note={"a": None}), "fact", '{"note":{"a":null}}'),
        (change("user", "insert", id="", name="a"), "no_key", None),
        (change("user", "insert", id=1), "dimension", None),
    ]
    rules_df = history(
        spark,
        [CART_RULE, USER_RULE, rule("review", "insert", "KAFKA", "dwd_review", "id")],
    )
    routed_df = route(
        changes(spark, *(payload for payload, *_ in cases)),
        build_rule_versions(rules_df),
    )
    assert collect_tuples(routed_df.orderBy("seq").select("fate", "payload")) == [
        row[1:] for row in cases
    ]


def test_rule_version_is_valid_from_its_commit_until_next_commit(spark):
    rule_changes = [
        rule_change(2, "r", None, CART_RULE),
        rule_change(3, "U", CART_RULE, REROUTED_CART_RULE),
        rule_change(4, "u", CART_RULE, REROUTED_CART_RULE),
        rule_change(5, "u", CART_RULE, CART_RULE | {"operate_type": "update"}),
        rule_change(6, "c", None, CART_RULE),
        rule_change(7, "d", CART_RULE, None),
    ]
    changes_df = changes(spark, *[change("cart", "insert")] * 7)
    routed_df = route(
        changes_df, build_rule_versions(history(spark, [], rule_changes))
    ).orderBy("seq")
    expected_sinks = [
        None,
        "dwd_cart",
        "dwd_cart",
        "dwd_cart_v2",
        None,
        "dwd_cart",
        None,
    ]
    assert [row.sink_table for row in routed_df.collect()] == expected_sinks


def test_routing_uses_broadcast_join_for_rules(spark, shop_archive):
    changes_df = read_table(spark, shop_archive, "db_changes")
    plan = get_final_plan(
        route(changes_df, read_rule_versions(spark, shop_archive)).select("fate")
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_running_job_picks_up_new_rules(spark, tmp_path):
    deliver(
        tmp_path,
        "route_rules",
        [{"seq": 1, **CART_RULE}, {"seq": 2, **rule("x", "insert", "y")}],
    )
    deliver(tmp_path, "rule_changes", [])
    payloads = [
        change("cart", "insert", id=1),
        change("user", "insert", id=1, name="a"),
    ]
    deliver(tmp_path, "db_changes", messages(*payloads))
    topics = FolderTopics(spark, tmp_path / "topics")
    store = DimensionStore(spark, tmp_path / "dim")
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    rejected_rules = VersionedTable(spark, tmp_path / "rejected_rules")
    job = start_change_routing(
        stream_table(spark, tmp_path, "db_changes"),
        partial(read_rule_history, spark, tmp_path),
        RoutingSinks(topics, store, quarantine, rejected_rules),
        tmp_path / "checkpoint",
        interval="1 second",
    )
    try:
        job.processAllAvailable()
        rule_changes = [
            rule_change(3, "u", CART_RULE, REROUTED_CART_RULE),
            rule_change(4, "c", None, USER_RULE),
        ]
        deliver(tmp_path, "rule_changes", rule_changes)
        deliver(tmp_path, "db_changes", messages(*payloads, first=5))
        job.processAllAvailable()
    finally:
        job.stop()
    assert_rows(
        topics.read().select("topic", "seq"), [("dwd_cart", 1), ("dwd_cart_v2", 5)]
    )
    assert_rows(store.tables()["dim_user"], [("1", "a")])
    assert_rows(
        quarantine.read(), [("db_changes", 2, "unrouted", json.dumps(payloads[1]))]
    )
    assert_rows(
        rejected_rules.read().select("seq", "reason"), [(2, "unknown_sink_type")]
    )


def test_rule_added_before_retry_causes_no_data_loss(spark, tmp_path):
    class FailOnceTable(AppendTable):
        failures = [OSError("made up for the test")]

        def append(self, df, batch=None):
            if self.failures:
                raise self.failures.pop()
            super().append(df, batch)

    deliver(tmp_path, "db_changes", messages(change("cart", "insert", id=1)))
    topics = FolderTopics(spark, tmp_path / "topics")
    store = DimensionStore(spark, tmp_path / "dim")
    quarantine = FailOnceTable(spark, tmp_path / "quarantine")

    def run_routing(rules):
        start_change_routing(
            stream_table(spark, tmp_path, "db_changes"),
            partial(history, spark, rules),
            RoutingSinks(
                topics, store, quarantine, VersionedTable(spark, tmp_path / "rejected")
            ),
            tmp_path / "checkpoint",
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_routing([])
    run_routing([CART_RULE])
    assert topics.read().count() + quarantine.read().count() == 1


def test_fact_backfill_overwrites_its_previous_topic_output(spark, tmp_path):
    changes_df = changes(spark, change("cart", "insert", id=1))
    topics = FolderTopics(spark, tmp_path / "topics")
    topics.publish(changes_df.selectExpr("'other' AS topic", "seq", "'{}' AS payload"))
    for active_rule in (CART_RULE, REROUTED_CART_RULE, REROUTED_CART_RULE):
        backfill_facts(
            changes_df, build_rule_versions(history(spark, [active_rule])), topics
        )
    published_df = topics.read().drop("arrived_at")
    assert_rows(published_df, [("other", 1, "{}"), ("dwd_cart_v2", 1, '{"id":1}')])
    stream_df = topics.stream("dwd_cart_v2").select("payload")
    start_table_sink(
        stream_df, f"{tmp_path}/out", tmp_path / "checkpoint"
    ).awaitTermination()
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [('{"id":1}',)])


def test_publish_rule_feed_is_idempotent(spark, tmp_path):
    snapshot_df = create_df(spark, "route_rules", [{"seq": 1, **CART_RULE}])
    rule_changes_df = create_df(
        spark, "rule_changes", [rule_change(3, "c", None, USER_RULE)]
    )
    topics = FolderTopics(spark, tmp_path / "t")
    quarantine = VersionedTable(spark, tmp_path / "q")
    for _ in range(2):
        publish_rule_feed(snapshot_df, rule_changes_df, topics, quarantine)
    assert_rows(topics.read().select("phase", "seq"), [("snapshot", 1), ("change", 3)])


def test_parked_changes_retain_raw_payload_until_delivered_exactly_once(
    spark, tmp_path
):
    payloads = [
        change(table, "insert", id=1, name=None, age=3)
        for table in ("cart", "user", "other")
    ]
    payloads += [
        change("user", "insert", id=2, name=name) for name in ("parked", "routed")
    ]
    rule_changes = [
        rule_change(3, "c", None, CART_RULE),
        rule_change(5, "c", None, USER_RULE),
    ]
    topics = FolderTopics(spark, tmp_path / "topics")
    store = DimensionStore(spark, tmp_path / "dim")
    for known_rule_changes in (rule_changes[:1], rule_changes, rule_changes):
        rule_versions = build_rule_versions(history(spark, [], known_rule_changes))
        parked_df = replay_parked(
            changes(spark, *payloads), rule_versions, tmp_path / "parked", topics, store
        )
    assert_rows(
        parked_df.select("status", "sink_table", "payload"),
        [
            ("released", "dwd_cart", '{"id":1}'),
            ("released", "dim_user", '{"id":1,"name":null}'),
            ("released", "dim_user", '{"id":2,"name":"parked"}'),
            ("waiting", None, json.dumps(payloads[2])),
        ],
    )
    assert_rows(topics.read().drop("arrived_at"), [("dwd_cart", 1, '{"id":1}')])
    assert_rows(store.tables()["dim_user"], [("1", None), ("2", "routed")])


def test_archive_compaction_is_idempotent(spark, rough_archive, tmp_path):
    compacted_df = compact_archive(
        read_table(spark, rough_archive, "db_changes"), tmp_path / "once"
    )
    recompacted_df = compact_archive(
        compacted_df.select("seq", "payload"), tmp_path / "twice"
    )
    assert_rows(
        recompacted_df.drop("changes"), collect_tuples(compacted_df.drop("changes"))
    )


def test_builds_rule_versions_from_saved_snapshot_and_cdc_envelopes(spark, tmp_path):
    get_or_create_snapshot(create_df(spark, "route_rules", [CART_RULE]), tmp_path)
    snapshot_df = get_or_create_snapshot(
        create_df(spark, "route_rules", [REROUTED_CART_RULE, USER_RULE]), tmp_path
    )
    source = {"db": "config", "table": "rules", "ts_ms": START_MS}
    envelopes_df = changes(
        spark,
        {"schema": {}, "payload": {"op": "c", "source": source, "after": USER_RULE}},
        {"op": "d", "before": CART_RULE, "after": None},
        "broken",
    )
    versions_df = build_rule_versions(
        build_rule_history(snapshot_df, parse_envelopes(envelopes_df))
    )
    assert_rows(
        versions_df.selectExpr(
            "sink_table", "unix_millis(valid_from)", "unix_millis(valid_to)"
        ),
        [("dwd_cart", None, START_MS + 2_000), ("dim_user", START_MS, None)],
    )


def test_envelope_conversion_preserves_types(spark):
    source = {"db": "shop", "table": "cart", "ts_ms": 1_999}
    before = {"id": 1, "note": None}
    after = {"id": 1, "note": {"tags": [0.5, True]}}
    envelopes = [
        {"op": op, "source": source, "before": before, "after": after} for op in "rudX"
    ]
    converted_rows = (
        to_changes(changes(spark, *envelopes, {"op": "c", "after": []}))
        .orderBy("seq")
        .collect()
    )
    metadata = {"database": "shop", "table": "cart", "ts": 1}
    assert [row.reason or json.loads(row.payload) for row in converted_rows] == [
        metadata | {"type": "insert", "data": after},
        metadata | {"type": "update", "data": after, "old": before},
        metadata | {"type": "delete", "data": before},
        "unknown_op",
        "no_image",
    ]


def test_filtering_changes_does_not_repeat_envelope_extraction(spark, tmp_path):
    envelope = {"op": "c", "source": {"table": "cart"}, "after": {"id": 1}}
    invalid_envelopes = [envelope | {"payload": payload} for payload in (None, 1, {})]
    deliver(
        tmp_path,
        "db_changes",
        messages(envelope, {"payload": envelope}, *invalid_envelopes, "{"),
    )
    converted_df = to_changes(read_table(spark, str(tmp_path), "db_changes"))
    expected_reasons = [
        None,
        None,
        "unknown_op",
        "unknown_op",
        "unknown_op",
        "not_object",
    ]
    assert_rows(converted_df.select("seq", "reason"), enumerate(expected_reasons, 1))
    unfiltered_plan = get_final_plan(converted_df)
    filtered_plan = get_final_plan(accepted(converted_df))
    assert filtered_plan.count("variant_get") == unfiltered_plan.count("variant_get")
