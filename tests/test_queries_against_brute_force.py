"""Check queries without reference SQL against plain Python, exactly or within error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from tests import brute_force
from tests.brute_force import parse_json_object, text
from tests.support import assert_rows, run_sql, collect_tuples
from tidehouse.plans.learning.browsing import sku_browse_rank
from tidehouse.plans.logs.cleaning import log_split_job
from tidehouse.plans.logs.steps import display_log, page_log, start_log
from tidehouse.plans.monitoring.estimates import (
    approx_active_devices,
    approx_delivery_lag,
    approx_hot_keys,
)
from tidehouse.plans.payments.matching import (
    payment_reconcile_on_arrival,
    reconcile_second_pass,
)
from tidehouse.plans.routing.steps import json_ingest
from tidehouse.plans.visitors.cohorts import device_identity_groups


def test_log_split_publishes_all_messages_and_preserves_types(spark, archive):
    expected = brute_force.split_logs(archive)
    rows = log_split_job(spark, archive).collect()
    assert len(rows) == len(expected)
    assert {
        (row.topic, row.seq, row.pos): parse_json_object(row.message) for row in rows
    } == expected
    ts_by_seq = dict(
        collect_tuples(run_sql("WITH {{logs}} SELECT seq, ts FROM logs", archive))
    )
    for row in rows:
        message = expected[row.topic, row.seq, row.pos]
        page = message if row.pos else message.get("page")
        assert row.mid == text(message, "common", "mid")
        assert row.is_new == text(message, "common", "is_new")
        assert row.ts == (None if row.pos else ts_by_seq[row.seq])
        assert (row.page_id, row.item) == (text(page, "page_id"), text(page, "item"))


@pytest.mark.parametrize("query", [start_log, page_log, display_log])
def test_single_topic_query_matches_brute_force(spark, archive, query):
    expected = {
        (seq, pos): message
        for (topic, seq, pos), message in brute_force.split_logs(archive).items()
        if topic == f"dwd_{query.__name__}"
    }
    rows = query(spark, archive).toArrow().to_pylist()
    assert len(rows) == len(expected)
    assert {
        (row["seq"], row.get("pos", 0)): parse_json_object(row["message"])
        for row in rows
    } == expected


def test_json_ingest_preserves_full_payload(spark, archive):
    valid_changes_sql = "WITH {{changes}} SELECT seq, source_table, operation, ts, record_id FROM changes"
    payloads = {
        row["seq"]: row["payload"]
        for row in brute_force.read_topic_rows(archive, "db_changes")
    }
    ingested_df = json_ingest(spark, archive)
    valid_df = ingested_df.filter("status = 'ok'")
    assert ingested_df.count() == len(payloads)
    assert_rows(
        valid_df.drop("status", "message"),
        collect_tuples(run_sql(valid_changes_sql, archive)),
    )
    assert all(
        parse_json_object(row.message) == parse_json_object(payloads[row.seq])
        for row in valid_df.collect()
    )


def test_second_pass_processes_all_unmatched_events(spark, archive):
    events = brute_force.payment_events(archive)
    first_pass = set(brute_force.reconcile(events))
    unmatched = [
        event
        for event in events
        if brute_force.build_outcome_row(f"unmatched_{event['side']}", event)
        in first_pass
    ]
    expected = [
        (
            status,
            tx_id,
            pay_seq,
            receipt_seq,
            receipt_ts - pay_ts if status == "recovered" else None,
        )
        for status, tx_id, pay_seq, _, pay_ts, receipt_seq, _, receipt_ts in brute_force.second_pass(
            unmatched
        )
    ]
    assert_rows(reconcile_second_pass(spark, archive), expected)


def test_on_arrival_matches_backlog_regardless_of_time_gap(spark, archive):
    outcomes_df = payment_reconcile_on_arrival(spark, archive)
    assert_rows(
        outcomes_df, brute_force.match_fifo(brute_force.payment_events(archive))
    )
    assert (
        outcomes_df.filter("status = 'matched' AND receipt_ts - pay_ts > 5").count() > 0
    )


def test_identity_groups_match_connected_components(spark, archive):
    logs = run_sql(
        "WITH {{logs}} SELECT mid, uid, is_new, day FROM logs ORDER BY seq", archive
    )
    edges = {
        (("device", mid), ("user", uid) if uid else ("device", mid))
        for mid, uid, *_ in collect_tuples(logs)
    }
    components = brute_force.components(edges)
    first_visit_days = {}
    for mid, _, is_new, day in collect_tuples(logs):
        if is_new == "1":
            first_visit_days.setdefault(components["device", mid], day)
    expected = []
    for component in set(components.values()):
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        summary = (
            min(devices),
            len(devices),
            len(component) - len(devices),
            first_visit_days.get(component),
        )
        expected += [(mid, *summary) for mid in devices]
    assert_rows(device_identity_groups(spark, archive), expected)


def test_browse_rank_is_within_one_percent_of_converged_pagerank(spark, archive):
    views_sql = (
        "WITH {{logs}} SELECT mid, ts, item FROM detail_views ORDER BY mid, ts, seq"
    )
    views = collect_tuples(run_sql(views_sql, archive))
    transitions = [
        (item, next_item)
        for (mid, ts, item), (next_mid, next_ts, next_item) in pairwise(views)
        if mid == next_mid and item != next_item and next_ts - ts <= 1_800_000
    ]
    expected_scores = brute_force.page_rank(
        list({item for *_, item in views}), Counter(transitions)
    )
    outgoing, incoming = map(Counter, zip(*transitions))
    ranks_df = sku_browse_rank(spark, archive)
    assert_rows(
        ranks_df.drop("score"),
        [(item, incoming[item], outgoing[item]) for item in expected_scores],
    )
    scores = dict(ranks_df.select("sku_id", "score").collect())
    assert scores == pytest.approx(expected_scores, rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_active_device_estimates_are_within_five_percent(spark, archive):
    statement = "WITH {{logs}} SELECT day, list(mid) FROM logs WHERE ts IS NOT NULL GROUP BY day"
    devices_by_day = dict(collect_tuples(run_sql(statement, archive)))
    rows = approx_active_devices(spark, archive).collect()
    assert sorted(row.day for row in rows) == sorted(devices_by_day)
    for day, log_count, daily_estimate, weekly_estimate in rows:
        weekly_devices = {
            mid
            for days_ago in range(7)
            for mid in devices_by_day.get(day - timedelta(days_ago), [])
        }
        assert log_count == len(devices_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(devices_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_devices), rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, archive):
    statement = """
        WITH {{logs}}, {{changes}}
        SELECT feed, arrived_at::DATE, list_sort(list(epoch_us(arrived_at) // 1000 - ts))
        FROM (
            SELECT 'app_logs' AS feed, arrived_at, ts FROM logs
            UNION ALL SELECT 'db_changes', arrived_at, ts * 1000 FROM changes
        )
        WHERE ts IS NOT NULL
        GROUP BY ALL
    """
    lags_by_feed_day = {
        (feed, day): lags
        for feed, day, lags in collect_tuples(run_sql(statement, archive))
    }
    rows = approx_delivery_lag(spark, archive).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags_by_feed_day)
    for feed, day, count, max_lag, *estimates in rows:
        lags = lags_by_feed_day[feed, day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_hot_keys_have_full_recall_and_bounded_error(spark, archive):
    statement = """
        WITH {{logs}}, {{payments}}
        SELECT 'device', mid FROM logs
        UNION ALL SELECT 'sku', item FROM impressions WHERE item IS NOT NULL
        UNION ALL SELECT 'user', user_id::VARCHAR FROM valid_lines WHERE feed = 'order_log'
        UNION ALL SELECT 'transaction', tx_id FROM pays
    """
    exact_counts = Counter(collect_tuples(run_sql(statement, archive)))
    totals_by_type = Counter(key_type for key_type, _ in exact_counts.elements())
    rows = approx_hot_keys(spark, archive).collect()
    hot_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * totals_by_type[key[0]]
    }
    assert hot_keys <= {row[:2] for row in rows}
    for key_type, key, total_count, estimated_count in rows:
        assert total_count == totals_by_type[key_type]
        assert exact_counts[key_type, key] >= 0.005 * total_count
        assert abs(estimated_count - exact_counts[key_type, key]) <= 0.005 * total_count
