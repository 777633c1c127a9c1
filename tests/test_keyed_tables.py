"""Test that the I/O of a small batch does not grow with the size of the target table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START_MS,
    START_S,
    assert_rows,
    change,
    deliver,
    create_df,
    lines,
    log,
    messages,
)
from tidehouse.jobs.upkeep import compact_tables
from tidehouse.plans.inputs import stream_payment_feeds
from tidehouse.sources.archive import stream_table
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import (
    REMOVED,
    DatedTable,
    KeyedTable,
    LayeredTable,
    diff_rows,
)
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.orders import start_wide_orders
from tidehouse.streaming.reconcile import OutcomeTable, start_reconciliation
from tidehouse.streaming.timeouts import (
    TimeoutTable,
    start_bounces,
    start_unpaid_orders,
)
from tidehouse.streaming.traffic import SESSION_KEY, start_sessions


def count_rows_on_disk(table_path: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_path.rglob("*.parquet")
    )


@pytest.fixture
def parts_read(monkeypatch) -> set[str]:
    """Record the names of the partitions scanned by any LayeredTable."""
    partition_names = set()
    original_stamped = LayeredTable._stamped

    def record_scan(table, paths):
        paths = list(paths)
        partition_names.update(path.rpartition("=")[2] for path in paths)
        return original_stamped(table, paths)

    monkeypatch.setattr(LayeredTable, "_stamped", record_scan)
    return partition_names


def test_upserts_deletes_and_schema_evolution_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "store/table", ["key"], buckets=2)

    def upsert(batch_id, schema, *rows):
        changes_df = spark.createDataFrame(
            rows, f"key int, `{REMOVED}` boolean, {schema}"
        )
        table.upsert(changes_df, Batch("job", batch_id))

    upsert(0, "a int", (1, False, 10), (2, False, 20), (None, False, 30), (9, True, 0))
    upsert(1, "a int", (None, False, 31), (2, True, None))
    upsert(2, "a int, b int", (3, False, 40, 41))
    snapshot_df = table.read()
    snapshot_rows = [(1, 10, None), (None, 31, None), (3, 40, 41)]
    assert_rows(snapshot_df, snapshot_rows)
    upsert(3, "a int, b int", (2, False, 21, 22), (3, True, None, None))

    [report] = compact_tables(spark, tmp_path).collect()
    assert (
        report.layers_after <= 2 < report.layers_before == len(report.obsolete_folders)
    )
    upsert(3, "a int, b int", (7, False, 0, 0))
    assert_rows(table.read(), [(1, 10, None), (None, 31, None), (2, 21, 22)])
    assert_rows(snapshot_df, snapshot_rows)


def test_compaction_preserves_concurrent_commit(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, tmp_path, ["id"], buckets=1)
    for value in (1, 2):
        table.upsert(spark.range(3).withColumn("value", F.lit(value)))
    compactor = LayeredTable(spark, tmp_path)
    original_swap = compactor._swap

    def upsert_then_swap(*args):
        table.upsert(
            spark.range(2).withColumns({"value": F.lit(3), REMOVED: F.col("id") == 0})
        )
        original_swap(*args)

    monkeypatch.setattr(compactor, "_swap", upsert_then_swap)
    compactor.compact()
    assert_rows(table.read(), [(1, 3), (2, 2)])


def test_batch_prunes_buckets_and_writes_only_upserted_rows(
    spark, tmp_path, parts_read
):
    KeyedTable(spark, tmp_path, ["id"], buckets=16).upsert(spark.range(1_000))
    table = KeyedTable(spark, tmp_path, ["id"])
    assert_rows(table.matching(spark.range(7, 8)), [(7,)])
    table.upsert(spark.range(7, 8))
    assert len(parts_read) == 1 and count_rows_on_disk(tmp_path) == 1_001


def test_revision_affects_only_overlapping_periods(spark, tmp_path):
    table = DatedTable(spark, tmp_path, ["first"], period_ms=1)
    start, end = F.col("first"), F.col("last")

    def make_intervals(*rows):
        return spark.createDataFrame(rows, "first int, last int").withColumn(
            "key", F.lit(0)
        )

    table.revise(
        make_intervals((0, 1), (1, 5), (4, 4), (6, 7)), start, end, Batch("job", 0)
    )
    overlapping_df = table.near(make_intervals((3, 4)), ["key"], start, end)
    assert_rows(overlapping_df.drop("key"), [(1, 5), (4, 4)])
    table.revise(
        diff_rows(overlapping_df, make_intervals((1, 2))), start, end, Batch("job", 1)
    )
    assert_rows(table.read().drop("key"), [(0, 1), (1, 2), (6, 7)])


def run_sessions(spark, folder):
    sessions = DatedTable(spark, folder / "table", SESSION_KEY)
    return start_sessions(
        stream_table(spark, folder, "app_logs"), sessions, folder / "state"
    )


def run_bounces(spark, folder):
    bounces = TimeoutTable(spark, folder / "table")
    return start_bounces(
        stream_table(spark, folder, "app_logs"), bounces, folder / "state"
    )


def run_unpaid_orders(spark, folder):
    unpaid = TimeoutTable(spark, folder / "table")
    return start_unpaid_orders(
        stream_table(spark, folder, "order_log"), unpaid, folder / "state"
    )


def run_reconciliation(spark, folder):
    tables = OutcomeTable(spark, folder / "table"), AppendTable(
        spark, folder / "quarantine"
    )
    return start_reconciliation(
        *stream_payment_feeds(spark, folder), *tables, folder / "state"
    )


@pytest.mark.parametrize(
    "run", [run_sessions, run_bounces, run_unpaid_orders, run_reconciliation]
)
def test_late_event_cost_is_independent_of_daily_volume(
    spark, tmp_path, parts_read, run
):
    def measure_incremental_writes(size: int) -> int:
        folder = tmp_path / str(size)
        timestamps = [START_S + 600 + n % 5 * 7_200 for n in range(size)]
        views = (
            log(n, ts=1000 * ts, page={"page_id": "home"})
            for n, ts in enumerate(timestamps)
        )
        orders = [f"{n},create,,{ts}" for n, ts in enumerate(timestamps)]
        orders += [f"-1,pay,t{n},{ts}" for n, ts in enumerate(timestamps)]
        deliver(folder, "app_logs", messages(*views))
        deliver(folder, "order_log", lines(*orders))
        deliver(folder, "receipt_log", [])
        run(spark, folder).awaitTermination()

        initial_count = count_rows_on_disk(folder / "table")
        next_page = {"page_id": "cart", "last_page_id": "home"}
        late_view = log(0, ts=START_MS + 601_000, page=next_page)
        deliver(folder, "app_logs", messages(late_view, first=9_999))
        deliver(folder, "order_log", lines(f"0,pay,new,{START_S + 601}", first=9_999))
        deliver(folder, "receipt_log", lines(f"t0,card,{START_S + 601}"))
        run(spark, folder).awaitTermination()
        return count_rows_on_disk(folder / "table") - initial_count

    assert 0 < measure_incremental_writes(50) == measure_incremental_writes(500) <= 3
    assert len(parts_read) == 1


def test_order_lines_are_buffered_without_rewrites_until_order_arrives(spark, tmp_path):
    wide_orders = AppendTable(spark, tmp_path / "wide")
    buffer_path = tmp_path / "state/lines_ahead"

    def run_batch(rows):
        deliver(tmp_path, "db_changes", rows)
        source = stream_table(spark, tmp_path, "db_changes")
        start_wide_orders(
            source,
            lambda name: create_df(spark, name, []),
            wide_orders,
            tmp_path / "state",
        ).awaitTermination()

    run_batch(
        messages(
            *(change("order_detail", "insert", id=n, order_id=n) for n in range(100))
        )
    )
    run_batch(messages(change("order_info", "insert", id=7), first=200))
    assert_rows(wide_orders.read().select("detail_id"), [("7",)])
    assert (
        count_rows_on_disk(buffer_path) == 101
        and LayeredTable(spark, buffer_path).read().count() == 99
    )
