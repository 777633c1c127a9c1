"""Applying changes to a replica. All changes are made up for the tests."""

from random import Random

from pyspark.sql import functions as F

from tests.support import assert_rows, capture_writes, count_shuffles_with_column
from tidehouse.storage.journal import Batch
from tidehouse.storage.scratch import materialize
from tidehouse.streaming.replica import Replica

CHANGES_SCHEMA = (
    "seq long, source_table string, record_id string, operation string, ts long, "
    "cells map<string, string>"
)


def changes(spark, rows):
    return materialize(spark.createDataFrame(rows, CHANGES_SCHEMA))


def apply_changes_sequentially(rows) -> list[tuple]:
    """Apply changes in (ts, seq) order and return the remaining non-null cells."""
    state = {}
    for seq, *key, operation, _, cells in sorted(
        rows, key=lambda row: (row[4] or 0, row[0])
    ):
        existing_cells = state.get(tuple(key), {}) if operation == "update" else {}
        new_cells = {field: (value, seq) for field, value in cells.items()}
        state[tuple(key)] = {} if operation == "delete" else existing_cells | new_cells
    return [
        (*key, field, *cell)
        for key, cells in state.items()
        for field, cell in cells.items()
        if cell[0] is not None
    ]


def test_cells_are_written_only_to_replica(spark, tmp_path, monkeypatch):
    rows = [
        (seq, "cart", str(seq % 3), "insert", seq, {"note": str(seq)})
        for seq in range(9)
    ]
    replica = Replica(spark, tmp_path)
    batch_df = changes(spark, rows)
    written_dfs = capture_writes(monkeypatch)
    replica.apply(batch_df, Batch("job", 0))
    assert sum("content" in df.columns for df in written_dfs) == 1
    assert count_shuffles_with_column("content", written_dfs) == 2
    assert_rows(replica.cells(), apply_changes_sequentially(rows))


def test_change_is_shuffled_as_one_row_regardless_of_cell_count(
    spark, tmp_path, monkeypatch
):
    cells = {f"field_{i}": str(i) for i in range(20)}
    rows = [(seq, "cart", str(seq), "insert", 1, cells) for seq in range(50)]
    rows += [(50, "cart", "0", "delete", 2, None), (51, "cart", "1", "insert", 2, {})]
    row_counts = []
    original_changed_cells = Replica._changed_cells

    def spy_changed_cells(replica, versions_df):
        row_counts.append(versions_df.count())
        return original_changed_cells(replica, versions_df)

    monkeypatch.setattr(Replica, "_changed_cells", spy_changed_cells)
    replica = Replica(spark, tmp_path)
    replica.apply(changes(spark, rows), Batch("job", 0))
    assert row_counts == [len(rows)]
    assert_rows(replica.cells(), apply_changes_sequentially(rows[2:50]))


def test_out_of_order_changes_converge_for_hot_and_cold_keys(spark, tmp_path):
    rng, rows = Random(3), []
    for seq in range(18_000):
        record_id = "busy" if seq % 10 else str(rng.randrange(300))
        [operation] = rng.choices(["update", "insert", "delete"], [8, 1, 1])
        cells = {
            field: rng.choice([None, "", str(seq)]) for field in rng.sample("abcde", 2)
        }
        rows.append(
            (seq, "cart", record_id, operation, rng.randrange(50) or None, cells)
        )
    rng.shuffle(rows)
    replica = Replica(spark, tmp_path)
    for batch_id in range(3):
        replica.apply(changes(spark, rows[batch_id::3]), Batch("job", batch_id))
    layers_before_replay = replica.layer_count()
    replica.apply(changes(spark, rows), Batch("job", 3))
    assert replica.layer_count() == layers_before_replay
    assert_rows(replica.cells(), apply_changes_sequentially(rows))
    replica.compact()
    assert_rows(replica.cells(), apply_changes_sequentially(rows))


def test_hot_key_is_preaggregated_before_cell_merge(spark, tmp_path, monkeypatch):
    rows = [
        (seq, "cart", "busy", "update", 1, {"note": str(seq)}) for seq in range(10_000)
    ]
    row_counts = []
    original_changed_cells = Replica._changed_cells

    def spy_changed_cells(replica, versions_df):
        row_counts.append(versions_df.filter(F.col("record_id") == "busy").count())
        return original_changed_cells(replica, versions_df)

    monkeypatch.setattr(Replica, "_changed_cells", spy_changed_cells)
    replica = Replica(spark, tmp_path)
    replica.apply(changes(spark, rows), Batch("job", 0))
    assert row_counts == [1]
    assert_rows(replica.cells(), apply_changes_sequentially(rows))
