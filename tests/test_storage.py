"""Tests for atomic and idempotent writes, topics, and scratch storage."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import START, assert_rows, deliver, messages
from tidehouse.sources.archive import stream_table
from tidehouse.sources.topics import FolderTopics, to_kafka_records
from tidehouse.storage.journal import Batch, Journal
from tidehouse.storage.scratch import (
    IterationMaterializer,
    materialize,
    materialize_partitions,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.topic_tables import (
    subscribe_from_latest,
    register_topic_table,
    start_table_sink,
)


def create_failing_df(spark):
    return spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('made up for the test')) AS id"
    )


def test_journal_recovers_latest_state_at_any_length(spark, tmp_path):
    reader = Journal(spark, tmp_path)
    for batch_id in range(20):
        Journal(spark, tmp_path).commit({"number": batch_id}, Batch("job", batch_id))
        assert Journal(spark, tmp_path).state() == {"number": batch_id}
        if batch_id % 3 == 0:
            assert reader.state() == {"number": batch_id}
    assert reader.has_applied(Batch("job", 19))
    assert not reader.has_applied(Batch("job", 20))
    assert not reader.has_applied(Batch("other", 0))


def test_append_is_atomic_and_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for batch in (Batch("job", 0), Batch("job", 0), Batch("other", 0)):
        table.append(spark.range(1), batch)
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark), Batch("job", 1))
    assert_rows(table.read(), [(0,), (0,)])
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_versioned_table_provides_snapshot_isolation_and_hides_failed_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert_rows(table.read(), [(0,)])
    table.replace(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])
    assert_rows(snapshot_df, [(0,)])
    obsolete_folders = table.obsolete_folders()
    assert any(folder in snapshot_df.inputFiles()[0] for folder in obsolete_folders)
    assert not any(
        folder in table.read().inputFiles()[0] for folder in obsolete_folders
    )


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [file, *_] = materialize(spark.range(3)).inputFiles()
        assert get_shared_folder(spark) in file
    assert not Path(file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_materialize_result_deletes_intermediate_files(spark):
    def exists(file: str) -> bool:
        return Path(file.removeprefix("file://")).exists()

    def compute():
        materializer = IterationMaterializer(spark)
        first_df = materializer.advance(spark.range(3))
        intermediate_files.append(first_df.inputFiles()[0])
        second_df = materializer.advance(first_df.filter("id > 0"))
        intermediate_files.append(second_df.inputFiles()[0])
        assert list(map(exists, intermediate_files)) == [False, True]
        return second_df

    intermediate_files = []
    assert_rows(materialize_result(spark, compute), [(1,), (2,)])
    assert not any(map(exists, intermediate_files))


def test_materialize_partitions_does_not_sort(spark):
    df = spark.range(100).withColumn(
        "part", F.when(F.col("id") % 2 == 0, "a").otherwise("b")
    )
    original_conf = spark.conf.getAll
    partitions = materialize_partitions(spark, df, "part", ["a", "b"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert ") WriteFiles" in plan and ") Sort" not in plan
    assert spark.conf.getAll == original_conf
    assert_rows(partitions["a"], zip(range(0, 100, 2)))
    assert_rows(partitions["b"], zip(range(1, 100, 2)))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_published_topic_can_be_read_as_stream(spark, tmp_path):
    topics = FolderTopics(spark, tmp_path / "topics")
    for seq in (1, 2):
        rows = [("wanted", seq, "two\nlines"), ("other", seq, "x")]
        topics.publish(
            spark.createDataFrame(rows, "topic string, seq bigint, payload string")
        )
        stream_df = topics.stream("wanted").select("seq", "payload")
        start_table_sink(
            stream_df, f"{tmp_path}/out", tmp_path / "checkpoint"
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(1, "two\nlines"), (2, "two\nlines")]
    )


def test_topic_table_starts_from_latest_and_resumes_from_checkpoint(spark, tmp_path):
    def run_batch(now_s: int, rows: list[dict]) -> None:
        deliver(tmp_path, "db_changes", rows)
        checkpoint = tmp_path / "checkpoint"
        now = START + timedelta(seconds=now_s)
        source_df = subscribe_from_latest(
            stream_table(spark, tmp_path, "db_changes"), checkpoint, now
        )
        register_topic_table(source_df, "stock", {"units": ("data.units", "count")})
        stock_df = spark.sql("SELECT seq, units FROM stock")
        start_table_sink(stock_df, f"{tmp_path}/out", checkpoint).awaitTermination()

    run_batch(2, messages({"data": {"units": 1}}))
    run_batch(
        99, messages({"data": {"units": "2"}}, {"data": {"units": -3}}, "[]", first=3)
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(3, 2), (4, None)])


def test_converts_messages_to_unkeyed_kafka_records(spark):
    messages_df = spark.createDataFrame(
        [("t", 7, "é")], "topic string, seq bigint, payload string"
    )
    records_df = to_kafka_records(messages_df)
    assert_rows(records_df.select("topic", F.inline("headers")), [("t", "seq", b"7")])
    assert "key" not in records_df.columns
    assert records_df.first().value.decode() == "é"
