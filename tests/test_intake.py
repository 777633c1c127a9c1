"""Test that CSV files and broker partitions are ingested in total order, using synthetic data."""

import json
import os
from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    START,
    START_MS,
    assert_rows,
    change,
    history,
    log,
    capture_writes,
    rule,
    count_shuffles_with_column,
    collect_tuples,
)
from tests.test_restarts import Crash, crash_after_each_commit
from tidehouse.cli import main
from tidehouse.functions.times import DAY_MS
from tidehouse.jobs.ingest import LandedFeed
from tidehouse.operators.logs import parse_logs
from tidehouse.session import configured
from tidehouse.sources.csv_files import read_lines
from tidehouse.sources.topics import FolderTopics, RecordFolder
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.files import ScratchFolder
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.file_drops import LandedFiles, start_file_ingestion
from tidehouse.streaming.logs import start_resend_dedup
from tidehouse.streaming.reconcile import OutcomeTable
from tidehouse.streaming.routing import start_point_in_time_enrichment
from tidehouse.streaming.topic_archive import TopicArchiver

# File names with a date, an epoch timestamp, a sequence number or no suffix, in ingestion order.
FILE_NAMES = [
    "a-2025-03-03.csv",
    "a-2025-03-04.csv",
    "b 1741000000+x.csv",
    "b 1741000060+x.csv",
    "c-9.csv",
    "c-10.csv",
    "c.csv",
]


def test_csv_lines_are_numbered_by_full_file_name_and_position(spark, tmp_path):
    (tmp_path / "orders-10.csv").write_bytes(b'c,"d\r\ne')
    (tmp_path / "orders-9.csv").write_bytes(b"a\n\n b \n")
    (tmp_path / "orders-11.csv").write_bytes(b"")
    (tmp_path / "orders.csv").write_bytes(b"f")
    assert_rows(
        read_lines(spark, str(tmp_path)),
        enumerate(["a", "", " b ", 'c,"d', "e", "f"], 1),
    )


def test_large_csv_file_preserves_line_order_across_splits(spark, tmp_path):
    lines = [""] * 1_200 + [f"line {i}" for i in range(2_000)]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_lines(spark, f"{tmp_path}/orders.csv")
    assert_rows(df, enumerate(lines, 1))
    assert len(df.inputFiles()) > 10


def test_payment_commands_ingest_arbitrary_file_names_across_restart(spark, tmp_path):
    input_dirs = [tmp_path / "orders", tmp_path / "receipts"]

    def run_cli(command: str, *options: str) -> Path:
        main(
            [
                command,
                *map(str, input_dirs),
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return tmp_path / command

    for batch in (FILE_NAMES[:3], FILE_NAMES[3:]):
        for name in reversed(batch):
            timestamps = [100 * FILE_NAMES.index(name) + second for second in range(10)]
            for input_dir, template in zip(
                input_dirs, ("1,pay,t{0},{0}\n", "t{0},card,{0}\n")
            ):
                input_dir.mkdir(exist_ok=True)
                (input_dir / name).write_text("".join(map(template.format, timestamps)))
        join_dir = run_cli("join-payments", "--checkpoint", f"{tmp_path}/join")
        reconcile_dir = run_cli(
            "reconcile-payments", "--checkpoint", f"{tmp_path}/reconcile"
        )

    pairs = [(seq, seq) for seq in range(1, 71)]
    assert_rows(
        AppendTable(spark, join_dir / "pairs").read().select("pay_seq", "receipt_seq"),
        pairs,
    )
    outcomes_df = OutcomeTable(spark, reconcile_dir / "outcomes").read()
    assert_rows(outcomes_df.select("pay_seq", "receipt_seq"), pairs)
    files_df = (
        LandedFiles(spark, join_dir / "files").deliveries().filter("feed = 'order_log'")
    )
    assert_rows(
        files_df.select("file_name", "first_position"),
        zip(FILE_NAMES, range(1, 71, 10)),
    )
    orders_df = LandedFeed(spark, run_cli("ingest-payments") / "order_log").typed()
    assert [row.seq for row in orders_df.orderBy("ts").collect()] == list(range(1, 71))


def test_file_ingestion_streams_single_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "orders.csv").write_text("1,pay,a,100\nheader\n1,pay,b,90\n")
    (tmp_path / "receipts.csv").write_text("a,card,101")
    tables = LandedFiles(spark, tmp_path / "out")
    files = sorted(map(str, tmp_path.glob("*.csv")))
    start_file_ingestion(*files, tables, tmp_path / "state").awaitTermination()
    assert_rows(
        tables.deliveries().drop("feed"),
        [("orders.csv", 3, 1, 1, 1, 90, 100), ("receipts.csv", 1, 1, 0, 0, 101, 101)],
    )
    rejected_header = ("order_log", 2, "orders.csv", "too_few_fields", "header")
    assert_rows(tables.quarantine.read(), [rejected_header])


def write_export_file(export_dir: Path, *records: tuple) -> None:
    """Write (partition, offset, second, payload) records for topic "raw" to a new Parquet file."""
    export_dir.mkdir(exist_ok=True)
    partitions, offsets, seconds, payloads = zip(*records)
    columns = {
        "topic": ["raw"] * len(records),
        "partition": pa.array(partitions, pa.int32()),
        "offset": offsets,
        "timestamp": [START + timedelta(seconds=second) for second in seconds],
        "value": [json.dumps(payload).encode() for payload in payloads],
    }
    file_index = len(list(export_dir.iterdir()))
    pq.write_table(pa.table(columns), export_dir / f"{file_index}.parquet")
    os.utime(export_dir / f"{file_index}.parquet", (file_index, file_index))


@pytest.mark.parametrize("limit", [None, 1])
def test_archive_order_is_deterministic_across_batch_limits_and_crashes(
    spark, tmp_path, monkeypatch, limit
):
    write_export_file(
        tmp_path / "broker", (0, 900, 2, "b"), (0, 901, 6, "e"), (0, 902, 1, "f")
    )
    write_export_file(
        tmp_path / "broker", (1, 0, 1, "a"), (1, 1, 2, "c"), (1, 2, 4, "d")
    )
    write_export_file(tmp_path / "broker", (1, 3, 6, "h"), (0, 903, 5, "g"))
    archive = FolderTopics(spark, tmp_path / "archive")
    broker = RecordFolder(spark, tmp_path / "broker")
    crash_after_each_commit(monkeypatch)
    for _ in range(15):
        archiver = TopicArchiver(
            broker, {"raw": 2}, "group", archive, tmp_path / "state"
        )
        try:
            archiver.drain(limit)
            break
        except (Crash, StreamingQueryException) as error:
            assert Crash.__name__ in f"{error!r} {error}"
    expected = [(seq, f'"{letter}"') for seq, letter in enumerate("abcdefgh", 1)]
    assert_rows(archive.read().select("seq", "payload"), expected)
    assert_rows(
        archiver.next_offsets(), [("group", "raw", 0, 904), ("group", "raw", 1, 4)]
    )
    assert len(list(tmp_path.glob("archive/batch=*"))) == (4 if limit else 1)


def test_archiving_shuffles_payloads_once_and_copies_them_once(
    spark, tmp_path, monkeypatch
):
    write_export_file(
        tmp_path / "broker", (0, 0, 2, "b"), (0, 1, 1, "c"), (1, 0, 1, "a")
    )
    archive = FolderTopics(spark, tmp_path / "archive")
    broker = RecordFolder(spark, tmp_path / "broker")
    monkeypatch.setattr(ScratchFolder, "remove", lambda _: None)
    written_dfs = capture_writes(monkeypatch)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        TopicArchiver(broker, {"raw": 2}, "group", archive, tmp_path / "state").drain()
        payload_dfs = [
            df for df in written_dfs if "payload" in df.columns and not df.isEmpty()
        ]
        assert count_shuffles_with_column("payload", payload_dfs) == 1
    assert ["seq" in df.columns for df in payload_dfs] == [False, True]
    assert_rows(
        archive.read().select("seq", "payload"), enumerate(['"a"', '"b"', '"c"'], 1)
    )


def test_large_batch_is_archived_in_files_of_bounded_size(spark, tmp_path):
    row_id = F.col("id")
    spark.range(4_000).select(
        F.lit("raw").alias("topic"),
        (row_id % 2).cast("int").alias("partition"),
        F.shiftright(row_id, 1).alias("offset"),
        F.timestamp_seconds(row_id).alias("timestamp"),
        F.rpad(row_id.cast("string"), 60_000, "x").cast("binary").alias("value"),
    ).write.parquet(f"{tmp_path}/broker")
    archive = FolderTopics(spark, tmp_path / "archive")
    broker = RecordFolder(spark, tmp_path / "broker")
    TopicArchiver(broker, {"raw": 2}, "group", archive, tmp_path / "state").drain()
    sizes_df = (
        archive.read()
        .groupBy(F.input_file_name())
        .agg(F.sum(F.octet_length("payload")))
    )
    assert max(size for _, size in sizes_df.collect()) < 48 << 20
    expected = [(i + 1, i % 2, i // 2) for i in range(4_000)]
    assert_rows(archive.read().select("seq", "partition_id", "msg_offset"), expected)


def test_replay_order_handles_offset_gaps_and_clock_skew(spark, tmp_path):
    rng, partitions, timestamped_records = Random(5), [], []
    for partition, (count, max_gap) in enumerate([(300, 1), (200, 700), (90, 50_000)]):
        offsets = list(accumulate(rng.randint(1, max_gap) for _ in range(count)))
        seconds = [i // 3 + rng.randint(-9, 9) for i in range(count)]
        if partition == 0:
            seconds[120] = 10**6
        records = [(partition, *fields, "m") for fields in zip(offsets, seconds)]
        partitions.append(records)
        timestamped_records += zip(accumulate(seconds, max), records)
    for batch_slice in (slice(70), slice(70, 150), slice(150, None)):
        records = [record for records in partitions for record in records[batch_slice]]
        write_export_file(tmp_path / "broker", *rng.sample(records, len(records)))
    archive = FolderTopics(spark, tmp_path / "archive")
    broker = RecordFolder(spark, tmp_path / "broker")
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        TopicArchiver(broker, {"raw": 3}, "group", archive, tmp_path / "state").drain(1)
    expected = [
        (seq, *record[:2])
        for seq, (_, record) in enumerate(sorted(timestamped_records), 1)
    ]
    assert_rows(archive.read().select("seq", "partition_id", "msg_offset"), expected)


def test_later_message_on_lower_offset_partition_keeps_arrival_order(spark, tmp_path):
    def make_price_update(price: str) -> dict:
        return change("sku_info", "update", id=1, price=price)

    def make_order_line(detail_id: int) -> dict:
        return change("order_detail", "insert", id=detail_id, sku_id=1)

    first_visit = log("d", "1")
    next_day_visit = log("d", "1", START_MS + DAY_MS)
    batches = [
        [
            (0, 5_000, 1, first_visit),
            (0, 5_001, 2, make_price_update("5")),
            (1, 0, 3, make_order_line(1)),
        ],
        [
            (0, 5_002, 4, make_order_line(2)),
            (1, 1, 5, make_price_update("6")),
            (1, 2, 6, first_visit),
            (1, 3, 7, next_day_visit),
        ],
    ]
    archive, deduped = (
        FolderTopics(spark, tmp_path / name) for name in ("archive", "distinct")
    )
    store = DimensionStore(spark, tmp_path / "dim")
    enriched = AppendTable(spark, tmp_path / "lines")
    store.create("dim_sku", ["id", "price"], "id")
    rules = history(spark, [rule("sku_info", "update", "hbase", "dim_sku", "id,price")])
    for records in batches:
        write_export_file(tmp_path / "broker", *records)
        path_args = ["--output", str(tmp_path), "--checkpoint", f"{tmp_path}/split"]
        broker_args = ["--records", f"{tmp_path}/broker", "--partitions", "2"]
        main(["split-logs", "raw", *broker_args, *path_args])
        raw_stream = archive.stream("raw")
        start_resend_dedup(raw_stream, deduped, tmp_path / "dedup").awaitTermination()
        start_point_in_time_enrichment(
            raw_stream,
            lambda: rules,
            store,
            enriched,
            tmp_path / "state",
            fields=["price"],
        ).awaitTermination()

    logs_df = parse_logs(FolderTopics(spark, tmp_path / "topics").read()).orderBy("seq")
    assert collect_tuples(logs_df.select("is_new")) == [("1",), ("1",), ("0",)]
    assert_rows(
        deduped.read().select("payload"),
        zip(map(json.dumps, (first_visit, next_day_visit))),
    )
    assert_rows(enriched.read().select("record_id", "price"), [("1", "5"), ("2", "5")])
