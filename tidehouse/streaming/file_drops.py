"""Streaming ingestion of order and receipt files from drop folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.operators.payments import (
    MAX_OUT_OF_ORDER_S,
    FEEDS,
    ORDER_FEED,
    RECEIPT_FEED,
    parse_feeds,
    with_watermark,
)
from tidehouse.session import run_concurrently
from tidehouse.sources.archive import LINE_SCHEMA
from tidehouse.sources.csv_files import number_lines, watch_files
from tidehouse.storage.journal import Batch, Journal
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.runner import start_single_pass

_LEDGER_SCHEMA = (
    "feed string, file_name string, line_count long, first_position long, invalid_lines long, "
    "late_lines long, min_ts long, max_ts long"
)


class LandedFiles:
    """Output tables: ingested `lines`, a `quarantine` of invalid lines and a per-file `ledger`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = AppendTable(spark, f"{path}/lines", ["feed"])
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self.ledger = AppendTable(spark, f"{path}/ledger")

    def deliveries(self) -> DataFrame:
        """Return the ledger, which is empty until the first file is ingested."""
        if self.ledger.folder.exists():
            return self.ledger.read()
        return self.spark.createDataFrame([], _LEDGER_SCHEMA)

    def streams(self) -> list[DataFrame]:
        """Return the order and receipt line streams in the format the payment jobs expect."""
        return [self.lines.stream(LINE_SCHEMA, f"feed={feed}") for feed in FEEDS]


def _summarise_files(
    lines: DataFrame, max_out_of_order_s: int, max_ts_by_feed: Mapping[str, int]
) -> DataFrame:
    lines = lines.select("feed", "file_name", "seq", "valid", "ts")
    flagged_lines = with_watermark(
        lines, max_out_of_order_s, max_ts_by_feed
    ).unionByName(lines.filter("not valid").drop("ts"), allowMissingColumns=True)
    return flagged_lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("line_count"),
        F.min("seq").alias("first_position"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.count_if("late").alias("late_lines"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def start_file_ingestion(
    orders_path: str,
    receipts_path: str,
    tables: LandedFiles,
    checkpoint: str,
    *,
    options: Mapping[str, str] | None = None,
    max_out_of_order_s: int = MAX_OUT_OF_ORDER_S,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest every file of both feeds exactly once, with each line's feed offset as `seq`.

    Each path may be a folder or a file, and `options` are passed to Spark's file source. Files that
    arrive together are processed in file name order, and offsets continue from the previous batch.
    The ledger has one row per non-empty file.
    """
    spark = tables.spark
    progress = Journal(spark, f"{checkpoint}/progress")

    def process_batch(files: DataFrame, batch: Batch) -> None:
        if progress.has_applied(batch):
            return
        offsets, max_ts_by_feed = (
            dict(progress.state().get(name, {})) for name in ("taken", "reached")
        )
        numbered, seq = number_lines(files), F.col("seq")
        feeds = (
            numbered.filter(F.col("feed") == feed).withColumn(
                "seq", seq + offsets.get(feed, 0)
            )
            for feed in FEEDS
        )
        lines = materialize(parse_feeds(*feeds))
        source_columns = ["feed", "seq", "file_name"]
        invalid = lines.filter("not valid").select(
            *source_columns, "reason", F.col("line").alias("raw")
        )
        high_water_marks, *_ = run_concurrently(
            spark,
            lines.groupBy("feed")
            .agg(F.max("seq"), F.max(F.when(lines.valid, lines.ts)))
            .collect,
            lambda: tables.lines.append(lines.select(*source_columns, "line"), batch),
            lambda: tables.quarantine.append(invalid, batch),
            lambda: tables.ledger.append(
                _summarise_files(lines, max_out_of_order_s, max_ts_by_feed), batch
            ),
        )
        for feed, last_seq, max_ts in high_water_marks:
            offsets[feed], max_ts_by_feed[feed] = last_seq, max(
                max_ts or 0, max_ts_by_feed.get(feed, 0)
            )
        progress.commit({"taken": offsets, "reached": max_ts_by_feed}, batch)

    files = watch_files(spark, orders_path, ORDER_FEED, **options or {}).union(
        watch_files(spark, receipts_path, RECEIPT_FEED, **options or {})
    )
    return start_single_pass(process_batch, checkpoint, interval, files)
