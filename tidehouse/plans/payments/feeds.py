"""Order and receipt feeds: ingestion, late data and provider outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.jobs.ingest import ingest_payments
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.payments import (
    ORDER_FEED,
    RECEIPT_FEED,
    parse_receipts,
    payment_events,
)
from tidehouse.operators.sequences import greatest_before, top_per_key, with_running
from tidehouse.plans.inputs import stream_payment_feeds
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.payments import start_late_lines

MAX_GAPS_PER_CHANNEL = 10
BACKLOG_S = 120


def payment_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds into typed and quarantine tables, and return each line with its status."""
    orders, receipts = (
        read_table(spark, data_dir, feed) for feed in (ORDER_FEED, RECEIPT_FEED)
    )
    landed = ingest_payments(orders, receipts, scratch_path(spark))
    lines = [
        table.everything().withColumn("feed", F.lit(feed))
        for feed, table in landed.items()
    ]
    return union_by_name(*lines).select(
        "feed",
        "seq",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        *("user_id", "action", "tx_id", "channel", "event_time"),
    )


def late_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return lines more than 1 s behind their feed's maximum event time."""
    work_dir = scratch_path(spark)
    late_lines = AppendTable(spark, f"{work_dir}/late")
    feeds = stream_payment_feeds(spark, data_dir)
    start_late_lines(*feeds, late_lines, f"{work_dir}/checkpoint").awaitTermination()
    return late_lines.read()


def channel_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's ten longest gaps between receipts, with the backlog after each gap."""
    receipts = payment_events(parse_receipts(read_table(spark, data_dir, RECEIPT_FEED)))
    counts_per_second = materialize(
        receipts.dropna(subset="channel").groupBy("channel", "ts").count()
    )
    gaps = (
        with_running(
            counts_per_second,
            ["channel"],
            ["ts"],
            start_ts=greatest_before(F.col("ts")),
        )
        .dropna(subset="start_ts")
        .select("channel", "start_ts", F.col("ts").alias("end_ts"))
        .withColumn("silent_s", F.col("end_ts") - F.col("start_ts"))
    )
    return (
        top_per_key(
            gaps, ["channel"], [F.desc("silent_s"), "start_ts"], MAX_GAPS_PER_CHANNEL
        )
        .withColumn("ts", F.explode(F.sequence("end_ts", F.col("end_ts") + BACKLOG_S)))
        .join(counts_per_second, ["channel", "ts"])
        .groupBy("channel", "place", "start_ts", "end_ts", "silent_s")
        .agg(F.sum("count").alias("backlog"))
    )
