"""Jobs that turn raw behaviour logs into clean topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import text
from tidehouse.jobs.backfill import DetailTables, backfill_logs
from tidehouse.jobs.ingest import LandedFeed, ingest_logs
from tidehouse.operators.logs import DISPLAY_TOPIC, is_flagged_new, parse_logs
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.keyed import KeyedTable
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.logs import (
    start_device_registry,
    start_log_split,
    start_resend_dedup,
)

SHOP_ZONE = "Asia/Shanghai"


def log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logs to the start, page and display topics and return one row per published message."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    quarantine = AppendTable(spark, f"{work_dir}/quarantine")
    messages = stream_table(spark, data_dir, "app_logs")
    start_log_split(
        messages, topics, quarantine, f"{work_dir}/checkpoint"
    ).awaitTermination()
    is_display = F.col("topic") == DISPLAY_TOPIC
    return parse_logs(topics.read()).select(
        *("topic", "seq", "pos", "mid", "is_new", "ts"),
        F.when(is_display, text("page_id"))
        .otherwise(F.col("page_id"))
        .alias("page_id"),
        F.when(is_display, text("item")).otherwise(F.col("item")).alias("item"),
        F.col("payload").alias("message"),
    )


def log_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three detail tables by the shop's local date and summarise per table and day."""
    work_dir = scratch_path(spark)
    details = DetailTables(spark, f"{work_dir}/details")
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")
    backfill_logs(
        read_table(spark, data_dir, "app_logs"), details, quarantine, zone=SHOP_ZONE
    )
    return (
        details.read()
        .groupBy("detail_table", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("mid").alias("devices"),
            F.count_if(is_flagged_new()).alias("new_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logs into a typed table, quarantine invalid ones, and return each with its status."""
    landed = LandedFeed(spark, scratch_path(spark))
    ingest_logs(read_table(spark, data_dir, "app_logs"), landed)
    log_type = F.when(F.col("is_start"), "start").otherwise("page")
    display_count = F.coalesce(F.array_size("displays"), F.lit(0))
    return landed.everything().select(
        "seq",
        F.coalesce("reason", log_type).alias("status"),
        *("mid", "uid", "is_new", "ts", "page_id"),
        F.when(F.col("reason").isNull(), display_count).alias("display_count"),
        "extra_keys",
    )


def log_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries in the log stream and return one row per distinct log."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    messages = stream_table(spark, data_dir, "app_logs")
    start_resend_dedup(messages, topics, f"{work_dir}/checkpoint").awaitTermination()
    return parse_logs(topics.read()).select("seq", "mid", "ts")


def device_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log stream into the device registry and return one row per device."""
    work_dir = scratch_path(spark)
    registry = KeyedTable(spark, f"{work_dir}/devices", ["mid"])
    messages = stream_table(spark, data_dir, "app_logs")
    start_device_registry(
        messages, registry, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return registry.read()
