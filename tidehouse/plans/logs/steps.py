"""Individual log cleaning steps as batch queries, for ad hoc use and debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.operators.logs import (
    get_first_visit_days,
    is_flagged_new,
    repair_flags,
    repaired_message,
    with_messages,
)
from tidehouse.plans.inputs import read_logs
from tidehouse.sources.archive import stream_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.scratch import scratch_path
from tidehouse.streaming.topic_tables import start_topic_sink

RAW_TOPIC = "ods_app_log"


def _repair_logs(logs: DataFrame) -> DataFrame:
    return repair_flags(logs, get_first_visit_days(logs.filter(is_flagged_new())))


def _read_repaired_messages(
    spark: SparkSession, data_dir: str, starts: bool
) -> DataFrame:
    logs = _repair_logs(with_messages(read_logs(spark, data_dir))).filter(
        F.col("is_start") == starts
    )
    return logs.select("seq", repaired_message().alias("message"))


def new_visitor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid log with its repaired new-visitor flag and whether the flag was cleared."""
    return _repair_logs(read_logs(spark, data_dir)).select(
        "seq", "mid", "day", "is_new", "cleared"
    )


def start_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full app launch messages with repaired new-visitor flags."""
    return _read_repaired_messages(spark, data_dir, starts=True)


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full non-launch messages with repaired new-visitor flags."""
    return _read_repaired_messages(spark, data_dir, starts=False)


def display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per valid display, enriched with its page id."""
    return (
        with_messages(read_logs(spark, data_dir))
        .select("seq", F.posexplode_outer("display_messages").alias("index", "display"))
        .filter(F.col("display").isNotNull() & F.col("display.reason").isNull())
        .select(
            "seq",
            (F.col("index") + 1).alias("pos"),
            F.col("display.payload").alias("message"),
        )
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived logs unchanged to a single topic, to bootstrap a consumer."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    messages = stream_table(spark, data_dir, "app_logs")
    start_topic_sink(
        messages, topics, RAW_TOPIC, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return topics.read().select("topic", "seq", "payload")
