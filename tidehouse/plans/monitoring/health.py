"""Raw feed monitoring: a streaming SQL table, hourly health metrics and anomaly alerts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.functions.texts import digest
from tidehouse.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    slot_start,
    window_start,
)
from tidehouse.models.anomalies import (
    select_alerts,
    score_rate,
    score_volume,
    fill_missing_hours,
)
from tidehouse.operators.changes import CHANGE_FEED
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.payments import ORDER_FEED, payment_events
from tidehouse.operators.reconcile import reconcile
from tidehouse.operators.sequences import greatest_before, least_after, with_running
from tidehouse.plans.inputs import read_deliveries, read_payment_lines
from tidehouse.session import run_concurrently
from tidehouse.sources.archive import stream_table
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.streaming.topic_tables import (
    subscribe_from_latest,
    register_topic_table,
    start_table_sink,
)

LATE_LAG_MS = MINUTE_MS
SUBSCRIBED_AT = datetime(2025, 3, 10, tzinfo=timezone.utc)
CHANGE_TOPIC_SCHEMA = {
    "db_name": ("database", "text"),
    "source_table": ("table", "text"),
    "change_type": ("type", "text"),
    "ts": ("ts", "seconds"),
    "record_id": ("data.id", "text"),
}
ARRIVING_CHANGES_SQL = """
SELECT seq, db_name, source_table, change_type, timestamp_seconds(ts) AS commit_time, record_id
FROM change_topic
"""


def json_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the change topic as a SQL table and query messages arriving after subscription."""
    work_dir = scratch_path(spark)
    checkpoint = f"{work_dir}/checkpoint"
    messages = subscribe_from_latest(
        stream_table(spark, data_dir, CHANGE_FEED), checkpoint, SUBSCRIBED_AT
    )
    register_topic_table(messages, "change_topic", CHANGE_TOPIC_SCHEMA)
    changes = spark.sql(ARRIVING_CHANGES_SQL)
    start_table_sink(changes, f"{work_dir}/result", checkpoint).awaitTermination()
    return spark.read.schema(changes.schema).parquet(f"{work_dir}/result")


def topic_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, invalid messages, duplicates and lag per raw topic and arrival hour."""
    messages = materialize(
        read_deliveries(spark, data_dir).select(
            *("feed", "seq", "valid", "lag_ms"),
            window_start(F.col("arrival_ms"), HOUR_MS).alias("hour_start"),
            F.octet_length("payload").alias("bytes"),
            digest("payload").alias("digest"),
        )
    )
    group_keys = ["feed", "hour_start"]
    lag = F.col("lag_ms")
    unique_counts = (
        messages.filter("valid")
        .groupBy("feed", "digest")
        .agg(F.min_by("hour_start", "seq").alias("hour_start"))
        .groupBy(group_keys)
        .agg(F.count("*").alias("originals"))
    )
    metrics = messages.groupBy(group_keys).agg(
        F.count("*").alias("messages"),
        total("bytes").alias("payload_bytes"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(lag > LATE_LAG_MS).alias("late"),
        F.count_if(lag < 0).alias("ahead"),
        F.max(lag).alias("max_lag_ms"),
    )
    duplicate_count = (
        F.col("messages") - F.col("invalid") - F.coalesce("originals", F.lit(0))
    )
    return metrics.join(unique_counts, group_keys, "left").select(
        *group_keys,
        *("messages", "payload_bytes", "invalid"),
        duplicate_count.alias("resent"),
        *("late", "ahead", "max_lag_ms"),
    )


def _hourly_messages(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(
        "feed", slot_start(F.col("arrival_ms"), HOUR_MS).alias("hour")
    ).agg(F.count("*").alias("messages"), F.count_if(~F.col("valid")).alias("rejects"))


def _hourly_lines(lines: DataFrame) -> DataFrame:
    """Count lines and rejects per feed and event-time hour, since file lines have no arrival time.

    Missing timestamps are forward-filled, or back-filled if no earlier line has one.
    """
    seq_and_ts = F.when(F.col("ts").isNotNull(), F.struct("seq", "ts"))
    with_adjacent_ts = with_running(
        lines.select("feed", "seq", "ts", "reason"),
        ["feed"],
        ["seq"],
        previous=greatest_before(seq_and_ts),
        next=least_after(seq_and_ts),
    )
    hour = slot_start(F.coalesce("ts", "previous.ts", "next.ts") * SECOND_MS, HOUR_MS)
    counts = with_adjacent_ts.groupBy("feed", hour.alias("hour")).agg(
        F.count("*").alias("messages"), F.count("reason").alias("rejects")
    )
    return counts.dropna(subset="hour")


def _hourly_payments(lines: DataFrame) -> DataFrame:
    hour = slot_start(F.col("pay_ts") * SECOND_MS, HOUR_MS)
    return (
        reconcile(payment_events(lines))
        .dropna(subset="pay_ts")
        .groupBy(F.lit(ORDER_FEED).alias("feed"), hour.alias("hour"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("status") == "unmatched_pay").alias("unmatched"),
        )
    )


def feed_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly anomalies in each feed's volume, reject rate and unmatched-payment rate.

    `score` is a robust z-score; the alert threshold is 4.
    """
    lines = read_payment_lines(spark, data_dir)
    partial_counts = run_concurrently(
        spark,
        lambda: materialize(_hourly_messages(read_deliveries(spark, data_dir))),
        lambda: materialize(_hourly_lines(lines)),
        lambda: materialize(_hourly_payments(lines)),
    )
    counts = union_by_name(*partial_counts)
    hourly_counts = counts.groupBy("feed", "hour").agg(
        *(total(name).alias(name) for name in counts.columns[2:])
    )
    filled_counts = materialize(fill_missing_hours(hourly_counts))
    return select_alerts(
        union_by_name(
            score_volume(filled_counts, "messages"),
            score_rate(filled_counts, "reject_rate", "rejects", "messages"),
            score_rate(
                filled_counts, "unmatched_payment_rate", "unmatched", "payments"
            ),
        )
    )
