"""Streaming jobs that clean the raw behaviour topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.aggregates import last_non_null
from tidehouse.functions.texts import digest
from tidehouse.operators.logs import (
    first_claim_day,
    get_first_visit_days,
    is_flagged_new,
    log_rejects,
    parse_logs,
    repair_split_logs,
    split_logs,
    parse_valid_logs,
    with_messages,
)
from tidehouse.operators.rejects import accepted, raw_if_rejected
from tidehouse.session import run_concurrently
from tidehouse.sources.topics import Topics
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import KeyedTable
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.runner import (
    share_via_shuffle,
    track_min_seq_per_key,
    start_multi_stream_job,
)

DISTINCT_TOPIC = "ods_distinct_log"


def start_log_split(
    messages: DataFrame,
    topics: Topics,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    zone: str = "UTC",
    interval: str | None = None,
) -> StreamingQuery:
    """Repair new-visitor flags and publish the start, page and display topics.

    Each device's first-visit day, in time zone `zone`, stays in the state store indefinitely.
    Invalid logs and displays that can't be published go to `quarantine`.
    """

    def process_batch(
        batch: Batch, claims: DataFrame, others: DataFrame, devices: DataFrame
    ) -> None:
        routed_logs = split_logs(repair_split_logs(claims, accepted(others), devices))
        run_concurrently(
            claims.sparkSession,
            lambda: topics.publish(accepted(routed_logs), batch),
            lambda: quarantine.append(log_rejects(claims.union(others)), batch),
        )

    logs = share_via_shuffle(
        with_messages(parse_logs(messages, zone)).select(
            *(
                "seq",
                "mid",
                "is_new",
                "day",
                "is_start",
                "message",
                "display_messages",
                "reason",
            ),
            raw_if_rejected("payload"),
        )
    )
    is_valid_and_flagged_new = is_flagged_new() & F.col("reason").isNull()
    claims = logs.filter(is_valid_and_flagged_new)
    others = logs.filter(~is_valid_and_flagged_new)
    devices = get_first_visit_days(claims)
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        claims=claims,
        others=others,
        devices=devices,
    )


def start_resend_dedup(
    messages: DataFrame,
    topics: Topics,
    checkpoint: str,
    *,
    topic: str = DISTINCT_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate valid logs and publish the first occurrence of each unchanged.

    The state store holds one digest per distinct log.
    """

    def process_batch(batch: Batch, copies: DataFrame, firsts: DataFrame) -> None:
        deduplicated = parse_valid_logs(copies.join(firsts, "seq", "left_semi"))
        topics.publish(
            deduplicated.select(F.lit(topic).alias("topic"), "seq", "payload"), batch
        )

    raw_logs = messages.select("seq", "payload")
    first_seqs = track_min_seq_per_key(
        raw_logs.withColumn("digest", digest("payload")), "digest"
    ).select("seq")
    return start_multi_stream_job(
        process_batch, checkpoint, interval, copies=raw_logs, firsts=first_seqs
    )


def summarise_devices(logs: DataFrame) -> DataFrame:
    """Aggregate each device's first-visit day, activity, and latest user ID and version."""
    return logs.groupBy("mid").agg(
        first_claim_day().alias("first_claim_day"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("logs"),
        last_non_null("uid").alias("last_uid"),
        last_non_null("version").alias("last_version"),
    )


def start_device_registry(
    messages: DataFrame,
    registry: KeyedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert device summaries into `registry` by `mid`. A batch writes only affected devices."""

    def process_batch(batch: Batch, devices: DataFrame) -> None:
        registry.upsert(devices, batch)

    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        devices=summarise_devices(parse_valid_logs(messages)),
    )
