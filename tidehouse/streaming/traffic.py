"""Streaming jobs over page views. None of them drops late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidehouse.functions.aggregates import total
from tidehouse.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    slot_start,
    window_start,
)
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.logs import (
    SESSION_GAP_MS,
    detail_views,
    get_first_visit_days,
    is_flagged_new,
    is_page_view,
    page_views,
    repair_flags,
    parse_valid_logs,
)
from tidehouse.operators.sequences import top_per_key, merge_intervals
from tidehouse.sources.topics import Topics
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import DatedTable, KeyedTable, diff_rows
from tidehouse.storage.scratch import materialize
from tidehouse.streaming.runner import (
    share_via_shuffle,
    track_min_seq_per_key,
    start_multi_stream_job,
)

VISIT_TOPIC = "dwm_unique_visit"
VISIT_SCHEMA = "mid string, day date, seq bigint, ts bigint, page_id string, channel string, is_new string"
SESSION_KEY = ("mid", "start_ts")
TRAFFIC_KEY = ("window_start", "channel", "is_new")
TRENDING_KEY = ("window_start", "place")


def start_daily_visitors(
    messages: DataFrame,
    topics: Topics,
    checkpoint: str,
    *,
    topic: str = VISIT_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the first-arriving page view per device and day as JSON matching `VISIT_SCHEMA`."""

    def process_batch(
        batch: Batch, views: DataFrame, firsts: DataFrame, devices: DataFrame
    ) -> None:
        visits = repair_flags(views.join(firsts, "seq", "left_semi"), devices)
        payload = F.to_json(F.struct(*views.columns)).alias("payload")
        topics.publish(
            visits.select(F.lit(topic).alias("topic"), "seq", payload), batch
        )

    visit_columns = StructType.fromDDL(VISIT_SCHEMA).names
    logs = share_via_shuffle(
        parse_valid_logs(messages).select(*visit_columns, "is_start")
    )
    views = logs.filter(is_page_view()).select(visit_columns)
    first_seqs = track_min_seq_per_key(views, "mid", "day")
    first_visit_days = get_first_visit_days(logs.filter(is_flagged_new()))
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        views=views,
        firsts=first_seqs,
        devices=first_visit_days,
    )


def _aggregate_partial_sessions(
    partial_sessions: DataFrame, group_column: str
) -> DataFrame:
    aggregated = partial_sessions.groupBy("mid", group_column).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("page_views").alias("page_views"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        total("stay_ms").alias("stay_ms"),
    )
    return aggregated.drop(group_column)


def build_partial_sessions(views: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate views by device and time bucket; a bucket is too short to hold two sessions."""
    view_struct = F.struct("ts", "seq", "page_id")
    session_columns = {
        "start_ts": F.col("ts"),
        "end_ts": F.col("ts"),
        "page_views": F.lit(1),
        "entry": view_struct,
        "exit": view_struct,
        "slot": slot_start(F.col("ts"), gap_ms),
    }
    return _aggregate_partial_sessions(views.withColumns(session_columns), "slot")


def merge_sessions(
    partial_sessions: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge each device's partial and existing sessions that are at most `gap_ms` apart.

    `entry` and `exit` are structs holding the session's first and last page views.
    """
    return _aggregate_partial_sessions(
        merge_intervals(partial_sessions, "mid", gap_ms), "chain_start"
    )


def start_sessions(
    messages: DataFrame,
    sessions_table: DatedTable,
    checkpoint: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize page views into a table keyed by `SESSION_KEY`, including open sessions.

    A late-arriving view may extend or merge existing sessions.
    """

    def process_batch(batch: Batch, views: DataFrame) -> None:
        partial_sessions = build_partial_sessions(views, gap_ms)
        event_time = F.col("ts")
        sessions_table.create(partial_sessions.schema)
        existing = materialize(
            sessions_table.near(
                views, ["mid"], event_time - gap_ms, event_time + gap_ms
            )
        )
        merged = merge_sessions(partial_sessions.unionByName(existing), gap_ms)
        sessions_table.revise(
            diff_rows(existing, merged), F.col("start_ts"), F.col("end_ts"), batch
        )

    views = page_views(messages).select("mid", "ts", "seq", "page_id", "stay_ms")
    return start_multi_stream_job(process_batch, checkpoint, interval, views=views)


def start_traffic_windows(
    messages: DataFrame,
    metrics_table: KeyedTable,
    checkpoint: str,
    *,
    width_ms: int = 10 * MINUTE_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain traffic metrics per `TRAFFIC_KEY`, incrementally updating the affected windows.

    Distinct device counts are exact: only a device's first view in each group increments the count.
    Views flagged as new and views flagged "0" are tracked together, because `repair_flags` merges
    them on every day except the device's first. `width_ms` must divide a day evenly.
    """
    if DAY_MS % width_ms:
        raise ValueError(f"windows of {width_ms} ms would span midnight")

    def process_batch(
        batch: Batch, views: DataFrame, firsts: DataFrame, devices: DataFrame
    ) -> None:
        first_view_candidates = firsts.select(
            F.explode(F.array_compact(F.array("claim_seq", "other_seq"))).alias("seq"),
            F.least("claim_seq", "other_seq").alias("earliest_seq"),
        )
        is_first_day_candidate = F.col("earliest_seq").isNotNull() & (
            F.col("day") == F.col("first_day")
        )
        is_first_device_view = is_first_day_candidate | (
            F.col("seq") == F.col("earliest_seq")
        )
        batch_metrics = materialize(
            repair_flags(views, devices)
            .join(first_view_candidates, "seq", "left")
            .groupBy(*TRAFFIC_KEY)
            .agg(
                F.count("*").alias("page_views"),
                F.count_if("landing").alias("landings"),
                F.count_if(is_first_device_view).alias("devices"),
                total("stay_ms").alias("stay_ms"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_metrics.columns
            if name not in TRAFFIC_KEY
        ]
        metrics_table.upsert(
            metrics_table.plus_matching(batch_metrics)
            .groupBy(*TRAFFIC_KEY)
            .agg(*sum_exprs),
            batch,
        )

    logs = share_via_shuffle(
        parse_valid_logs(messages).select(
            *("seq", "mid", "day", "channel", "is_new", "stay_ms"),
            window_start(F.col("ts"), width_ms).alias("window_start"),
            F.col("last_page_id").isNull().alias("landing"),
            is_page_view().alias("is_view"),
        )
    )
    views = logs.filter("is_view")
    normalized_flag = (
        F.when(is_flagged_new(), "0").otherwise(F.col("is_new")).alias("flag")
    )
    first_seqs = views.groupBy("window_start", "channel", "mid", normalized_flag).agg(
        F.min(F.when(is_flagged_new(), F.col("seq"))).alias("claim_seq"),
        F.min(F.when(~is_flagged_new(), F.col("seq"))).alias("other_seq"),
    )
    first_visit_days = get_first_visit_days(logs)
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        views=views,
        firsts=first_seqs,
        devices=first_visit_days,
    )


def start_trending(
    messages: DataFrame,
    rankings_table: KeyedTable,
    checkpoint: str,
    *,
    places: int = 5,
    width_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each sliding window's top products by distinct devices, keyed by `TRENDING_KEY`.

    Counts never decrease, so only a window's previous top products and those updated by the batch
    need to be re-ranked.
    """
    product_key = ["window_start", "sku_id"]
    counts_table = KeyedTable(
        messages.sparkSession, f"{checkpoint}/tallies", product_key, ["window_start"]
    )

    def process_batch(batch: Batch, views: DataFrame, firsts: DataFrame) -> None:
        batch_counts = materialize(
            views.join(
                firsts.withColumn("first", F.lit(1)), ["window_start", "seq"], "left"
            )
            .groupBy(product_key)
            .agg(F.count("first").alias("devices"), F.count("*").alias("views"))
        )
        updated_counts = materialize(
            counts_table.plus_matching(batch_counts)
            .groupBy(product_key)
            .agg(F.sum("devices").alias("devices"), F.sum("views").alias("views"))
        )
        candidates = updated_counts
        if rankings_table.exists():
            previous_top = rankings_table.matching(updated_counts, ["window_start"])
            candidates = union_by_name(
                updated_counts,
                previous_top.join(updated_counts, product_key, "left_anti").drop(
                    "place"
                ),
            )
        sort_order = [F.desc("devices"), "sku_id"]
        rankings_table.upsert(
            top_per_key(candidates, ["window_start"], sort_order, places), batch
        )
        counts_table.upsert(updated_counts, batch)

    window = F.window(
        F.timestamp_millis("ts"), f"{width_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    views = share_via_shuffle(
        detail_views(messages).select("seq", "mid", "ts", "item")
    ).select(
        window["start"].alias("window_start"),
        F.col("item").alias("sku_id"),
        "mid",
        "seq",
    )
    first_seqs = track_min_seq_per_key(views, *product_key, "mid").select(
        "window_start", "seq"
    )
    return start_multi_stream_job(
        process_batch, checkpoint, interval, views=views.drop("mid"), firsts=first_seqs
    )
