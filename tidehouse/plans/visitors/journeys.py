"""User journey queries: sessions, bounces, page transitions and the checkout funnel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidehouse.functions.texts import digest
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.logs import SESSION_GAP_MS
from tidehouse.operators.sequences import least_after, with_running
from tidehouse.plans.inputs import REPLAY_PERIOD_MS, read_views
from tidehouse.sources.archive import stream_table
from tidehouse.storage.keyed import DatedTable
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.streaming.timeouts import TimeoutTable, start_bounces
from tidehouse.streaming.traffic import SESSION_KEY, start_sessions

FUNNEL_STEPS = ("detail", "cart", "checkout", "confirm")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the page view stream with a 30-minute inactivity timeout."""
    work_dir = scratch_path(spark)
    sessions = DatedTable(
        spark, f"{work_dir}/sessions", SESSION_KEY, period_ms=REPLAY_PERIOD_MS
    )
    messages = stream_table(spark, data_dir, "app_logs")
    start_sessions(messages, sessions, f"{work_dir}/checkpoint").awaitTermination()
    return sessions.read().select(
        *("mid", "start_ts", "end_ts", "page_views"),
        F.col("entry.page_id").alias("entry_page"),
        F.col("exit.page_id").alias("exit_page"),
        "stay_ms",
    )


def visitor_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bounces in the page view stream: landings with no further view within ten seconds."""
    work_dir = scratch_path(spark)
    bounces = TimeoutTable(spark, f"{work_dir}/bounces", REPLAY_PERIOD_MS)
    messages = stream_table(spark, data_dir, "app_logs")
    start_bounces(messages, bounces, f"{work_dir}/checkpoint").awaitTermination()
    return bounces.expired().drop("deadline_ts")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page-to-page transitions. A null `to_page` marks a session exit."""
    views = (
        read_views(spark, data_dir)
        .groupBy("mid", "ts", "page_id", digest("payload").alias("digest"))
        .agg(F.min("seq").alias("seq"))
        .drop("digest")
    )
    next_view = least_after(F.struct("ts", "seq", "page_id"))
    gap_ms = F.col("next.ts") - F.col("ts")
    is_same_session = gap_ms <= SESSION_GAP_MS
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    return (
        with_running(views, ["mid"], ["ts", "seq"], next=next_view)
        .groupBy(
            F.col("page_id").alias("from_page"),
            F.when(is_same_session, F.col("next.page_id")).alias("to_page"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("mid").alias("devices"),
            F.avg(F.when(is_same_session, gap_ms)).alias("mean_gap_ms"),
        )
        .select(
            "from_page",
            "to_page",
            "moves",
            "devices",
            share.alias("share"),
            "mean_gap_ms",
        )
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step: product page, cart, checkout and confirmation.

    Greedily matching each step at its earliest valid time finds an ordered path whenever one
    exists, so each step needs only a minimum timestamp per device and day, not sorted views.
    """
    visit_keys = ["mid", "day"]
    page = F.col("page_id")
    views = materialize(
        read_views(spark, data_dir)
        .filter(page.isin(*FUNNEL_STEPS))
        .select(*visit_keys, "page_id", "ts")
    )
    step_dfs = []
    for step in FUNNEL_STEPS:
        step_views = views.filter(page == step)
        if step_dfs:
            step_views = skew_join(
                step_views, step_dfs[-1].drop("page_id"), visit_keys, "inner"
            )
            step_views = step_views.filter(F.col("ts") > F.col("reached_ts"))
        step_dfs.append(
            step_views.groupBy(*visit_keys, "page_id").agg(
                F.min("ts").alias("reached_ts")
            )
        )
    return (
        union_by_name(*step_dfs)
        .groupBy("day")
        .agg(
            *(
                F.count(F.when(page == step, F.col("reached_ts"))).alias(
                    f"{step}_devices"
                )
                for step in FUNNEL_STEPS
            )
        )
        .withColumn("conversion", F.col("confirm_devices") / F.col("detail_devices"))
    )
