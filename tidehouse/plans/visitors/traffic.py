"""Traffic queries: unique visitors, impressions, click-through, trending products and searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import prefilter_by_keywords
from tidehouse.operators.logs import (
    impressions_with_clicks,
    is_page_view,
    page_views,
    repaired_flag,
    with_first_day,
)
from tidehouse.plans.inputs import read_logs, read_views
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.keyed import KeyedTable
from tidehouse.storage.scratch import scratch_path
from tidehouse.streaming.traffic import (
    TRAFFIC_KEY,
    TRENDING_KEY,
    VISIT_SCHEMA,
    start_daily_visitors,
    start_traffic_windows,
    start_trending,
)

# Space, tab, line feed, carriage return and ideographic space.
TERM_SEPARATORS = r"[ \t\n\r\x{3000}]+"


def page_impressions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily impressions per page, split by new and returning visitors.

    Logs are pre-aggregated per device before `is_new` is corrected, so they are scanned only once.
    """
    impression_count = F.when(is_page_view(), F.array_size(F.array_compact("displays")))
    daily_device_stats = (
        read_logs(spark, data_dir)
        .withColumn("shown", F.nullif(impression_count, F.lit(0)))
        .groupBy(
            "mid",
            "day",
            "is_new",
            F.nvl2("shown", "page_id", F.lit(None)).alias("page_id"),
        )
        .agg(
            F.min("seq").alias("seq"),
            F.sum("shown").alias("impressions"),
            F.count("shown").alias("page_views"),
        )
    )
    return (
        with_first_day(daily_device_stats)
        .filter(F.col("page_views") > 0)
        .groupBy("day", "page_id", repaired_flag().alias("is_new"))
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("page_views").alias("page_views"),
            F.count_distinct("mid").alias("devices"),
        )
    )


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the page view stream to one visit record per device and day."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    messages = stream_table(spark, data_dir, "app_logs")
    start_daily_visitors(messages, topics, f"{work_dir}/checkpoint").awaitTermination()
    visits = topics.read().select(F.from_json("payload", VISIT_SCHEMA).alias("visit"))
    return visits.select("visit.*")


def traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the page view stream into ten-minute windows by channel and new-visitor flag."""
    work_dir = scratch_path(spark)
    metrics = KeyedTable(spark, f"{work_dir}/figures", TRAFFIC_KEY, ["window_start"])
    messages = stream_table(spark, data_dir, "app_logs")
    start_traffic_windows(
        messages, metrics, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return metrics.read()


def trending_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product views and rank the top five SKUs by reach per one-hour sliding window."""
    work_dir = scratch_path(spark)
    top_skus = KeyedTable(spark, f"{work_dir}/leaders", TRENDING_KEY, ["window_start"])
    messages = stream_table(spark, data_dir, "app_logs")
    start_trending(messages, top_skus, f"{work_dir}/checkpoint").awaitTermination()
    return top_skus.read().select(*TRENDING_KEY, "sku_id", "devices", "views")


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate to product pages by page, display type and position."""
    return (
        impressions_with_clicks(read_views(spark, data_dir))
        .groupBy("page_id", "kind", "pos")
        .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("impressions"))
    )


def search_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct devices per day and lowercased search term."""
    terms = F.array_distinct(
        F.array_remove(F.split(F.lower("keyword"), TERM_SEPARATORS), "")
    )
    return (
        page_views(
            prefilter_by_keywords(read_table(spark, data_dir, "app_logs"), "keyword")
        )
        .select("day", "mid", F.explode(terms).alias("term"))
        .groupBy("day", "term")
        .agg(F.count("*").alias("searches"), F.count_distinct("mid").alias("devices"))
    )
