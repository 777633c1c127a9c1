"""Rankings, predictions and segments learned from page views."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.jobs.training import (
    train_click_model,
    train_recommendations,
    train_segments,
)
from tidehouse.operators.graphs import page_rank
from tidehouse.operators.logs import SESSION_GAP_MS, detail_views
from tidehouse.operators.sequences import least_after, with_running
from tidehouse.plans.inputs import read_views
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import materialize, scratch_path

HOLDOUT_START = datetime(2025, 3, 14, tzinfo=timezone.utc)


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the transitions between product pages."""
    views = detail_views(read_table(spark, data_dir, "app_logs")).select(
        "mid", "ts", "seq", "item"
    )
    next_view = least_after(F.struct("ts", "seq", "item"))
    is_transition = (F.col("next.item") != F.col("item")) & (
        F.col("next.ts") - F.col("ts") <= SESSION_GAP_MS
    )
    target = F.when(is_transition, F.col("next.item"))
    edges = (
        with_running(materialize(views), ["mid"], ["ts", "seq"], next=next_view)
        .groupBy(F.col("item").alias("source"), target.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "sku_id")


def display_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout impressions with their true labels and predicted click probabilities."""
    scored = train_click_model(
        read_views(spark, data_dir), HOLDOUT_START, scratch_path(spark)
    )
    return scored.select("seq", "pos", "clicked", "probability")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four behavioural segments and return them with their browsing features."""
    return train_segments(read_views(spark, data_dir), scratch_path(spark))


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per device, training on views before the holdout period."""
    recs = train_recommendations(
        read_views(spark, data_dir), HOLDOUT_START, scratch_path(spark)
    )
    return recs.select("mid", "place", F.col("item").alias("sku_id"))
