"""Batch jobs that train and save models on page views and evaluate them on later views."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.models.clicks import ClickModel, log_loss, with_baseline
from tidehouse.models.recommendations import Recommender, count_hits
from tidehouse.models.segments import Segments, aggregate_browsing_features
from tidehouse.operators.logs import CLICK, impressions_with_clicks
from tidehouse.session import run_concurrently
from tidehouse.storage.journal import Journal
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import publish

_log = logging.getLogger(__name__)


def _is_held_out(cutoff: datetime) -> Column:
    return F.col("ts") >= round(cutoff.timestamp() * 1000)


def _write_report(spark: SparkSession, path: str, **metrics) -> None:
    _log.info("held-out figures of %s: %s", path, metrics)
    Journal(spark, f"{path}/report").commit(metrics)


def read_report(spark: SparkSession, path: str) -> dict:
    """Return holdout metrics for the latest model trained at `path` and for its baseline."""
    return Journal(spark, f"{path}/report").state()


def train_click_model(views: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Fit a `ClickModel` at `path` on impressions before `cutoff` and score the holdout set.

    Impressions whose click attribution window is still open at `cutoff` are excluded from
    training to prevent data leakage from the holdout period.
    """
    spark = views.sparkSession
    labelled = materialize(impressions_with_clicks(views).drop("mid"))
    is_label_final = ~_is_held_out(cutoff - timedelta(milliseconds=CLICK.latest))
    model = ClickModel(spark, path)
    model.fit(labelled.filter(is_label_final))
    scored = publish(
        model.score(labelled.filter(_is_held_out(cutoff))), f"{path}/scores"
    )
    eval_df = with_baseline(scored, labelled.filter(~_is_held_out(cutoff)))
    loss, baseline_loss = eval_df.agg(
        log_loss("probability"), log_loss("baseline")
    ).first()
    _write_report(spark, path, log_loss=loss, baseline_log_loss=baseline_loss)
    return scored


def train_segments(views: DataFrame, path: str) -> DataFrame:
    """Fit a `Segments` model, save it to `path`, and return each device's features and segment."""
    features = materialize(aggregate_browsing_features(views))
    segments = Segments.fit(features)
    segments.save(views.sparkSession, path)
    return segments.assign(features)


def train_recommendations(views: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Train on views before `cutoff`, save the recommendations, and report holdout hit counts."""
    spark = views.sparkSession
    views = materialize(views.select("seq", "mid", "ts", "page_id", "item", "displays"))
    holdout = views.filter(_is_held_out(cutoff))
    recommender = Recommender(views.filter(~_is_held_out(cutoff)))
    recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: publish(recommender.recommend(), f"{path}/recommendations"),
        lambda: count_hits(recommender.baseline(), holdout),
    )
    _write_report(
        spark,
        path,
        hits=count_hits(recommendations, holdout),
        baseline_hits=baseline_hits,
    )
    return recommendations
