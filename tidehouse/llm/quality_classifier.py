"""Quality classifier that combines text features with hierarchical site priors.

A logistic regression on text statistics predicts the probability that a document is good. Each
host, and each path within a host, has a Beta prior on its fraction of good documents, centred on
the parent level's rate. Prior strength is estimated per level from the corpus (empirical Bayes),
so small sites shrink towards their parent while large sites are dominated by their own data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import let, logit, sigmoid, text_or_empty
from tidehouse.llm.learning import MAX_TRAINING_ROWS, fit_logistic
from tidehouse.llm.text_statistics import FEATURES, labelled_features, text_statistics
from tidehouse.llm.urls import extract_host, extract_path
from tidehouse.operators.joins import skew_join
from tidehouse.storage.scratch import materialize

# Bounds on prior strength, as a pseudo-count of documents.
MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model on log-transformed text features."""

    intercept: float
    weights: tuple[float, ...]
    training_log_odds: float

    def log_odds(self, statistics: Column) -> Column:
        terms = zip(self.weights, FEATURES.values())
        return sum(
            (w * F.log1p(feature(statistics)) for w, feature in terms), self.intercept
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit on up to `max_rows` texts with a `quality` label. Without labels, predict 0.5."""
    features, is_good = labelled_features(docs, labels, max_rows)
    if not len(is_good):
        return QualityModel(0.0, (0.0,) * len(FEATURES), 0.0)
    log_features = np.log1p(features)
    mean = log_features.mean(axis=0)
    std = np.maximum(log_features.std(axis=0), 1e-3)
    intercept, standardised_weights = fit_logistic((log_features - mean) / std, is_good)
    weights = standardised_weights / std
    return QualityModel(
        float(intercept - weights @ mean),
        tuple(weights.tolist()),
        math.log((is_good.sum() + 1) / ((~is_good).sum() + 1)),
    )


def url_levels(url: Column) -> list[Column]:
    """Extract a URL's host and top-level directory, for use as `levels` in `classify_quality`."""
    return [extract_host(url), F.regexp_extract(extract_path(url), "^/[^/]*/", 0)]


def estimate_prior_strength(site_stats: DataFrame) -> float:
    """Estimate prior strength, as a pseudo-count of documents, by the method of moments.

    `residual` and `squares` sum the deviations and squared deviations from the parent's rate over
    a site's `size` documents. A Beta prior of strength k has intraclass correlation 1/(k + 1).
    """
    size = F.col("size").cast("double")
    # Divide by size to weight each site by its document count rather than its pair count.
    cross_products = F.sum((F.col("residual") ** 2 - F.col("squares")) / size)
    covariance = F.try_divide(cross_products, F.sum(size - 1))
    variance = F.try_divide(F.sum("squares"), F.sum(size))
    correlation = site_stats.agg(F.try_divide(covariance, variance)).first()[0] or 0.0
    return max(
        MIN_PRIOR_STRENGTH, 1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1
    )


def _update_site_prior(scored: DataFrame, site_col: str) -> DataFrame:
    """Replace each document's `prior` with its site's leave-one-out posterior at one level."""
    text_score = F.col("text_score")
    prior = F.col("prior")
    docs_with_site = scored.filter(F.col(site_col).isNotNull())
    site_stats = materialize(
        docs_with_site.groupBy(site_col).agg(
            F.count("*").alias("size"),
            F.sum(text_score).alias("good"),
            F.sum(text_score - prior).alias("residual"),
            F.sum((text_score - prior) ** 2).alias("squares"),
        )
    )
    strength = estimate_prior_strength(site_stats)
    posterior = (F.col("good") - text_score + strength * prior) / (
        F.col("size") - 1 + strength
    )
    return (
        skew_join(scored, site_stats, [site_col])
        .withColumn("prior", F.coalesce(posterior, prior))
        .select(scored.columns)
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    levels: Sequence[Column],
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `text_score`, site `prior`, combined `score` and `kept` flag.

    `levels` defines the site hierarchy from coarse to fine, such as host then path. A document is
    excluded from its own prior to avoid double-counting its text. From the first null level on,
    it inherits the parent level's prior. Empty texts are scored normally, and duplicate rows are
    counted separately.
    """
    site_keys, levels_not_null = {}, F.lit(True)
    for depth, level in enumerate(levels, 1):
        levels_not_null &= level.isNotNull()
        site_keys[f"site_{depth}"] = F.when(
            levels_not_null, F.array(*(x.cast("string") for x in levels[:depth]))
        )
    scored = materialize(
        docs.select(
            "doc_id",
            let(text_statistics(text_or_empty()), model.log_odds).alias("log_odds"),
            *(site_key.alias(name) for name, site_key in site_keys.items()),
        )
    ).withColumn("text_score", sigmoid(F.col("log_odds")))

    score_sum, n_docs = scored.agg(F.sum("text_score"), F.count("*")).first()
    scored = scored.withColumn("prior", F.lit(((score_sum or 0) + 1) / (n_docs + 2)))
    for name in site_keys:
        scored = _update_site_prior(scored, name)

    # Clamp the prior, which could round to exactly 0 or 1 for a very large, homogeneous site.
    prior = F.least(F.greatest("prior", F.lit(1e-9)), F.lit(1 - 1e-9))
    score = sigmoid(F.col("log_odds") - model.training_log_odds + logit(prior))
    return scored.select(
        "doc_id",
        "text_score",
        "prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )
