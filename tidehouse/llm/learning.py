"""Shared classifier utilities: bounded training samples and a lightweight logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import text_or_empty

MAX_TRAINING_ROWS = 20_000

_MAX_NEWTON_STEPS = 100


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (`text`, `label`) rows by a hash of the document ID.

    Labels other than 0 and 1 are ignored. If an ID or text has both labels, 1 takes precedence. If
    an ID has several texts, the lexicographically smallest is used. Texts are deduplicated so that
    repeats can't bias a model.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).alias("label")
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    ridge: float = 1.0,
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method and return its intercept and weights.

    `sample_weight` is the number of observations each row represents. The intercept is also
    regularized, so it stays finite when a class is missing.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design_matrix.shape[1])

    def loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        log_loss = sample_weight * (np.logaddexp(0, logits) - targets * logits)
        return log_loss.sum() + ridge / 2 * coefficients @ coefficients

    for _ in range(_MAX_NEWTON_STEPS):
        probs = probability(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (sample_weight * (probs - targets)) + ridge * weights
        )
        hessian = (
            design_matrix.T * (sample_weight * probs * (1 - probs))
        ) @ design_matrix
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), weights[1:]
