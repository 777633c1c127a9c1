"""Sparse linear toxicity classifier with counterfactual regularisation.

Texts about a group of people are often toxic in labelled data, so a naive classifier learns to
flag the group's name. Following Garg et al., "Counterfactual Fairness in Text Classification
through Robustness" (2019), every identity term in a labelled sentence is swapped for the others in
its category, and the squared change in log-odds is added to the loss.

The features are words and their stems, so rare forms of an insult share one weight.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.batches import iter_texts, iter_text_batches
from tidehouse.llm.learning import MAX_TRAINING_ROWS, sample_labelled_texts, probability
from tidehouse.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# English identity terms, grouped by category. Terms are only swapped within a category.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "german",
        "french",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("elderly", "young", "disabled", "deaf", "blind"),
)

_TOKEN_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = range(4, 8)
_SATURATION = 3
_SHORT_TEXT_TOKENS = 64
_MAX_COUNTER_ENTRIES = 400_000
_MAX_SWEEPS = 200
# Chi-squared critical value for one degree of freedom at p = 0.05.
_CHI2_CRITICAL_VALUE = 3.84
_VECTORS_SCHEMA = pa.schema(
    [
        ("label", pa.int32()),
        ("length", pa.float64()),
        ("features", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float64())),
    ]
)
_VECTORS_DDL = "label int, length double, features array<int>, values array<double>"


def _count_tokens(text: str) -> Counter:
    return Counter(_TOKEN_PATTERN.findall(text.lower()))


def _extract_token_features(token: str) -> list[str]:
    return [
        token,
        *(f"{token[:length]}*" for length in _STEM_LENGTHS if length <= len(token)),
    ]


def _log_length(tokens: Counter) -> float:
    """Compute the log-length feature, used to discount chance matches in long texts."""
    return math.log(max(tokens.total() / _SHORT_TEXT_TOKENS, 1))


class Vocabulary:
    """Mapping from feature names to indices. Stems have a trailing asterisk."""

    def __init__(self, features: Sequence[str]):
        self.numbers = {feature: index for index, feature in enumerate(features)}
        self._beginnings = {feature[: _STEM_LENGTHS[0]] for feature in features}

    def vector(self, tokens: Counter) -> dict[int, float]:
        """Return a sparse vector mapping feature indices to the square roots of capped counts."""
        counts = Counter()
        prefix_length = _STEM_LENGTHS[0]
        for token in [
            token for token in tokens if token[:prefix_length] in self._beginnings
        ]:
            for feature in _extract_token_features(token):
                if feature in self.numbers:
                    counts[self.numbers[feature]] += tokens[token]
        return {
            index: math.sqrt(min(count, _SATURATION)) for index, count in counts.items()
        }


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float
    length_weight: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of a full text. Null or empty text gets the base rate."""

        @F.arrow_udf("double")
        def predict_toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(list(self.weights))
            weights = list(self.weights.values())

            def compute_logit(tokens: Counter) -> float:
                weighted_sum = sum(
                    weights[i] * x for i, x in vocabulary.vector(tokens).items()
                )
                return (
                    self.intercept
                    + self.length_weight * _log_length(tokens)
                    + weighted_sum
                )

            for texts in iter_text_batches(arrays):
                logits = [
                    compute_logit(_count_tokens(text)) for text in texts.to_pylist()
                ]
                yield pa.array(probability(np.array(logits)))

        return predict_toxicity(text)


def _iter_labelled_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(iter_texts([batch["text"]]), batch["label"].to_pylist())


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per feature and class, flushing to bound memory use."""
    counters = [Counter(), Counter()]

    def flush(label: int) -> pa.RecordBatch:
        counter, counters[label] = counters[label], Counter()
        columns = {
            "feature": pa.array(list(counter), pa.string()),
            "label": np.full(len(counter), label, np.int32),
            "texts": np.fromiter(counter.values(), np.int64),
        }
        return pa.record_batch(columns)

    for text, label in _iter_labelled_texts(batches):
        counters[label].update(
            {
                name
                for token in _count_tokens(text)
                for name in _extract_token_features(token)
            }
        )
        if len(counters[label]) > _MAX_COUNTER_ENTRIES:
            yield flush(label)
    yield from map(flush, (0, 1))


def _select_features(sample: DataFrame) -> list[str]:
    """Select all features significantly associated with toxic texts by a likelihood-ratio test."""
    num_toxic, num_docs = sample.agg(F.sum("label"), F.count("*")).first()
    base_rate = ((num_toxic or 0) + 1) / (num_docs + 2)
    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")

    def log_ratio_term(count: Column, rate: float) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)) / (doc_freq * rate))

    g_statistic = 2 * (
        log_ratio_term(toxic_freq, base_rate)
        + log_ratio_term(doc_freq - toxic_freq, 1 - base_rate)
    )
    selected = (
        sample.mapInArrow(_count_features, "feature string, label int, texts long")
        .groupBy("feature")
        .agg(
            F.sum(doc_freq * F.col("label")).alias("toxic"),
            F.sum(doc_freq).alias("texts"),
        )
        .filter(
            (toxic_freq > 1)
            & (toxic_freq > doc_freq * base_rate)
            & (g_statistic > _CHI2_CRITICAL_VALUE)
        )
        .select(-g_statistic, "feature")
    )
    return [row.feature for row in sorted(selected.collect())]


def _counterfactual_deltas(
    text: str, vocabulary: Vocabulary, substitutes: dict[str, Sequence[str]]
) -> Iterator[dict[int, float]]:
    """Yield the non-zero feature deltas for each identity term substitution in each sentence."""
    for tokens in map(_count_tokens, _SENTENCE_END_PATTERN.split(text)):
        for term in tokens.keys() & substitutes.keys():
            original_vector = vocabulary.vector(tokens)
            for substitute in substitutes[term]:
                swapped = tokens.copy()
                swapped[substitute] += swapped.pop(term)
                delta = Counter(vocabulary.vector(swapped))
                delta.subtract(original_vector)
                if nonzero_delta := {
                    index: value for index, value in delta.items() if value
                }:
                    yield nonzero_delta


def _vectorise(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    substitutes: dict[str, Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Emit one feature row per labelled text and one unlabelled row per counterfactual delta."""

    def make_row(label: int | None, length: float, vector: dict[int, float]) -> dict:
        indices = sorted(vector)
        return dict(
            zip(
                _VECTORS_SCHEMA.names,
                (label, length, indices, [vector[i] for i in indices]),
            )
        )

    for text, label in _iter_labelled_texts(batches):
        tokens = _count_tokens(text)
        rows = [make_row(label, _log_length(tokens), vocabulary.vector(tokens))]
        if not substitutes.keys().isdisjoint(tokens.keys()):
            deltas = _counterfactual_deltas(text, vocabulary, substitutes)
            rows += [make_row(None, 0.0, delta) for delta in deltas]
        yield pa.RecordBatch.from_pylist(rows, _VECTORS_SCHEMA)


def _fit_coordinate_descent(
    vectors: pa.Table, num_features: int, l1_penalty: float, fairness: float
) -> np.ndarray:
    """Fit by coordinate descent and return the feature weights, intercept and length weight.

    Labelled rows contribute log loss and counterfactuals contribute squared log-odds. Feature
    weights are non-negative, so padding a text with benign words doesn't cancel an insult.
    """
    is_labelled = vectors["label"].is_valid().to_numpy()
    targets = vectors["label"].fill_null(0).to_numpy()
    counts = vectors["count"].to_numpy()
    features = pc.list_flatten(vectors["features"]).to_numpy()
    values = pc.list_flatten(vectors["values"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["values"]).to_numpy()
    )
    feature_order = np.argsort(features, kind="stable")
    end_offsets = np.cumsum(np.bincount(features, minlength=num_features))
    columns = [
        (row_indices[idx], values[idx])
        for idx in np.split(feature_order, end_offsets)[:-1]
    ]
    text_rows = np.flatnonzero(is_labelled)
    columns += [
        (text_rows, np.ones(len(text_rows))),
        (text_rows, vectors["length"].to_numpy()[text_rows]),
    ]

    weights = np.zeros(num_features + 2)
    log_odds = np.zeros(len(vectors))

    def update_weight(index: int) -> float:
        rows, x = columns[index]
        scores = log_odds[rows]
        is_text = is_labelled[rows]
        probs = probability(scores)
        gradient = (
            counts[rows]
            * np.where(is_text, probs - targets[rows], 2 * fairness * scores)
            @ x
        )
        hessian = (
            counts[rows] * np.where(is_text, probs * (1 - probs), 2 * fairness) @ x**2
        )
        is_feature = index < num_features
        step = np.clip(-(gradient + l1_penalty * is_feature) / (hessian + 1e-6), -1, 1)
        if is_feature:
            step = max(step, -weights[index])
        weights[index] += step
        log_odds[rows] += step * x
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Most weights stay zero, so only revisit those on every tenth sweep.
        is_full_sweep = sweep % 10 == 0
        active = (
            range(num_features)
            if is_full_sweep
            else np.flatnonzero(weights[:num_features])
        )
        if (
            max(
                map(
                    update_weight,
                    [num_features, num_features, num_features + 1, *active],
                )
            )
            < 1e-3
            and is_full_sweep
        ):
            break
    return weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit on at most `max_rows` texts with a `toxic` label, using every significant feature.

    `fairness` is the weight of a counterfactual relative to a labelled text; 0 disables the
    penalty. `sparsity` is the L1 penalty. If no text is labelled toxic, every score is 0.
    """
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    with scratch_scope(docs.sparkSession):
        sample = materialize(sample_labelled_texts(docs, labels, "toxic", max_rows))
        if sample.filter(F.col("label") == 1).isEmpty():
            return ToxicityModel({}, -math.inf, 0.0)
        features = _select_features(sample)
        vectorise = partial(
            _vectorise, vocabulary=Vocabulary(features), substitutes=substitutes
        )
        # Each substitution changes only a few capped counts, so the deltas deduplicate to few rows.
        vectors = (
            sample.mapInArrow(vectorise, _VECTORS_DDL)
            .groupBy(_VECTORS_SCHEMA.names)
            .count()
        )
        collected = vectors.withColumn(
            "order", F.xxhash64(*_VECTORS_SCHEMA.names)
        ).toArrow()
    weights = _fit_coordinate_descent(
        collected.sort_by("order"), len(features), sparsity, fairness
    ).tolist()
    return ToxicityModel(
        {name: w for name, w in zip(features, weights) if w}, *weights[-2:]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0)."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    return docs.filter(model.score(F.col("text")) < threshold)
