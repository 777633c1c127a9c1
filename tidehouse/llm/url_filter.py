"""Rule-based URL filter that falls back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs, both with
Witten-Bell smoothing. Their per-character log-likelihood ratio is calibrated into a probability by
Platt scaling on a holdout set. N-grams are never pruned, so the models are stored as tables that
grow with the input, and URLs are scored with joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.llm.expressions import let, sigmoid
from tidehouse.llm.frames import with_struct_fields, with_row_ids
from tidehouse.llm.learning import fit_logistic
from tidehouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from tidehouse.operators.joins import skew_join
from tidehouse.storage.scratch import materialize

NGRAM_ORDER = 5

_START, _END = "\x02", "\x03"
_UNIFORM_PROBABILITY = 1 / 256
_FOLDS = 5
_URL, _RATIO = "#url", "#ratio"
# Unlike double sums, decimal sums don't depend on the order of addition.
_SUM_DECIMAL_TYPE = "decimal(18, 14)"


def _char_ngrams(url: Column, order: int) -> Column:
    """Return the n-grams of length `order` ending at each URL character and at the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))
    return let(
        F.regexp_extract_all(padded, F.lit("(?s)."), 0),
        lambda characters: F.transform(
            F.sequence(F.lit(0), F.size(characters) - order),
            lambda start: F.concat(
                *(characters[start + offset] for offset in range(order))
            ),
        ),
    )


def _suffixes(ngram: Column, order: int) -> Column:
    return F.array(*(F.right(ngram, F.lit(length)) for length in range(1, order + 1)))


def _context(ngram: Column) -> Column:
    return F.left(ngram, F.length(ngram) - 1)


@dataclass(frozen=True)
class UrlModel:
    """Both language models, in two scratch tables with arrays indexed by class: accepted, rejected.

    `grams` holds the discounted conditional probabilities (`shares`) of each `gram`. `backoffs`
    holds the backoff `weights` from each `context` to the next shorter one.
    """

    order: int
    grams: DataFrame
    backoffs: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, df: DataFrame, output_col: str = "ratio") -> DataFrame:
        """Add the per-character log-likelihood ratio of `url`, including the end marker."""
        df = df.withColumn(_URL, F.coalesce("url", F.lit("")))
        # Key n-grams by ID: copying the URL to each one would take space quadratic in its length.
        urls = with_row_ids(df.select(_URL).distinct(), "id")
        ngram = F.explode(_char_ngrams(F.col(_URL), self.order))
        ngrams = urls.select("id", ngram.alias("longest"))
        ngram_ratios = materialize(
            self._step_ratios(ngrams.select("longest").distinct())
        )
        url_ratios = (
            skew_join(ngrams, ngram_ratios, ["longest"])
            .groupBy("id")
            .agg((F.sum("ratio").cast("double") / F.count("*")).alias(_RATIO))
        )
        scored = skew_join(
            df, materialize(urls.join(url_ratios, "id").drop("id")), [_URL]
        )
        return scored.withColumn(output_col, F.col(_RATIO)).drop(_URL, _RATIO)

    def with_block_probability(self, df: DataFrame) -> DataFrame:
        output_col = "block_probability"
        probability = sigmoid(self.intercept + self.slope * F.col(output_col))
        return self.with_ratio(df, output_col).withColumn(output_col, probability)

    def _step_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute each `longest` n-gram's log-likelihood `ratio`, interpolating lower orders."""
        suffixes = ngrams.select(
            "longest",
            F.posexplode(_suffixes(F.col("longest"), self.order)).alias(
                "depth", "gram"
            ),
        ).withColumn("context", _context(F.col("gram")))
        joined = skew_join(
            skew_join(suffixes, self.grams, ["gram"]), self.backoffs, ["context"]
        )

        def likelihood(label: int) -> Column:
            result = F.lit(_UNIFORM_PROBABILITY)
            for depth in range(self.order):
                prob, backoff = (
                    F.max(F.when(F.col("depth") == depth, F.col(name)[label]))
                    for name in ("shares", "weights")
                )
                result = (
                    F.coalesce(prob, F.lit(0.0))
                    + F.coalesce(backoff, F.lit(1.0)) * result
                )
            return result

        ratio = F.log(likelihood(1) / likelihood(0))
        return joined.groupBy("longest").agg(
            ratio.cast(_SUM_DECIMAL_TYPE).alias("ratio")
        )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count all n-grams of up to `order` characters, returning arrays indexed by class.

    Each `gram` has its own `counts`, plus its context's `totals` and distinct `followers` count.
    """
    ngrams = _char_ngrams(F.col("url"), order)
    ngram = F.col("gram")
    classes = {"accepted": ~F.col("rejected"), "refused": F.col("rejected")}
    counts = (
        labelled.select("rejected", F.explode(ngrams).alias("gram"))
        .groupBy("gram")
        .agg(*(F.count_if(is_class).alias(name) for name, is_class in classes.items()))
        .select(F.explode(_suffixes(ngram, order)).alias("gram"), *classes)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in classes))
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(_context(ngram))
    return counts.select(
        ngram,
        F.array(*classes).alias("counts"),
        F.array(*(F.sum(name).over(context_window) for name in classes)).alias(
            "totals"
        ),
        F.array(
            *(F.count_if(F.col(n) > 0).over(context_window) for n in classes)
        ).alias("followers"),
    )


def _smooth(ngram_counts: DataFrame, order: int) -> UrlModel:
    """Apply Witten-Bell smoothing. A context unseen in a class gets a backoff weight of 1."""
    ngram = F.col("gram")
    denominators = F.zip_with("totals", "followers", lambda n, distinct: n + distinct)

    def normalise(col_name: str, default: float) -> Column:
        return F.zip_with(
            col_name,
            denominators,
            lambda count, denom: F.when(denom > 0, count / denom).otherwise(default),
        )

    ngrams = ngram_counts.select(ngram, normalise("counts", 0.0).alias("shares"))
    contexts = ngram_counts.select(
        _context(ngram).alias("context"), "totals", "followers"
    ).distinct()
    backoffs = contexts.select("context", normalise("followers", 1.0).alias("weights"))
    return UrlModel(order, ngrams, materialize(backoffs))


def _calibrate(model: UrlModel, holdout: DataFrame) -> UrlModel:
    """Calibrate the rejection probability by Platt scaling on a histogram of holdout ratios."""
    # Per-character ratios are bounded by the log counts, which also bounds the histogram's size.
    bins = (
        model.with_ratio(holdout)
        .groupBy(F.round("ratio", 2), "rejected")
        .count()
        .collect()
    )
    ratios, rejected, counts = np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    if len(set(rejected)) < 2:
        return model
    intercept, (slope,) = fit_logistic(ratios, rejected, counts, ridge=0.01)
    return replace(model, slope=float(slope), intercept=intercept)


def fit_url_model(labelled: DataFrame, order: int = NGRAM_ORDER) -> UrlModel:
    """Fit on all distinct pairs of `url` and boolean `rejected`, ignoring rows with nulls.

    A fifth of the rows are held out for calibration and the rest are used for training. Rare
    n-grams are not pruned. If the training set lacks either class, every URL scores 0.5.
    """
    labelled = materialize(labelled.select("url", "rejected").dropna().distinct())
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0
    training = labelled.filter(~is_holdout)
    if training.select("rejected").distinct().count() < 2:
        return _smooth(_count_ngrams(training.limit(0), order), order)
    model = _smooth(materialize(_count_ngrams(training, order)), order)
    return _calibrate(model, labelled.filter(is_holdout))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` based on each row's `url`.

    The longest matching rule sets the verdict. An unmatched URL is blocked if its probability
    exceeds `threshold`; a null URL is scored as an empty string. If no `model` is given, one is
    fitted on these pages using the rule verdicts as labels.
    """

    def apply_rules(host: Column, path: Column) -> Column:
        matched = match_longest_rule(host, path, rules)
        fields = {
            "host": host,
            "path": path,
            "rule": matched["rule"],
            "verdict": matched["verdict"],
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    url = F.col("url")
    annotated = with_struct_fields(
        pages,
        let(
            extract_host(url),
            lambda host: let(extract_path(url), lambda path: apply_rules(host, path)),
        ),
    )
    model = model or fit_url_model(
        annotated.select(url, (F.col("verdict") == BLOCK).alias("rejected"))
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = model.with_block_probability(annotated)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
