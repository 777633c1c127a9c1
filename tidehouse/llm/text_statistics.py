"""Document-level text statistics and the features derived from them for quality models.

The statistics use only built-in row-level expressions, so they need no shuffle and run in the JVM.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import has_word, let, words
from tidehouse.llm.learning import sample_labelled_texts

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"


def _word_ngrams(tokens: Column, n: int) -> Column:
    """Build word n-gram strings by recursively joining halves. `n` must be a power of two."""
    if n == 1:
        return tokens
    half = n // 2

    def concat_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - half, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, 1 + half, count),
            lambda left, right: F.concat(left, F.lit(" "), right),
        )

    return let(_word_ngrams(tokens, half), concat_halves)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == before) | (ngram["window"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(F.lit(WINDOW_WORDS), start - F.get(starts, index - 1))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    indexed = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered)
    )


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text. All counts are 0 for empty text.

    `n_lines` counts lines containing a word, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts words in repeated 8-grams, including the first occurrence.
    `n_marks` counts characters that are neither letters nor whitespace.
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _word_ngrams(tokens, WINDOW_WORDS), _count_words_in_repeated_ngrams
            ),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
            "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    content_lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        words(text),
        lambda tokens: let(content_lines, lambda lines: build_counts(tokens, lines)),
    )


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _lexical_diversity(counts: Column) -> Column:
    """Compute Herdan's C, which is much less sensitive to text length than the type-token ratio."""
    return F.log(counts["n_distinct_words"] + 2) / F.log(counts["n_words"] + 2)


# Maps each feature name to a function of the statistics struct.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "mark_share": _ratio("n_marks", "word_chars"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "word_variety": _lexical_diversity,
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "mean_word_length": _ratio("word_chars", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "words": lambda counts: counts["n_words"].cast("double"),
}


def feature_vector(statistics: Column) -> Column:
    return F.array(*(feature(statistics) for feature in FEATURES.values()))


def labelled_features(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and `quality` labels (True is good) for up to `max_rows` texts.

    Rows are sorted by text hash, giving a deterministic pseudo-random order.
    """
    vector = let(text_statistics(F.col("text")), feature_vector)
    sample = sample_labelled_texts(docs, labels, "quality", max_rows)
    rows = sorted(
        sample.select(F.xxhash64("text"), vector.alias("vector"), "label").collect()
    )
    features = np.array([row.vector for row in rows], dtype=float).reshape(
        -1, len(FEATURES)
    )
    return features, np.array([row.label for row in rows], dtype=bool)
