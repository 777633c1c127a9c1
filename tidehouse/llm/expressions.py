"""Column expressions for words, lines and document identity."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

_RARE_WHITE_SPACE = "\t\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression referenced inside a lambda for every element, and may inline
    an intermediate column added to prevent that. A lambda's own argument is never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _replace_chars(text: Column, chars: str, replacement: str) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(replacement)), chars, text
    )


def words(text: Column) -> Column:
    """Split text into words. Splitting on a single literal character avoids the regex engine."""
    return F.array_remove(F.split(_replace_chars(text, WHITE_SPACE[1:], " "), " "), "")


def _split_line(
    line: Column, func: Callable[[Column], Column] = lambda parts: parts
) -> Column:
    """Split a line into words and apply `func` to the array, which may contain empty strings.

    Checking for a character is cheaper than replacing it, and the check still uses codegen even if
    `func` contains a lambda.
    """
    has_rare_whitespace = reduce(or_, map(line.contains, _RARE_WHITE_SPACE))
    normalized = _replace_chars(line, _RARE_WHITE_SPACE, " ")
    return F.when(has_rare_whitespace, func(F.split(normalized, " "))).otherwise(
        func(F.split(line, " "))
    )


def map_word_set(line: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each distinct word of a single line."""
    empty = F.array(F.lit(""))
    return _split_line(
        line, lambda parts: F.transform(F.array_except(parts, empty), func)
    )


def word_set_difference(other_line: Column, line: Column) -> Column:
    """Return the distinct words in `line` that are not in `other_line`."""
    return F.array_remove(
        F.array_except(_split_line(line), _split_line(other_line)), ""
    )


def remove_white_space(text: Column) -> Column:
    return _replace_chars(text, WHITE_SPACE, "")


def has_word(text: Column) -> Column:
    """Check whether text contains a word.

    Testing the first character usually short-circuits, which avoids decoding the rest.
    """
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def identity() -> Column:
    """Build a key that distinguishes documents sharing an ID. It sorts by ID, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
