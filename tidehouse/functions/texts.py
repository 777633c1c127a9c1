"""Strict string parsing. Input is not trimmed, and invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_NAME_PATTERN = r"\A[a-z0-9_]+\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(text, rf"\A{pattern}\z", 0).try_cast(data_type)


def as_millis(text: Column) -> Column:
    """Parse 1 to 13 digits as epoch milliseconds."""
    return _cast_if_matches(text, "[0-9]{1,13}", "bigint")


def as_seconds(text: Column) -> Column:
    """Parse 1 to 10 digits as epoch seconds. The limit rejects milliseconds sent by mistake."""
    return _cast_if_matches(text, "[0-9]{1,10}", "bigint")


def as_count(text: Column) -> Column:
    """Parse 1 to 9 digits as a count."""
    return _cast_if_matches(text, "[0-9]{1,9}", "bigint")


def as_integer(text: Column) -> Column:
    """Parse an integer of up to 18 digits, which may be negative."""
    return _cast_if_matches(text, "-?[0-9]{1,18}", "bigint")


def as_money(text: Column) -> Column:
    """Parse an amount with up to 9 integer digits and 2 decimal places, which may be negative."""
    return _cast_if_matches(text, r"-?[0-9]{1,9}(\.[0-9]{1,2})?", "decimal(18,2)")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def digest(text: str | Column) -> Column:
    """Return a string's SHA-256 hash, used in place of long payloads in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def join_sorted_names(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")


def safe_folder_name(text: Column) -> Column:
    """Convert a data value to a folder name, hashing it if it is too long or unsafe."""
    is_safe = text.rlike(SAFE_NAME_PATTERN) & (F.length(text) <= 100)
    return F.when(is_safe, text).otherwise(F.concat(F.lit("other-"), F.md5(text)))
