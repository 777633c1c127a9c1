"""Parse semi-structured JSON payloads once into a variant and extract individual fields.

A variant preserves unknown fields and their JSON types, and Catalyst prunes field extractions
that a query doesn't use. Numbers retain full precision (see `json_numbers`).
"""

from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.json_numbers import (
    restore_json_numbers,
    restore_text_numbers,
    with_exact_numbers,
)

# Prefix shared by the Unicode escapes of all ASCII characters.
UNICODE_ESCAPE = "\\u00"

# Randomly generated per process so that producers cannot inject it into a payload.
_END_SENTINEL = token_hex(12)


def with_document(messages: DataFrame) -> DataFrame:
    """Parse `payload` into a `doc` column, which is null unless it is exactly one JSON object.

    Spark's parser ignores trailing text after the first value, except inside an array, so `doc`
    wraps the payload as the first element of an array. This module's accessors read that element
    by default. Duplicate keys resolve to the last value, provided that the session was built or
    configured by this library.
    """
    payload = F.col("payload")
    wrapped = F.concat(
        F.lit("["), with_exact_numbers(payload), F.lit(f',"{_END_SENTINEL}"]')
    )
    parsed = F.when(
        F.ltrim(payload, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(wrapped)
    )
    is_complete = F.try_variant_get("framed", "$[1]", "string") == _END_SENTINEL
    doc = F.when(is_complete, F.col("framed"))
    # The generator blocks predicate pushdown, which would otherwise repeat the parse per filter.
    return (
        messages.withColumn("framed", parsed)
        .withColumn("doc", F.explode(F.array(doc)))
        .drop("framed")
    )


def prefilter_by_keywords(messages: DataFrame, *keywords: str) -> DataFrame:
    """Before parsing, drop payloads in which no key or string can match any of `keywords`.

    An ASCII identifier can appear in JSON only literally or with Unicode escapes. Other keywords
    have no such cheap check, so passing one disables the filter.
    """
    if not all(keyword.isascii() and keyword.isidentifier() for keyword in keywords):
        return messages
    payload = F.col("payload")
    return messages.filter(
        reduce(or_, map(payload.contains, [*keywords, UNICODE_ESCAPE]))
    )


def _get_field(node: Column | None, path: str, data_type: str) -> Column:
    source, root = (F.col("doc"), "$[0]") if node is None else (node, "$")
    return F.try_variant_get(source, f"{root}.{path}" if path else root, data_type)


def document() -> Column:
    """Return the entire payload as a variant."""
    return _get_field(None, "", "variant")


def typed(path: str, data_type: str) -> Column:
    """Extract a field directly as `data_type`, or null if it is missing or cannot be cast."""
    return _get_field(None, path, data_type)


def text(path: str, node: Column | None = None) -> Column:
    """Extract a field as a string, so 1 and "1" are equal; null if it is missing or JSON null."""
    return restore_text_numbers(_get_field(node, path, "string"))


def is_object(path: str, node: Column | None = None) -> Column:
    """Check whether a field is a JSON object, including an empty one."""
    return _get_field(node, path, "struct<>").isNotNull()


def get_variant_map(path: str, node: Column | None = None) -> Column:
    """Extract an object as a map that preserves JSON value types; null for non-objects."""
    return _get_field(node, path, "map<string, variant>")


def get_string_map(path: str, node: Column | None = None) -> Column:
    """Extract an object as a map of strings, retaining keys with null values."""
    string_map = _get_field(node, path, "map<string, string>")
    return F.transform_values(string_map, lambda _, value: restore_text_numbers(value))


def elements(
    path: str, element_type: str = "variant", node: Column | None = None
) -> Column:
    """Extract an array of `element_type`. Non-arrays and uncastable elements become null."""
    return _get_field(node, path, f"array<{element_type}>")


def with_map_entry(fields: Column, key: str, value: Column) -> Column:
    """Return the variant map with `key` set to the variant `value`."""
    other_entries = F.map_filter(fields, lambda name, _: name != key)
    return F.map_concat(other_entries, F.create_map(F.lit(key), value))


def to_json(value: Column) -> Column:
    """Serialize a document fragment, or any value containing such fragments, to JSON."""
    return restore_json_numbers(F.to_json(value))


def to_message(fields: Column) -> Column:
    """Serialize a variant map to JSON, omitting top-level nulls."""
    return to_json(
        F.map_filter(fields, lambda _, v: v.isNotNull() & ~F.is_variant_null(v))
    )
