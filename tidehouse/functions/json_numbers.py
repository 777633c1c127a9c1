"""Round-trip JSON numbers through a variant without losing precision.

A variant stores plain decimals of up to 38 digits exactly and any other number as a double. Before
a payload is parsed, scientific notation is therefore expanded to plain decimals, and numbers that
are then too long are encoded as marker-delimited strings. The markers are stripped when a value
is extracted or serialized.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomly generated per process so that producers cannot inject it into a payload.
_NUMBER_MARKER = f"~{token_hex(12)}~"
_MAX_VARIANT_DIGITS = 38

_UNSAFE_NUMBER_PATTERN = (
    rf"[0-9](?:[eE][-+]?[0-9]+\s*[,}}\]]|[0-9.]{{{_MAX_VARIANT_DIGITS}}})"
)
# A number token includes any trailing colon, so an invalid numeric key is never quoted by mistake.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.0-9eE]*(?:\s*:)?|[^-"0-9]+'
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
# Expanding an exponent this large would let a tiny payload exhaust an executor's memory.
_HUGE_EXPONENT_PATTERN = r"[eE][-+]?0*[1-9][0-9]{4}"


def _to_plain_decimal(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    digits = F.concat(integer, fraction)
    point_pos = F.length(integer) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, 1 - point_pos),
        digits,
        F.repeat(zero, point_pos - F.length(digits)),
    )
    decimal_str = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
    trimmed = F.rtrim(F.rtrim(decimal_str, zero), F.lit("."))
    return F.concat(sign, F.regexp_replace(trimmed, r"\A0+(?=[0-9])", ""))


def with_exact_numbers(payload: Column) -> Column:
    """Rewrite JSON numbers so a variant stores them losslessly. Most payloads are unchanged."""

    def expand_exponent(token: Column) -> Column:
        is_expandable = token.rlike(_NUMBER_PATTERN) & ~token.rlike(
            _HUGE_EXPONENT_PATTERN
        )
        return F.when(is_expandable, _to_plain_decimal(token)).otherwise(token)

    def encode_long_number(token: Column) -> Column:
        is_too_long = (
            F.length(F.translate(token, "-.", "")) > _MAX_VARIANT_DIGITS
        ) | token.rlike("[eE]")
        encoded = F.concat(
            F.lit(f'"{_NUMBER_MARKER}'), token, F.lit(f'{_NUMBER_MARKER}"')
        )
        return F.when(token.rlike(_NUMBER_PATTERN) & is_too_long, encoded).otherwise(
            token
        )

    tokens = F.regexp_extract_all(payload, F.lit(_JSON_TOKEN_PATTERN), 0)
    rewritten = F.array_join(
        F.transform(F.transform(tokens, expand_exponent), encode_long_number), ""
    )
    return F.when(payload.rlike(_UNSAFE_NUMBER_PATTERN), rewritten).otherwise(payload)


def contains_long_number(text: Column) -> Column:
    """Check a variant's text for string-encoded numbers. Call this before restoring them."""
    return text.contains(_NUMBER_MARKER)


def restore_json_numbers(text: Column) -> Column:
    """Convert marker-delimited strings in JSON text back to numbers."""
    return F.replace(
        F.replace(text, F.lit(f'"{_NUMBER_MARKER}')), F.lit(f'{_NUMBER_MARKER}"')
    )


def restore_text_numbers(text: Column) -> Column:
    """Strip markers from a value that is either an encoded number or JSON containing them."""
    return F.replace(restore_json_numbers(text), F.lit(_NUMBER_MARKER))
