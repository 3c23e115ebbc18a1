"""SQL expressions for parsing string fields and inferring their types."""

import re
from collections.abc import Sequence

from keyloom.functions.sql import is_in, literal

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")
# Strings recognized as booleans.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Numeric patterns. 18 digits always fit in a bigint; a measure has at most 15 digits before the decimal point.
INTEGER = r"-?[0-9]{1,18}"
MEASURE = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
WHOLE_MEASURE = r"(?:0|[1-9][0-9]{0,14}+)\.0"
FLOAT = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

_MISSING_WORD = "|".join(re.escape(token) for token in MISSING_TOKENS if token)

# Substrings that can be removed from a list of numbers without changing any value. Capture group 1 is preserved.
_REDUNDANT_NUMBER_PARTS = "|".join(
    (
        r"\.0++(?![0-9])",  # all-zero fractional part
        r"(\.[0-9]*[1-9])0*+",  # trailing zeros in the fractional part
        r"(?<![0-9])0+(?=[0-9])",  # leading zeros
        r"-(?=[0.]++(?![0-9]))",  # sign of negative zero
        _MISSING_WORD,
    )
)

INFERRED_TYPES = ("bigint", "double", "boolean", "string")
_FITS_BIGINT = 1
_FITS_DOUBLE = 2
_FITS_BOOLEAN = 4


def or_missing(pattern: str) -> str:
    """Build a regex that matches the pattern or a missing-value token."""
    return f"(?:{pattern}|{_MISSING_WORD}|)"


def matches(expr: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({expr} RLIKE {anchored_pattern})"


def null_if_missing(expr: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null."""
    return f"IF({is_in(expr, tokens)}, NULL, {expr})"


def parse_integer(expr: str) -> str:
    """Parse a plain integer string as a bigint. Any other input becomes null."""
    return f"try_cast(IF({matches(expr, INTEGER)}, {expr}, NULL) AS BIGINT)"


def parse_float(expr: str) -> str:
    """Parse a decimal string with an optional exponent as a double. Any other input becomes null."""
    return f"try_cast(IF({matches(expr, FLOAT)}, {expr}, NULL) AS DOUBLE)"


def parse_rounded(expr: str) -> str:
    """Parse a measure as a bigint, rounding half away from zero. Casts via decimal to avoid floating-point error."""
    return f"CAST(try_cast({null_if_missing(expr)} AS DECIMAL(18, 0)) AS BIGINT)"


def canonicalize_numbers(expr: str) -> str:
    """Normalize comma-separated measures so that numerically equal lists become identical strings."""
    return f"regexp_replace({expr}, {literal(_REDUNDANT_NUMBER_PARTS)}, '$1')"


def compatible_type_mask(expr: str) -> str:
    """Compute a bitmask of the types compatible with a value; null for null input. Aggregate with ``bit_and``."""
    return f"""CASE
        WHEN {matches(expr, INTEGER)} THEN {_FITS_BIGINT | _FITS_DOUBLE}
        WHEN {matches(expr, FLOAT)} THEN {_FITS_DOUBLE}
        WHEN {is_in(expr, BOOLEAN_TOKENS)} THEN {_FITS_BOOLEAN}
        WHEN {expr} IS NOT NULL THEN 0 END"""


def narrowest_type(type_mask: str) -> str:
    """Select the narrowest type name from an aggregated ``compatible_type_mask``; double if the mask is null."""
    return f"""CASE
        WHEN {type_mask} & {_FITS_BIGINT} != 0 THEN 'bigint'
        WHEN {type_mask} & {_FITS_DOUBLE} != 0 OR {type_mask} IS NULL THEN 'double'
        WHEN {type_mask} & {_FITS_BOOLEAN} != 0 THEN 'boolean'
        ELSE 'string' END"""
