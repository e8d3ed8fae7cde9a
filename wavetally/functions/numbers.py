"""Parse numbers from string columns.

A plain cast isn't enough: Spark also accepts ``1d``, ``2f`` and ``0x1p3``, and incurs the cost of
an exception for every invalid value. Strings are therefore validated as decimals before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.functions.text import strip

_PLAIN_NUMBER_PATTERN = r"-?+\d{1,9}+(?:\.\d*+)?+"
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"
_DIGIT_SEPARATOR_PATTERN = r"(?<=\d)_(?=\d)"


def is_plain_number(text: Column) -> Column:
    """Check for a short, unpadded decimal: the common case, which fits any numeric column."""
    return text.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z")


def all_plain_or_empty(columns: Sequence[str]) -> Column:
    """Check with a single regex match whether every column is null, empty or a plain number."""
    pattern = ",".join([f"(?:{_PLAIN_NUMBER_PATTERN})?+"] * len(columns))
    return F.array_join(F.array(*columns), ",", "").rlike(rf"\A{pattern}\z")


def parse_number_strict(text: Column) -> Column:
    """Parse a decimal with optional padding, sign and exponent. Return null for any other text."""
    token = strip(text)
    return F.when(token.rlike(_DECIMAL_PATTERN), token.cast("double"))


def parse_number_lenient(text: Column) -> Column:
    """Parse like ``parse_number_strict``, but accept ``1_000`` and map ``nan``/``inf`` to NaN."""
    token = F.regexp_replace(strip(text), _DIGIT_SEPARATOR_PATTERN, "")
    number = F.when(token.rlike(_DECIMAL_PATTERN), token.cast("double"))
    return number.when(token.rlike(_NON_FINITE_PATTERN), float("nan"))


def fits_int(number: Column) -> Column:
    """Check whether a double, truncated toward zero, fits in a signed 32-bit integer."""
    return (number > -(2.0**31) - 1) & (number < 2.0**31)


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")
