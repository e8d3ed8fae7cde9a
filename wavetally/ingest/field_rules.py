"""Parsing and validation rules for raw fields.

=================  ==========================================  ==================================
Field type         Cleaned value                               Validation error
=================  ==========================================  ==================================
label              stripped and lower-cased                    ``too_long``
time, coordinates  the number; 0 if missing or non-numeric     ``out_of_range``
measure            the number; null if empty or ``null``       ``not_a_number``, ``out_of_range``
description        verbatim
=================  ==========================================  ==================================

The rules take the field name as a column, so one expression can handle all fields of a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.functions import numbers
from wavetally.functions.text import empty_if_null, label
from wavetally.schema import CLEAN_COLUMNS, EVENT_COLUMNS, LABELS, MAX_LABEL_LENGTH

NUMERIC_FIELDS = [
    name for name, data_type in CLEAN_COLUMNS.items() if data_type != "string"
]
EVENT_NUMERIC_FIELDS = [name for name in NUMERIC_FIELDS if name in EVENT_COLUMNS]
MEASURE_FIELDS = [name for name in NUMERIC_FIELDS if name not in EVENT_COLUMNS]
# Skipped during loading, although callers can opt to keep the hour.
IGNORED_FIELDS = ("hour", "validity_number")

_INTEGER_FIELDS = [name for name in NUMERIC_FIELDS if CLEAN_COLUMNS[name] == "int"]


def clean_label(text: Column) -> Column:
    """Return the normalised label, or null if it is too long."""
    return F.when(_is_too_long(text), None).otherwise(label(text))


def number_of(field: Column, text: Column) -> Column:
    """Parse a numeric field without truncating it, returning null if it is invalid."""
    number = _parse(field, text)
    return (
        F.when(empty_if_null(text) == "", F.when(field.isin(EVENT_NUMERIC_FIELDS), 0.0))
        .when(numbers.is_plain_number(text), text.cast("double"))
        .when(_fits_field_type(field, number), number)
    )


def get_validation_error(field: Column, text: Column) -> Column:
    """Return the reason ``text`` is invalid for ``field``, or null if it is valid."""
    number = _parse(field, text)
    return (
        F.when(
            (empty_if_null(text) == "") | ~field.isin(*NUMERIC_FIELDS, *LABELS), None
        )
        .when(field.isin(*LABELS), F.when(_is_too_long(text), "too_long"))
        .when(numbers.is_plain_number(text) | (label(text) == "null"), None)
        .when(number.isNull(), "not_a_number")
        .when(~_fits_field_type(field, number), "out_of_range")
    )


def is_coerced_to_zero(field: Column, text: Column) -> Column:
    """Return whether non-empty text is silently coerced to 0 because it is not numeric."""
    return (
        field.isin(EVENT_NUMERIC_FIELDS)
        & (text != "")
        & numbers.parse_number_lenient(text).isNull()
    )


def _parse(field: Column, text: Column) -> Column:
    parsed_or_zero = F.coalesce(numbers.parse_number_lenient(text), F.lit(0.0))
    return F.when(
        field.isin(MEASURE_FIELDS), numbers.parse_number_strict(text)
    ).otherwise(parsed_or_zero)


def _fits_field_type(field: Column, number: Column) -> Column:
    return F.when(field.isin(_INTEGER_FIELDS), numbers.fits_int(number)).otherwise(
        numbers.is_finite(number)
    )


def _is_too_long(text: Column) -> Column:
    # Check the byte length first: it is cheap, and an upper bound on the cleaned character count.
    return (F.octet_length(text) > MAX_LABEL_LENGTH) & (
        F.length(label(text)) > MAX_LABEL_LENGTH
    )
