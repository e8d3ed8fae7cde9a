"""Clean and validate DataFrames of raw records using the field rules.

Most records contain only plain numbers and short labels. These take a fast path: a single match on
the whole record identifies them, and their numbers are cast directly. Only the remaining records go
through the full rules, in a loop over their fields. Inlining the rules for every field would
generate a method too large for the JVM to JIT-compile, and run several times slower.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.numbers import all_plain_or_empty
from wavetally.functions.text import empty_if_null, label, null_if_empty
from wavetally.ingest import field_rules as rules
from wavetally.schema import (
    CLEAN_COLUMNS,
    DAMAGE_COLUMNS,
    DESCRIPTIONS,
    EVENT_COLUMNS,
    LABELS,
    MAX_LABEL_LENGTH,
    PLACE,
    RAW_FIELDS,
    TSUNAMI_COLUMNS,
)

_READ_FIELDS = tuple(name for name in RAW_FIELDS if name not in rules.IGNORED_FIELDS)


def clean_records(records: DataFrame, keep_hour: bool = False) -> DataFrame:
    """Convert the raw fields in ``records`` to typed columns; other columns pass through.

    Adds a ``faults`` column that is null for valid records and otherwise lists ``field:reason`` in
    file order. Invalid fields are set to null, as is the hour unless ``keep_hour`` is set.
    """
    input_columns = records.columns
    passthrough_columns = [name for name in input_columns if name not in RAW_FIELDS]
    requested_fields = (*_READ_FIELDS, "hour") if keep_hour else _READ_FIELDS
    fields = tuple(
        name
        for name in RAW_FIELDS
        if name in input_columns and name in requested_fields
    )

    parsed_struct = F.struct(
        _parse_numeric_fields(fields).alias("_numbers"),
        _validate_fields(fields).alias("_faults"),
    )
    # The generator blocks Catalyst's predicate pushdown, so later filters can't re-parse a record.
    parsed_df = records.withColumn("_reading", parsed_struct).select(
        *input_columns, F.inline(F.array("_reading"))
    )
    typed_columns = (
        _clean_field(name, fields) for name in CLEAN_COLUMNS if name in input_columns
    )
    return parsed_df.select(
        *passthrough_columns,
        *typed_columns,
        null_if_empty(F.col("_faults")).alias("faults"),
    )


def sound_records(records: DataFrame) -> DataFrame:
    """Clean the records and return only those that pass validation."""
    return clean_records(records).filter(F.col("faults").isNull()).drop("faults")


def may_be_invalid() -> Column:
    """Return a cheap predicate that matches every invalid raw record, with few false positives."""
    return ~_is_trivially_valid(_READ_FIELDS)


def get_field_errors(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns``, ``field``, ``reason`` and ``raw_value`` for each invalid value."""

    def build_error_struct(field: Column, text: Column) -> Column:
        reason = rules.get_validation_error(field, text)
        return F.struct(
            field.alias("field"), reason.alias("reason"), text.alias("raw_value")
        )

    candidates_df = records.filter(may_be_invalid())
    validated_df = candidates_df.select(
        *keep_columns, F.inline(_map_fields(_READ_FIELDS, build_error_struct))
    )
    return validated_df.filter(F.col("reason").isNotNull())


def event_fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the cleaned time, location and cause of each record."""
    return clean_records(records.select(*keep_columns, *EVENT_COLUMNS)).drop("faults")


def measure_fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return each record's cleaned physical and impact fields, and an error count in ``faults``."""
    cleaned_df = clean_records(
        records.select(*keep_columns, *TSUNAMI_COLUMNS, *DAMAGE_COLUMNS)
    )
    return cleaned_df.withColumn(
        "faults", F.coalesce(F.array_size(F.split("faults", ",")), F.lit(0))
    )


def normalize_place_fields(
    records: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the normalised country and location of each record, without validating length."""
    return records.select(
        *keep_columns, *(label(F.col(name)).alias(name) for name in PLACE)
    )


def extract_numeric_tokens(
    records: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the floating-point measures as normalised, unparsed text for inspection."""

    def normalize_token(field: str) -> Column:
        text = F.col(field)
        return F.when(text != "", F.nullif(label(text), F.lit("null"))).alias(field)

    double_fields = (
        field for field in rules.MEASURE_FIELDS if CLEAN_COLUMNS[field] == "double"
    )
    return records.select(*keep_columns, *map(normalize_token, double_fields))


@cache
def _is_trivially_valid(fields: tuple[str, ...]) -> Column:
    labels = F.concat_ws("", *(name for name in fields if name in LABELS))
    return all_plain_or_empty(_get_numeric_fields(fields)) & (
        F.octet_length(labels) <= MAX_LABEL_LENGTH
    )


@cache
def _parse_numeric_fields(fields: tuple[str, ...]) -> Column:
    """Parse the numeric fields in ``fields`` into an array of doubles."""
    casts = (
        f"if(`{name}` <> '', double(`{name}`), {0 if name in rules.EVENT_NUMERIC_FIELDS else 'null'})"
        for name in _get_numeric_fields(fields)
    )
    slow_path = _map_fields(_get_numeric_fields(fields), rules.number_of)
    return F.when(
        _is_trivially_valid(fields), F.expr(f"array({', '.join(casts)})")
    ).otherwise(slow_path)


@cache
def _validate_fields(fields: tuple[str, ...]) -> Column:
    def format_error(field: Column, text: Column) -> Column:
        return F.concat(field, F.lit(":"), rules.get_validation_error(field, text))

    return F.when(_is_trivially_valid(fields), "").otherwise(
        F.array_join(_map_fields(fields, format_error), ",")
    )


@cache
def _clean_field(name: str, fields: tuple[str, ...]) -> Column:
    if name in LABELS:
        return rules.clean_label(F.col(name)).alias(name)
    if name in DESCRIPTIONS:
        return empty_if_null(F.col(name)).alias(name)
    value_sql = (
        f"get(_numbers, {_get_numeric_fields(fields).index(name)})"
        if name in fields
        else "null"
    )
    return F.expr(f"cast({value_sql} as {CLEAN_COLUMNS[name]}) as `{name}`")


def _map_fields(
    fields: Sequence[str], rule: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``rule(field_name, raw_text)`` to each field and return the results as an array."""
    return F.zip_with(F.lit(list(fields)), F.array(*fields), rule)


def _get_numeric_fields(fields: Iterable[str]) -> list[str]:
    return [name for name in fields if name in rules.NUMERIC_FIELDS]
