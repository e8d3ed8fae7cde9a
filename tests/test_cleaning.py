"""Tests for field parsing and validation rules. The malformed values are synthetic."""

import math
import random

import pytest

from tests.support import create_raw_records_df, collect_sorted_rows
from wavetally.functions.text import WHITE_SPACE
from wavetally.ingest.cleaning import (
    clean_records,
    get_field_errors,
    normalize_place_fields,
)

RANGE, JUNK = "out_of_range", "not_a_number"

# Raw text, then the expected value or error when parsed as a coordinate, date field, count and cost.
PARSING_CASES = [
    (None, 0.0, 0, None, None),
    ("", 0.0, 0, None, None),
    ("0", 0.0, 0, 0, 0.0),
    (" 7\u00a0", 7.0, 7, 7, 7.0),
    ("  ", 0.0, 0, JUNK, JUNK),
    ("12.9", 12.9, 12, 12, 12.9),
    ("-12.9", -12.9, -12, -12, -12.9),
    ("+.5", 0.5, 0, 0, 0.5),
    ("1E+3", 1000.0, 1000, 1000, 1000.0),
    ("1_000", 1000.0, 1000, JUNK, JUNK),
    ("1__0", 0.0, 0, JUNK, JUNK),
    ("1,5", 0.0, 0, JUNK, JUNK),
    ("1d", 0.0, 0, JUNK, JUNK),
    ("0x1p3", 0.0, 0, JUNK, JUNK),
    ("1+1", 0.0, 0, JUNK, JUNK),
    ("٣", 0.0, 0, JUNK, JUNK),
    (" NuLL ", 0.0, 0, None, None),
    ("NaN", RANGE, RANGE, JUNK, JUNK),
    ("-Infinity", RANGE, RANGE, JUNK, JUNK),
    ("1e999", RANGE, RANGE, RANGE, RANGE),
    ("2147483647.9", 2147483647.9, 2147483647, 2147483647, 2147483647.9),
    ("2147483648", 2147483648.0, RANGE, RANGE, 2147483648.0),
    ("-2147483648.9", -2147483648.9, -2147483648, -2147483648, -2147483648.9),
    ("-2147483649", -2147483649.0, RANGE, RANGE, -2147483649.0),
]


def clean_field_values(spark, field, texts):
    """Clean each text as ``field`` and return its value, or its error code if invalid."""
    cleaned_df = clean_records(
        create_raw_records_df(spark, *({field: text} for text in texts))
    )
    rows = collect_sorted_rows(cleaned_df, "record_id", field, "faults")
    assert all(value is None for _, value, errors in rows if errors)
    return [
        errors.removeprefix(f"{field}:") if errors else value
        for _, value, errors in rows
    ]


@pytest.mark.parametrize(
    ("field", "column"),
    [("latitude", 1), ("year", 2), ("total_deaths", 3), ("total_damage", 4)],
)
def test_parses_numeric_fields(spark, field, column):
    assert clean_field_values(spark, field, [row[0] for row in PARSING_CASES]) == [
        row[column] for row in PARSING_CASES
    ]


def test_coordinate_parsing_matches_python_float(spark):
    def parse_with_python(text):
        try:
            return float(text) if math.isfinite(float(text)) else RANGE
        except ValueError:
            return 0.0

    rng = random.Random(1)
    tokens = [*"0011999.._+-eE d", "inf", "nan", "\t"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    assert clean_field_values(spark, "longitude", texts) == list(
        map(parse_with_python, texts)
    )


def test_label_normalization_matches_python_strip_and_lower(spark):
    texts = [f"{space}A{space}B{space}" for space in WHITE_SPACE]
    texts += ["ÅSØ", "КУЛГОЛ", "İ", "ΟΔΟΣ", "ẞ", "\u200bx", "\ufeffx", WHITE_SPACE]
    expected = [text.strip().lower() for text in texts]
    assert clean_field_values(spark, "country", texts) == expected
    records_df = create_raw_records_df(spark, *({"location": text} for text in texts))
    places_df = normalize_place_fields(records_df, ["record_id"])
    assert [row[2] for row in collect_sorted_rows(places_df)] == expected


def test_label_length_counts_characters_after_cleaning(spark):
    texts = [" " + "É" * 250 + " ", "🌊" * 250, "x" * 251]
    assert clean_field_values(spark, "location", texts) == [
        "é" * 250,
        "🌊" * 250,
        "too_long",
    ]


def test_descriptions_are_preserved_verbatim(spark):
    texts = [" Few ", "null", "it's", "x" * 20_000, None]
    assert clean_field_values(spark, "total_damage_desc", texts) == [*texts[:-1], ""]


def test_errors_are_listed_in_source_column_order(spark):
    record = {
        "total_deaths": "many",
        "country": "x" * 251,
        "year": "inf",
        "hour": "nan",
    }
    records_df = create_raw_records_df(spark, record)
    expected_errors = "year:out_of_range,country:too_long,total_deaths:not_a_number"
    assert collect_sorted_rows(clean_records(records_df), "faults") == [
        (expected_errors,)
    ]
    assert collect_sorted_rows(get_field_errors(records_df, [])) == [
        ("country", "too_long", "x" * 251),
        ("total_deaths", JUNK, "many"),
        ("year", RANGE, "inf"),
    ]


def test_hour_is_parsed_only_with_keep_hour(spark):
    records_df = create_raw_records_df(
        spark, {"hour": "5"}, {"hour": "?"}, {"hour": "nan"}
    )
    assert (
        collect_sorted_rows(clean_records(records_df), "hour", "faults")
        == [(None, None)] * 3
    )
    with_hour_df = clean_records(records_df, keep_hour=True)
    assert collect_sorted_rows(with_hour_df, "hour", "faults") == [
        (None, "hour:out_of_range"),
        (0, None),
        (5, None),
    ]
