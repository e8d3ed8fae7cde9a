"""Tests for yearly trends and revision history, using synthetic rows and hand-computed results."""

import random
from datetime import datetime
from itertools import groupby

import pytest

from tests.support import create_df, create_raw_records_df, collect_sorted_rows
from wavetally.analytics.catalog import Catalog
from wavetally.analytics.history import build_impact_history, compute_yearly_trends
from wavetally.schema import DAMAGE, EVENT, TSUNAMI


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def test_yearly_trends_fill_missing_years_and_count_events_once(spark):
    country_years = [
        ("", 2001),
        ("", 2001),
        ("", 2003),
        (None, 2000),
        ("peru", 1999),
        ("fiji", None),
    ]
    events = [
        {"id": n, "country": country, "year": year}
        for n, (country, year) in enumerate(country_years)
    ]
    tsunamis = [
        {"id": n, "event_id": event_id} for n, event_id in enumerate([0, 0, 2, 4, 99])
    ]
    death_counts = [(0, 5), (0, 2), (1, None), (2, -3), (3, 50), (4, 60), (None, 70)]
    damages = [
        {"id": n, "tsunami_id": t, "total_deaths": d}
        for n, (t, d) in enumerate(death_counts)
    ]
    catalog = Catalog(
        create_df(spark, EVENT, events),
        create_df(spark, TSUNAMI, tsunamis),
        create_df(spark, DAMAGE, damages),
    )
    assert collect_sorted_rows(compute_yearly_trends(catalog, 2000, 2003, span=2)) == [
        (None, 2000, 1, None, 1.0, None),
        (None, 2001, 0, None, 0.5, None),
        (None, 2002, 0, None, 0.0, None),
        (None, 2003, 0, None, 0.0, None),
        ("", 2000, 0, None, 0.0, None),
        ("", 2001, 2, 7, 1.0, 7),
        ("", 2002, 0, None, 1.0, 7),
        ("", 2003, 1, -3, 0.5, 4),
    ]
    with pytest.raises(ValueError, match="at least one year"):
        compute_yearly_trends(catalog, 2003, 2000, span=2)


def test_reverted_values_create_new_version(spark):
    records_df = create_raw_records_df(
        spark,
        {"country": "Peru", "reported_at": day(3), "total_deaths": "5"},
        {"country": " PERU ", "reported_at": None, "total_deaths": "5"},
        {
            "country": "peru",
            "reported_at": day(1),
            "total_deaths": "5.2",
            "total_damage_desc": "x",
        },
        {"country": "peru", "reported_at": day(2), "latitude": "-0.0"},
        {"country": "peru", "reported_at": day(2), "total_deaths": "null"},
        {"country": "peru", "reported_at": day(4), "total_deaths": "many"},
        {"country": "fiji"},
    )
    columns = build_impact_history(records_df).columns[:8]
    assert collect_sorted_rows(build_impact_history(records_df), *columns) == [
        (1, 1, 2, None, day(2), False, 2, 5),
        (1, 2, 4, day(2), day(3), False, 2, None),
        (1, 3, 1, day(3), None, True, 1, 5),
        (7, 1, 7, None, None, True, 1, None),
    ]


def test_versions_of_event_spanning_many_ranges_match_single_pass(spark, as_if_large):
    rng = random.Random(4)
    death_counts = [
        *rng.choices(["", "1"], k=100),
        *["2"] * 200,
        *rng.choices(["", "1", "2"], k=100),
    ]
    signed_zeros = rng.choices(["0", "-0.0"], k=len(death_counts))
    reports = (
        {"total_deaths": deaths, "latitude": zero}
        for deaths, zero in zip(death_counts, signed_zeros)
    )
    runs = [
        list(run)
        for _, run in groupby(enumerate(death_counts, 1), lambda report: report[1])
    ]
    expected = [
        (1, n, run[0][0], len(run), n == len(runs)) for n, run in enumerate(runs, 1)
    ]
    columns = ("event_key", "version", "record_id", "reports", "is_current")
    assert (
        collect_sorted_rows(
            build_impact_history(create_raw_records_df(spark, *reports)), *columns
        )
        == expected
    )


def test_hot_and_regular_keys_handle_duplicates_and_empty_records_identically(
    spark, as_if_large
):
    def build_duplicated_reports(first_id, run_length, **event):
        revisions = [(day(2), "1"), (day(1), None), (None, "1")]
        reports = [
            {"reported_at": ts, "total_deaths": n}
            for ts, n in revisions
            for _ in range(run_length)
        ]
        return [
            event | report | {"record_id": n}
            for n, report in enumerate(reports, first_id)
        ] * 2

    records_df = create_raw_records_df(
        spark,
        *build_duplicated_reports(100, 30),
        *build_duplicated_reports(1, 2, country="peru")
    )
    history_df = build_impact_history(records_df)
    assert collect_sorted_rows(history_df, *history_df.columns[:8]) == [
        (1, 1, 5, None, day(1), False, 4, 1),
        (1, 2, 3, day(1), day(2), False, 4, None),
        (1, 3, 1, day(2), None, True, 4, 1),
        (100, 1, 160, None, day(1), False, 60, 1),
        (100, 2, 130, day(1), day(2), False, 60, None),
        (100, 3, 100, day(2), None, True, 60, 1),
    ]


def test_history_is_empty_when_all_records_are_invalid(spark):
    assert (
        collect_sorted_rows(
            build_impact_history(create_raw_records_df(spark, {"total_deaths": "many"}))
        )
        == []
    )
