"""Compare job output on a small synthetic dataset with hand-computed results."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, build_csv_line, write_data_folder
from wavetally.plans.registry import get_jobs
from wavetally.schema import EVENT_KEY


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


EVENTS = table(
    "id year month day cause_code latitude longitude country location",
    (1, 1900, 2, 29, "1", 10.5, -20.5, "a", "bay"),
    (2, 1900, 2, 28, "1", 10.0, -21.0, "a", "bays"),
    (3, 1900, 13, 31, "", 90.0, 180.0, "", "cove"),
    (4, 1900, None, None, None, 0.0, 0.0, None, "cove"),
    (5, 2000, 2, 29, "1", 91.0, 0.0, "a", "days"),
    (6, -479, 4, 31, "1", None, 5.0, "a", "days"),
    (7, 0, 0, 0, "1", -0.5, 0.0, "b", "bay"),
    **dict.fromkeys(EVENT_KEY, 0),
)
TSUNAMIS = table(
    "id event_id max_water_height",
    (11, 1, 5.0),
    (12, 1, 1.0),
    (13, 2, 5.0),
    (14, 3, None),
    (15, 4, 2.0),
    (16, 5, 10.0),
    (17, 99, 50.0),
    (18, None, 50.0),
)
DAMAGES = table(
    "id tsunami_id total_deaths total_damage total_houses_destroyed",
    (21, 11, 4, 1.0, 2),
    (22, 11, 3, 2.0, None),
    (23, 12, -1, None, None),
    (24, 13, 6, 6.0, None),
    (25, 14, 12, None, None),
    (26, 15, 0, None, 2),
    (27, 17, 100, 9.0, 9),
    (28, None, 100, 9.0, 9),
)
RECORDS = table(
    "record_id reported_at year day latitude longitude location total_deaths total_damage",
    (1, datetime(2024, 1, 2), "1900", "29", "10.5", "-20.5", " BAY", "8", ""),
    (2, datetime(2024, 1, 1), "1900", "29", "10.5", "-20.5", "bay", "9", "9"),
    (3, datetime(2024, 1, 3), "1900", "29", "10.5", "-20.5", "bay", "many", None),
    (4, None, "2000", "29", "91", "", "days", "1", None),
    (5, None, "2000", "29", "91", "", "days", "2", None),
    (6, None, "soon", "", "", "", "reef", "", None),
    (7, None, "", "", "", "", "Reef", "3", None),
    file_id=1,
    month="2",
    cause_code="1",
    country="A",
)
X = build_csv_line(year=2001, country="X")
Y = build_csv_line(year=2002, total_deaths=7)
FILES = {
    1: ["title", "header", X, "", Y],
    2: [f"\N{BOM}{X}", Y, Y, X],
    3: ["", "", X, X, Y],
    4: ["title", "header"],
    5: ["", build_csv_line(year="nan"), X, "too,short"],
}
LINES = [
    # The last file has gaps in its line numbers.
    {"file_id": file_id, "line_no": line_no * (10 if file_id == 5 else 1), "line": line}
    for file_id, lines in FILES.items()
    for line_no, line in enumerate(lines, start=1)
]

EXPECTED_RESULTS = {
    "hazard_grid": [
        (10, -21, 2, 11 / 3, 5.0, 12),
        (89, -180, 1, None, None, 12),
        (-1, 0, 1, None, None, None),
    ],
    "wave_height_exceedance": [
        *(("a", height, 3, 2, 63.0) for height in (1, 2, 5)),
        ("a", 10, 1, 1, 126.0),
        *(("", height, 0, 0, None) for height in (1, 2, 5, 10)),
        *((None, height, 1, 1, 126.0) for height in (1, 2)),
        *((None, height, 0, 0, None) for height in (5, 10)),
    ],
    "impact_by_cause_and_century": [
        ("cause_century", "1", 1900, 2, 12, 9.0),
        *(
            ("cause_century", "1", century, 1, None, None)
            for century in (2000, -500, None)
        ),
        ("cause_century", "", 1900, 1, 12, None),
        ("cause_century", None, 1900, 1, 0, None),
        ("cause", "1", None, 5, 12, 9.0),
        ("cause", "", None, 1, 12, None),
        ("cause", None, None, 1, 0, None),
        ("century", None, 1900, 4, 24, 9.0),
        *(("century", None, century, 1, None, None) for century in (2000, -500, None)),
        ("all", None, None, 7, 24, 9.0),
    ],
    "country_impact_summary": [
        ("a", 4, 4, 12, 2, None, 3.0, 5.25, 1),
        ("", 1, 1, 12, None, None, None, None, 1),
        (None, 1, 1, 0, 2, None, None, 2.0, 3),
        ("b", 1, 0, None, None, None, None, None, None),
    ],
    "rank_countries_by_year": [
        (1900, "a", 2, 1, 0.5),
        (1900, None, 1, 2, 0.25),
        (1900, "", 1, 3, 0.25),
        (2000, "a", 1, 1, 1.0),
        (-479, "a", 1, 1, 1.0),
        (0, "b", 1, 1, 1.0),
    ],
    "top_countries_in_period": [
        ("total_deaths", 1, "", 12),
        ("total_deaths", 2, "a", 12),
        ("total_deaths", 3, None, 0),
        ("total_houses_destroyed", 1, None, 2),
        ("total_houses_destroyed", 2, "a", 2),
        ("total_houses_destroyed", 3, "", None),
        *(
            (measure, position, country, None)
            for measure in ("total_missing", "total_injuries", "total_houses_damaged")
            for position, country in enumerate([None, "", "a"], start=1)
        ),
    ],
    "deadliest_places_per_country": [
        ("a", 1, "bay", 6, 1),
        ("a", 2, "bays", 6, 1),
        ("", 1, "cove", 12, 1),
    ],
    "highest_waves_per_country": [
        ("a", 1, 16, 5, 2000, "days", 10.0, None),
        ("a", 2, 11, 1, 1900, "bay", 5.0, 7),
        ("a", 3, 13, 2, 1900, "bays", 5.0, 6),
        ("a", 4, 12, 1, 1900, "bay", 1.0, -1),
        (None, 1, 15, 4, 1900, "cove", 2.0, 0),
    ],
    "audit_event_ranges": [
        (1, "day", 29),
        (3, "month", 13),
        (5, "latitude", 91),
        (6, "day", 31),
    ],
    "merge_place_spellings": [
        ("a", "bay", 1, "days", 4),
        ("a", "bays", 1, "days", 4),
        ("a", "days", 2, "days", 4),
        ("b", "bay", 1, "bay", 1),
    ],
    "load_unseen_records": [
        (1, "known", 1),
        (2, "known", 1),
        (3, "faulty", None),
        (4, "known", 5),
        (5, "known", 5),
        (6, "loaded", 8),
        (7, "repeat", 8),
    ],
    "find_resent_files": [
        (1, 2, 0, None),
        (2, 2, 2, 1),
        (3, 3, 3, None),
        (4, 0, 0, None),
        (5, 2, 1, None),
    ],
    "audit_preambles": [(2, 1, 2001, "x", "", None), (2, 2, 2002, "", "", 7)],
    "withdraw_resent_files": [
        (1, "loaded", 2, 2, 2, 2, 1, 2),
        (2, "withdrawn", 2, 0, 0, 0, None, None),
        (3, "loaded", 3, 3, 3, 3, 5, 7),
        (5, "rejected", 2, 0, 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = write_data_folder(
        tmp_path_factory.mktemp("worked"),
        Event=EVENTS,
        Tsunami=TSUNAMIS,
        Damage=DAMAGES,
        catalog_records=RECORDS,
        catalog_lines=LINES,
    )
    return lambda name: get_jobs()[name](spark, input_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(run, name):
    assert_same_rows(run(name).collect(), EXPECTED_RESULTS[name])


def test_event_join_excludes_orphan_tsunamis(run):
    joined = run("join_tsunami_event").select("tsunami_id", "location").collect()
    assert dict(joined) == {
        11: "bay",
        12: "bay",
        13: "bays",
        14: "cove",
        15: "cove",
        16: "days",
    }


def test_profile_distinguishes_zeroed_values_from_invalid_values(run):
    profile = {
        field: tuple(stats) for field, *stats in run("profile_raw_fields").collect()
    }
    assert len(profile) == 26
    assert profile["year"] == (1, 6, 3, 4, 0, 1)
    assert profile["location"] == (0, 7, 5, 4, 0, 0)
    assert profile["total_deaths"] == (1, 6, 6, 4, 1, 0)
    assert profile["hour"] == (7, 0, 0, None, 0, 0)


def test_latest_valid_revision_updates_only_provided_fields(run):
    merged_df = run("merge_damage_revisions")
    assert merged_df.count() == 9
    revised_df = merged_df.filter("revised_by is not null")
    assert_same_rows(
        revised_df.select(
            "id", "tsunami_id", "total_deaths", "total_damage", "revised_by"
        ).collect(),
        [
            (21, 11, 8, 1.0, 1),
            (22, 11, 8, 2.0, 1),
            (23, 12, 8, None, 1),
            (29, 16, 2, None, 5),
        ],
    )
