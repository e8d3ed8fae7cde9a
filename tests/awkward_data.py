"""Generate a small dataset of edge cases that are rare in real data.

All names and values are synthetic, and much of the text is deliberately malformed. The data is
skewed: one file, one event, one tsunami and one place each account for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_data_folder
from wavetally.schema import (
    DAMAGE_COLUMNS,
    DESCRIPTIONS,
    EVENT_KEY,
    LABELS,
    RAW_FIELDS,
    TSUNAMI_COLUMNS,
)

COUNTRIES = ["avel", "borun", "çétia", "ёлм", "a, b", 'o"d', "z", "ｚ", "🌊", "", None]
LOCATIONS = ["bay", "day", "bays", "ba", "b🌊y", "cape\nend", "50%", "a_b", "[x]"]
LOCATIONS += ["x" * 250, "", None]
NOTES = ["", " ", " Few ", "null", 'say "no"', '"', "a,b", "c:\\"]
NOTES += ["one\ntwo", "x\r\ny", "it's", None]
VALID_NUMBERS = ["", "", None, "0", "-0", "7", " 7 ", "+7"]
VALID_NUMBERS += ["26.9", "-12.9", "1e3", ".5", "7.", "NULL"]
EDGE_CASE_NUMBERS = [
    " ",
    "abc",
    "1d",
    "1_000",
    "1__0",
    "nan",
    "-Inf",
    "1e999",
    "3000000000",
    "٣",
    "1,5",
]


def write_edge_case_dataset(output_dir):
    rng = random.Random(5)
    events = _generate_events(rng)
    tsunamis = _generate_child_rows(rng, TSUNAMI_COLUMNS, "event_id", events)
    damages = _generate_child_rows(rng, DAMAGE_COLUMNS, "tsunami_id", tsunamis)
    records = _generate_records(rng, events)
    places = [{"id": 3 * n, **_place(rng)} for n in range(1, 60)]
    lookups = [{"lookup_id": n, **_place(rng)} for n in range(60)]
    return write_data_folder(
        output_dir,
        Event=events,
        Tsunami=tsunamis,
        Damage=damages,
        Location=places,
        catalog_records=records,
        catalog_lines=_generate_lines(rng, records),
        place_lookups=lookups + lookups[:9],
    )


def _place(rng):
    return {"country": rng.choice(COUNTRIES), "location": rng.choice(LOCATIONS)}


def _generate_ids(rng, count):
    return rng.sample([*range(-5, 2 * count), *range(2**40, 2**40 + 20)], count)


def _generate_events(rng):
    def generate_event():
        return _place(rng) | {
            "year": rng.choice(
                [None, 0, -479, -400, -100, 1900, 1960, 1999, 2000, 2023]
            ),
            "month": rng.choice([None, 0, 2, 2, 2, 4, 13]),
            "day": rng.choice([None, 0, -1, 29, 29, 29, 31]),
            "hour": rng.choice([None, None, 24]),
            "minute": rng.choice([0, 59, 60]),
            "second": rng.choice([0, 0, -1]),
            "cause_code": rng.choice(["1", "6", "", None]),
            "latitude": rng.choice([None, 0.0, 0.0, 0.3, 0.6, 90.0, -90.0, 95.5]),
            "longitude": rng.choice([None, 0.0, 180.0, -180.0, 179.8, -0.2, 359.5]),
        }

    hot_event = (
        generate_event() | dict.fromkeys(EVENT_KEY, 2) | dict.fromkeys(LABELS, "bay")
    )
    return [
        (hot_event if rng.random() < 1 / 3 else generate_event()) | {"id": key}
        for key in _generate_ids(rng, 400)
    ]


def _generate_child_rows(rng, columns, foreign_key, parents):
    values_by_type = {
        "int": [None, None, 0, -1, 3, 3, 2_000_000_000],
        "double": [None, None, 0.0, -0.5, 1.0, 2.0, 5.25, 496.0],
        "string": NOTES,
    }

    def choose_parent_id():
        if rng.random() < 1 / 3:
            return parents[0]["id"]
        return rng.choice([None, -77, *(rng.choice(parents)["id"] for _ in range(12))])

    rows = [
        {name: rng.choice(values_by_type[dtype]) for name, dtype in columns.items()}
        | {"id": key, foreign_key: choose_parent_id()}
        for key in _generate_ids(rng, 400)
    ]
    rows[0][foreign_key] = parents[0]["id"]
    return rows


def _generate_records(rng, events):
    def generate_record(record_id):
        file_id = (
            7 if rng.random() < 1 / 3 else rng.choice([-2, 3, 9, 10, 11, 100, 2**40])
        )
        fields = {name: rng.choice(VALID_NUMBERS) for name in RAW_FIELDS}
        fields |= {name: rng.choice(NOTES) for name in DESCRIPTIONS}
        event = rng.choice(events)
        for name in EVENT_KEY:
            text = None if event[name] is None else str(event[name])
            fields[name] = text and rng.choice(
                [text, text.upper(), f"\u3000{text}\x1f"]
            )
        if file_id in (3, 10) and rng.random() < 0.7:
            fields |= {
                name: rng.choice(EDGE_CASE_NUMBERS)
                for name in rng.sample(RAW_FIELDS, 3)
            }
            fields[rng.choice([*LABELS, *["hour"] * 9])] = "É" * 251
        reported_at = rng.choice(
            [None, datetime(2026, 1, 1) + timedelta(hours=rng.randrange(90))]
        )
        return fields | {
            "record_id": record_id,
            "file_id": file_id,
            "reported_at": reported_at,
        }

    return [generate_record(record_id) for record_id in _generate_ids(rng, 400)]


def _generate_lines(rng, records):
    def format_csv_field(text):
        needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    files = {}
    for record in records:
        line = ",".join(format_csv_field(record[name] or "") for name in RAW_FIELDS)
        files.setdefault(record["file_id"], []).extend(
            [line] + [""] * (rng.random() < 0.1)
        )
    files[11] += [" ", "a,b", "," * 26, '"",' * 24]
    files |= {
        200: files[9][::-1],
        201: files[9][:5],
        202: files[9] * 2,
        203: files[9],
        204: [],
    }

    headers = [["", ""], ["\ufeffyear,month", '"two\nlines"'], ["title", "," * 25]]
    files = {file_id: rng.choice(headers) + lines for file_id, lines in files.items()}
    files[205] = ["only a header"]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows
