"""Compare pattern lookups with a brute-force matcher that checks every lookup-place pair."""

import random
from functools import cache

import pytest

from tests.support import create_df, sort_rows, run_duckdb_query, collect_sorted_rows
from wavetally.ingest.places import look_up_places
from wavetally.operators import pattern_search
from wavetally.plans.places import location_pattern_lookup
from wavetally.schema import LOCATION
from wavetally.sources.tables import PLACE_LOOKUPS


def is_in_character_class(char, char_class):
    if len(char_class) >= 3 and char_class[1] == "-":
        return char_class[0] <= char <= char_class[2] or is_in_character_class(
            char, char_class[3:]
        )
    return bool(char_class) and (
        char_class[0] == char or is_in_character_class(char, char_class[1:])
    )


@cache
def matches(pattern, text):
    if pattern.startswith("%"):
        return any(matches(pattern[1:], text[start:]) for start in range(len(text) + 1))
    if not pattern or not text:
        return pattern == text
    if pattern.startswith("["):
        class_body, closing_bracket, rest = pattern[1:].partition("]")
        char_class = class_body.removeprefix("^")
        is_match = is_in_character_class(text[0], char_class) != class_body.startswith(
            "^"
        )
        return (
            bool(closing_bracket and char_class)
            and is_match
            and matches(rest, text[1:])
        )
    return pattern[0] in ("_", text[0]) and matches(pattern[1:], text[1:])


def brute_force_lookup(lookups, places):
    places = sorted(place for place in places if None not in place)

    def find_first_match(*raw_patterns):
        patterns = [(text or "").strip().lower() for text in raw_patterns]
        return next(
            (key for key, *texts in places if all(map(matches, patterns, texts))), None
        )

    return sort_rows(
        {(key, find_first_match(*raw_patterns)) for key, *raw_patterns in lookups}
    )


def run_lookup(spark, lookups, places):
    dfs = (
        create_df(
            spark, table, (dict(zip(table.columns, row, strict=True)) for row in rows)
        )
        for table, rows in ((PLACE_LOOKUPS, lookups), (LOCATION, places))
    )
    return collect_sorted_rows(look_up_places(*dfs))


def test_lookup_matches_brute_force_on_sample_data(spark, data_dir):
    lookups, places = (
        run_duckdb_query(data_dir, f"FROM {name}").fetchall()
        for name in ("place_lookups", "stored_locations")
    )
    assert collect_sorted_rows(
        location_pattern_lookup(spark, data_dir)
    ) == brute_force_lookup(lookups, places)


def test_random_patterns_on_skewed_places(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(pattern_search, "ROWS_PER_HAND", 7)
    monkeypatch.setattr(pattern_search, "PATTERNS_PER_LANE", 5)
    # Synthetic names with many LIKE and regex metacharacters.
    rng = random.Random(7)
    alphabet = "aaabbbcé🌊-^[]%_\\.&\n"
    char_classes = [
        "[a-b]",
        "[^a]",
        "[-a]",
        "[b-]",
        "[[%_]",
        "[]",
        "[c-a]",
        "[&&\\]",
        "[é-🌊]",
    ]
    tokens = [*alphabet, *"%%%%__", *char_classes]

    def generate_text(symbols):
        return (
            "".join(rng.choices(symbols, k=rng.randint(0, 4)))
            if rng.random() > 0.03
            else None
        )

    places = [
        (key, rng.choice(["ab", generate_text(alphabet)]), generate_text(alphabet))
        for key in range(400, 0, -1)
    ]
    lookups = [
        (key, rng.choice([" AB", "%", generate_text(tokens)]), generate_text(tokens))
        for key in range(900)
    ]
    expected = brute_force_lookup(lookups, places)
    assert 200 < sum(match_id is not None for _, match_id in expected) < 700
    assert run_lookup(spark, lookups + lookups[:20], places) == expected


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    lookups = [(1, "%", "%a" * 40 + "%[b]"), (2, "%", "%a" * 40)]
    assert run_lookup(spark, lookups, [(5, "x", "a" * 250)]) == [(1, None), (2, 5)]


@pytest.mark.parametrize(
    "pattern_for",
    [
        lambda code: f"%harbour%{code}%",
        lambda code: "".join(f"[{char}]" for char in f"harbour {code}") + "%",
        lambda code: "".join(f"[^{char}]" for char in code[1:]) + "%",
    ],
    ids=["common_then_rare", "small_classes", "wide_classes"],
)
def test_candidate_pairs_scale_linearly_with_pattern_count(
    spark, monkeypatch, pattern_for
):
    original_candidates = pattern_search._candidates
    pair_counts = []

    def candidates_spy(*args):
        pair_counts[-1] += original_candidates(*args).count()
        return original_candidates(*args)

    monkeypatch.setattr(pattern_search, "_candidates", candidates_spy)
    for size in (300, 1200):
        codes = [
            f"{number:06}" for number in random.Random(size).sample(range(10**6), size)
        ]
        places = [(key, "x", f"harbour {code} bay") for key, code in enumerate(codes)]
        lookups = [(key, "%", pattern_for(code)) for key, code in enumerate(codes[::3])]
        pair_counts.append(0)
        assert all(
            match_id in (0, 3 * key)
            for key, match_id in run_lookup(spark, lookups, places)
        )
    assert pair_counts[1] <= 4.4 * pair_counts[0]
