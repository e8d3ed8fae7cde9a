"""Approximate aggregates must match the exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import run_duckdb_query, write_data_folder
from wavetally.plans import analysis


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write a dataset with more distinct places and heights than any sketch can store exactly."""
    counts = {"third": 30_000, "just enough": 450, "too few": 359}
    names = [name for name, count in counts.items() for _ in range(count)]
    names += map(str, range(90_000 - len(names)))
    records = (
        {"record_id": n, "country": "Avel", "location": names[n * 7_919 % len(names)]}
        for n in range(len(names))
    )
    heights = (n * 7_919 % 90_001 for n in range(90_000))
    tsunamis = (
        {"id": n, "event_id": 1, "max_water_height": h} for n, h in enumerate(heights)
    )
    return write_data_folder(
        tmp_path_factory.mktemp("long_tail"),
        catalog_records=records,
        Event=[{"id": 1}],
        Tsunami=tsunamis,
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir", "long_tail_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_normalized_places(folder):
    rows = run_duckdb_query(
        folder, "SELECT country, location FROM catalog_records"
    ).fetchall()
    return [tuple((text or "").strip().lower() for text in row) for row in rows]


def test_distinct_places(spark, folder):
    groups = defaultdict(list, {(True, None): read_normalized_places(folder)})
    for place in groups[True, None]:
        groups[False, place[0]].append(place)
    for row in analysis.approx_places_per_country(spark, folder).collect():
        places = groups.pop((row.overall, row.country))
        exact_count = len({place for place in places if place[1]})
        assert row.records == len(places)
        assert abs(row.places - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )
    assert not groups


def test_frequent_places(spark, folder):
    exact_counts = Counter(
        place for place in read_normalized_places(folder) if place[1]
    )
    total = exact_counts.total()
    rows = analysis.approx_frequent_places(spark, folder).collect()
    for country, location, approx_count, reported_total in rows:
        assert reported_total == total
        assert exact_counts[country, location] >= 0.004 * total
        assert abs(approx_count - exact_counts[country, location]) <= 0.001 * total
    assert {
        place for place in exact_counts if exact_counts[place] >= 0.005 * total
    } <= {row[:2] for row in rows}


def test_height_quantiles(spark, folder):
    query = """
        SELECT country, list(max_water_height ORDER BY max_water_height)
        FROM stored_tsunamis JOIN stored_events e ON e.id = event_id
        WHERE max_water_height IS NOT NULL
        GROUP BY country
    """
    heights_by_country = dict(run_duckdb_query(folder, query).fetchall())
    quantiles_df = analysis.approx_wave_height_quantiles(spark, folder)
    for country, count, *estimates in quantiles_df.collect():
        heights = heights_by_country.pop(country)
        rank_tolerance = 1 + count / 1000
        assert count == len(heights)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(heights, estimate) + 1
            max_rank = bisect_right(heights, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
    assert not heights_by_country
