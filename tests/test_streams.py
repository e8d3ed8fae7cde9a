"""Streaming tests: jobs with nondeterministic IDs or deduplication, and failure recovery."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    run_duckdb_query,
    collect_sorted_rows,
)
from wavetally.analytics.catalog import Catalog
from wavetally.operators.joins import join_many_to_one
from wavetally.plans import sql, streams
from wavetally.schema import LINKED_TABLES, LOCATION
from wavetally.sources.tables import CATALOG_RECORDS
from wavetally.storage.store import Store
from wavetally.streaming import intake, monitors
from wavetally.streaming.impact_feed import IMPACT_FEED, impact_feed
from wavetally.streaming.job import read_parquet_stream


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["before_commit", "after_commit"])
def failure(request, monkeypatch):
    """Return a context manager that fails the first micro-batch before or after its commit."""
    original_publish = Store.publish

    def failing_publish(*args):
        if request.param == "after_commit":
            original_publish(*args)
        raise OSError("stopped")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch:
            patch.setattr(Store, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="stopped"):
                yield

    return inject_failure


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that writes input rows by table name and runs the impact feed on them."""

    def write_and_process(**rows_by_table):
        for table in LINKED_TABLES:
            deliver(tmp_path / table.name, table, *rows_by_table.get(table.name, ()))
        sources = (
            read_parquet_stream(spark, str(tmp_path / t.name), t) for t in LINKED_TABLES
        )
        impact_feed(Catalog(*sources)).catch_up(store)
        return collect_sorted_rows(store.read(IMPACT_FEED), "damage_id", "year")

    return write_and_process


def deliver(input_dir, table, *rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def test_streamed_files_load_exactly_once_with_ids_in_record_order(spark, folder):
    loaded_df = streams.stream_load_catalog(spark, folder)
    assert_matches_sql(
        loaded_df.drop("event_id"),
        folder,
        sql.build_deterministic_statement("stream_load_catalog"),
    )
    rows = collect_sorted_rows(loaded_df, "file_id", "record_no", "event_id")
    assert len({event_id for *_, event_id in rows if event_id > 0}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))


def test_deduplication_emits_each_record_once_with_one_of_its_source_ids(spark, folder):
    reference = run_duckdb_query(
        folder, sql.build_deterministic_statement("stream_drop_repeats")
    )
    expected = {
        tuple(content): record_ids for record_ids, *content in reference.fetchall()
    }
    deduplicated_df = streams.stream_drop_repeats(spark, folder)
    assert deduplicated_df.columns == ["record_id", *reference.columns[1:]]
    for record_id, *content in deduplicated_df.collect():
        assert record_id in expected.pop(tuple(content))
    assert not expected


def test_location_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, folder, tmp_path
):
    locations_df = streams.stream_location_upsert(spark, folder, str(tmp_path))
    assert_matches_sql(
        locations_df.drop("location_id"),
        folder,
        sql.build_deterministic_statement("stream_location_upsert"),
    )
    assert locations_df.filter("known_id <> location_id").isEmpty()

    existing = run_duckdb_query(folder, "FROM stored_locations ORDER BY id").fetchall()
    inserted = collect_sorted_rows(
        locations_df.filter("known_id is null"), "location_id", "country", "location"
    )
    stored = collect_sorted_rows(Store(spark, str(tmp_path / "store")).read(LOCATION))
    assert stored == existing + inserted
    assert len({key for key, *_ in stored}) == len(stored)


@pytest.mark.parametrize(
    ("make_job", "table", "columns", "expected"),
    [
        (
            monitors.country_totals,
            monitors.COUNTRY_TOTALS,
            ["events"],
            [(1,), (2,), (3,)],
        ),
        (
            intake.distinct_records,
            intake.DISTINCT_RECORDS,
            ["country"],
            [("a",), ("b",), ("c",)],
        ),
        (
            intake.register_streamed_places,
            LOCATION,
            [],
            [(1, "a", ""), (2, "b", ""), (3, "c", "")],
        ),
    ],
    ids=["totals", "distinct", "places"],
)
def test_recovers_from_failure_without_data_loss_or_duplicates(
    spark, store, tmp_path, failure, make_job, table, columns, expected
):
    input_dir = tmp_path / "inbox"

    def write_and_process(first_id, countries):
        records = (
            {"record_id": n, "country": name}
            for n, name in enumerate(countries, first_id)
        )
        deliver(input_dir, CATALOG_RECORDS, *records)
        make_job(read_parquet_stream(spark, str(input_dir), CATALOG_RECORDS)).catch_up(
            store
        )

    write_and_process(1, "a")
    with failure():
        write_and_process(2, "ab")
    write_and_process(4, "abc")
    assert collect_sorted_rows(store.read(table), *columns) == expected


def test_child_rows_join_late_arriving_parents_after_failure(feed, failure):
    assert (
        feed(Damage=[{"id": 1, "tsunami_id": 5}, {"id": 2, "tsunami_id": 6}, {"id": 3}])
        == []
    )
    assert feed(Tsunami=[{"id": 5, "event_id": 9}]) == []
    with failure():
        feed(Event=[{"id": 9, "year": 1960}])
    assert feed(Damage=[{"id": 4, "tsunami_id": 5}]) == [(1, 1960), (4, 1960)]


def test_join_input_stays_bounded_with_old_and_dangling_foreign_keys(feed, monkeypatch):
    input_counts = []

    def join_spy(child_df, parent_df, on, *args):
        if on == ["event_id"]:
            input_counts.append(child_df.count() + parent_df.count())
        return join_many_to_one(child_df, parent_df, on, *args)

    monkeypatch.setattr("wavetally.streaming.impact_feed.join_many_to_one", join_spy)
    for first_id in range(0, 2_000, 200):
        ids = range(first_id, first_id + 200, 2)
        event_ids = [0, 10**9, first_id + 201, *ids[3:]]
        tsunamis = [
            {"id": key, "event_id": event_id} for key, event_id in zip(ids, event_ids)
        ]
        feed(Event=[{"id": key} for key in ids], Tsunami=tsunamis)
    assert input_counts == [200] + [201] * 9
