"""Idempotency tests for jobs that modify a store."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from wavetally.analytics import saved_totals
from wavetally.analytics.catalog import Catalog
from wavetally.ingest import merging, places
from wavetally.plans.inputs import read_catalog_records, create_store
from wavetally.quality.audits import find_broken_links
from wavetally.quality.repeats import delete_duplicate_events
from wavetally.schema import MODEL_TABLES


@pytest.fixture
def filled_store(spark, awkward_dir, tmp_path):
    return create_store(spark, awkward_dir, str(tmp_path), *MODEL_TABLES)


@pytest.fixture
def records(spark, awkward_dir):
    return read_catalog_records(spark, awkward_dir)


def collect_tables(store, tables=MODEL_TABLES):
    return [collect_sorted_rows(store.read(table)) for table in tables]


@pytest.mark.parametrize(
    "job",
    [
        merging.load_unseen_events,
        merging.merge_revisions,
        places.get_or_create_locations,
        pytest.param(
            lambda txn, _: places.link_events_to_locations(txn), id="link_events"
        ),
        pytest.param(lambda txn, _: delete_duplicate_events(txn), id="delete_repeats"),
    ],
)
def test_job_is_idempotent(filled_store, records, job):
    states = [collect_tables(filled_store)]
    for _ in range(2):
        with filled_store.change() as txn:
            job(txn, records)
        states.append(collect_tables(filled_store))
    assert states[0] != states[1] == states[2]


def test_saved_totals_are_unaffected_by_file_batching_or_replay(
    spark, filled_store, records
):
    def compute_totals(*batches):
        with filled_store.change() as txn:
            saved_totals.save_totals(txn, Catalog.of(txn.base))
        for batch_df in batches:
            with filled_store.change() as txn:
                saved_totals.merge_files_into_totals(txn, batch_df)
        return saved_totals.get_current_totals(filled_store.snapshot()).collect()

    single_batch_totals = compute_totals(records)
    assert sum(row.new_events for row in single_batch_totals) > 0
    assert_same_rows(
        compute_totals(records.filter(F.col("file_id") < 9), records, records),
        single_batch_totals,
    )
