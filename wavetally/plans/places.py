"""Jobs that query and update the Location table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.analytics.reports import count_rows
from wavetally.ingest import places
from wavetally.plans.inputs import read_catalog_records, create_store, read_stored_table
from wavetally.schema import EVENT, LOCATION, PLACE
from wavetally.sources.tables import PLACE_LOOKUPS, read_table


def location_get_or_create(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each record's location id, inserting new places into Location."""
    with create_store(spark, data_dir, work_dir, LOCATION).change() as txn:
        return places.get_or_create_locations(
            txn, read_catalog_records(spark, data_dir)
        )


def backfill_locations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill Location from stored events, link them to it, and return event counts per place."""
    store = create_store(spark, data_dir, work_dir, EVENT, LOCATION)
    with store.change() as txn:
        places.link_events_to_locations(txn)
    is_new = (F.col("location_id") > txn.base.last_id(LOCATION)).alias("added")
    return places.count_events_by_location(store.snapshot()).select(
        "location_id", *PLACE, is_new, "events"
    )


def location_pattern_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first stored place that matches each request's search patterns."""
    lookups_df = read_table(spark, data_dir, PLACE_LOOKUPS)
    return places.look_up_places(
        lookups_df, read_stored_table(spark, data_dir, LOCATION)
    )


def location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored places."""
    return count_rows(read_stored_table(spark, data_dir, LOCATION))
