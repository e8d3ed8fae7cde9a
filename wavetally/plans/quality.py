"""Jobs that audit and deduplicate a catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.plans.inputs import (
    read_catalog_lines,
    read_catalog_records,
    create_store,
    read_stored_catalog,
    read_stored_table,
)
from wavetally.quality import audits, near_repeats, profiling, repeats
from wavetally.schema import EVENT, LINKED_TABLES


def audit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that violate the one-to-one relationships between Event, Tsunami and Damage."""
    return audits.find_broken_links(read_stored_catalog(spark, data_dir))


def audit_event_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid dates, times and coordinates that passed load validation."""
    return audits.find_invalid_values(read_stored_table(spark, data_dir, EVENT))


def audit_preambles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data records that are skipped on load because they are in a file's preamble."""
    return audits.find_records_in_preambles(read_catalog_lines(spark, data_dir))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 26 raw fields, including how many values a load would default to 0 or reject."""
    return profiling.profile_fields(read_catalog_records(spark, data_dir))


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that fully or partially duplicate earlier ones and would be double-counted."""
    return repeats.resent_files(read_catalog_lines(spark, data_dir))


def remove_repeated_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete duplicate events and their child rows, and list the remaining rows."""
    store = create_store(spark, data_dir, work_dir, *LINKED_TABLES)
    with store.change() as txn:
        repeats.delete_duplicate_events(txn)
    snapshot = store.snapshot()
    foreign_keys = (F.lit(None), "event_id", "tsunami_id")
    remaining_dfs = (
        snapshot.read(table).select(F.lit(table.name), "id", foreign_key)
        for table, foreign_key in zip(LINKED_TABLES, foreign_keys, strict=True)
    )
    return reduce(DataFrame.union, remaining_dfs).toDF("table_name", "id", "parent_id")


def cluster_event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events that report the same tsunami from nearby locations on the same day."""
    return near_repeats.cluster_reports(read_stored_table(spark, data_dir, EVENT))


def merge_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled places to a canonical spelling, so reports by place aggregate correctly."""
    return near_repeats.preferred_spellings(read_stored_table(spark, data_dir, EVENT))
