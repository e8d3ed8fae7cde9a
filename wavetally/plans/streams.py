"""Jobs that replay a data directory as a stream, restart it midway, and read the output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, damage_chain
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.sizing import repartition_if_small
from wavetally.plans.inputs import create_store, with_numeric_file_id
from wavetally.schema import CLEAN_COLUMNS, EVENT, LINKED_TABLES, LOCATION, Table
from wavetally.sources.catalog_files import restore_files
from wavetally.sources.tables import CATALOG_LINES, CATALOG_RECORDS, read_table
from wavetally.storage.scratch import scratch_path
from wavetally.storage.store import Store
from wavetally.streaming import intake, monitors
from wavetally.streaming.impact_feed import IMPACT_FEED, impact_feed
from wavetally.streaming.job import StreamJob, read_parquet_stream
from wavetally.streaming.replay import Feed, replay


def stream_load_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each catalog file atomically and exactly once as it arrives in a directory."""
    store = create_store(spark, data_dir, work_dir)
    lines = read_table(spark, data_dir, CATALOG_LINES)
    feed = Feed(lines, "file_id", f"{scratch_path(spark)}/files", restore_files)
    replay(
        store,
        [feed],
        lambda: intake.watch_catalog_folder(spark, feed.inbox, restored=True),
    )

    snapshot = store.snapshot()
    events = with_numeric_file_id(snapshot.read(EVENT, bookkeeping=True))
    # IDs are consecutive within a file, so record numbers can be derived from its minimum ID.
    first_ids = events.groupBy("file_id").agg(F.min("id").alias("first_id"))
    events = join_many_to_one(events, first_ids, ["file_id"], "id")
    record_no = (F.col("event_id") - F.col("first_id") + 1).alias("record_no")
    joined = damage_chain(Catalog.of(snapshot)._replace(events=events))
    return joined.select("file_id", record_no, "event_id", *CLEAN_COLUMNS)


def stream_country_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-country report totals from a stream of raw records."""
    store = create_store(spark, data_dir, work_dir)
    _replay_tables(store, data_dir, monitors.country_totals, CATALOG_RECORDS)
    return store.read(monitors.COUNTRY_TOTALS)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate record volume, errors and deaths by report date, including all late data."""
    store = create_store(spark, data_dir, work_dir)
    _replay_tables(store, data_dir, monitors.daily_intake, CATALOG_RECORDS)
    return store.read(monitors.DAILY_INTAKE)


def stream_top_countries_per_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top five countries by event count for each year as events arrive."""
    store = create_store(spark, data_dir, work_dir)
    _replay_tables(store, data_dir, monitors.yearly_leaders, EVENT)
    return store.read(monitors.YEARLY_LEADERS)


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of records, regardless of how often or how late duplicates arrive."""
    store = create_store(spark, data_dir, work_dir)
    _replay_tables(store, data_dir, intake.distinct_records, CATALOG_RECORDS)
    return store.read(intake.DISTINCT_RECORDS)


def stream_location_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new locations from a stream of records into Location, preserving existing IDs."""
    store = create_store(spark, data_dir, work_dir, LOCATION)
    _replay_tables(store, data_dir, intake.register_streamed_places, CATALOG_RECORDS)
    return intake.read_streamed_places(store.snapshot())


def stream_join_damage_chain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the event, tsunami and damage streams into a single impact feed."""
    store = create_store(spark, data_dir, work_dir)
    _replay_tables(
        store, data_dir, lambda *streams: impact_feed(Catalog(*streams)), *LINKED_TABLES
    )
    return store.read(IMPACT_FEED)


def _replay_tables(
    store: Store, data_dir: str, job: Callable[..., StreamJob], *tables: Table
) -> None:
    """Replay tables through a job that takes one input stream per table."""
    spark = store.spark
    input_root = scratch_path(store.spark)
    feeds = [
        Feed(
            repartition_if_small(read_table(spark, data_dir, table), table.key),
            table.key,
            f"{input_root}/{table.name}",
        )
        for table in tables
    ]

    def make_job() -> StreamJob:
        return job(
            *(
                read_parquet_stream(spark, f"{input_root}/{table.name}", table)
                for table in tables
            )
        )

    replay(store, feeds, make_job)
