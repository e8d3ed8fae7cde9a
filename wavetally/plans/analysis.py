"""Join, aggregation and estimation jobs beyond the numbered reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.analytics import breakdowns, estimates, history, saved_totals
from wavetally.analytics.catalog import damage_chain, join_tsunamis_with_events
from wavetally.plans.inputs import (
    read_catalog_records,
    create_store,
    read_stored_catalog,
    read_stored_table,
)
from wavetally.schema import EVENT, EVENT_COLUMNS, TSUNAMI_COLUMNS


def join_tsunami_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tsunami's physical measures to its event, whether or not it caused damage."""
    joined_df = join_tsunamis_with_events(read_stored_catalog(spark, data_dir))
    return joined_df.select("tsunami_id", "event_id", *EVENT_COLUMNS, *TSUNAMI_COLUMNS)


def join_damage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Event, Tsunami and Damage, returning one row per damage record."""
    return damage_chain(read_stored_catalog(spark, data_dir))


def country_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's report metrics in one row, with its rank by deaths."""
    return breakdowns.summarize_countries(read_stored_catalog(spark, data_dir))


def refresh_country_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save country totals for the stored tables, then update them incrementally from new files."""
    store = create_store(spark, data_dir, work_dir)
    with store.change() as txn:
        saved_totals.save_totals(txn, read_stored_catalog(spark, data_dir))
    with store.change() as txn:
        saved_totals.merge_files_into_totals(txn, read_catalog_records(spark, data_dir))
    return saved_totals.get_current_totals(store.snapshot())


def rank_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by event count within each year, including counts and shares."""
    return breakdowns.yearly_country_ranks(read_stored_table(spark, data_dir, EVENT))


def top_countries_in_period(
    spark: SparkSession, data_dir: str, first_year: int = 1900, last_year: int = 1999
) -> DataFrame:
    """Return the top five countries for each impact count over a range of years."""
    return breakdowns.get_top_countries_by_impact(
        read_stored_catalog(spark, data_dir), first_year, last_year
    )


def deadliest_places_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's top five places by deaths."""
    return breakdowns.get_deadliest_places(read_stored_catalog(spark, data_dir))


def highest_waves_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's five highest waves, with their year, place and deaths."""
    return breakdowns.get_highest_waves(read_stored_catalog(spark, data_dir))


def impact_by_cause_and_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, deaths and cost by cause and century, with subtotals and a grand total."""
    return breakdowns.build_cause_century_cube(read_stored_catalog(spark, data_dir))


def hazard_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, wave heights and deaths by one-degree grid cell."""
    return breakdowns.aggregate_by_grid_cell(read_stored_catalog(spark, data_dir))


def wave_height_exceedance(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 1900,
    last_year: int = 2025,
    heights: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute each country's exceedance frequency and return period for the given wave heights."""
    catalog = read_stored_catalog(spark, data_dir)
    return breakdowns.compute_height_exceedance(catalog, first_year, last_year, heights)


def yearly_trends_by_country(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 1900,
    last_year: int = 2025,
    span: int = 10,
) -> DataFrame:
    """Build a gap-filled yearly series per country, with a moving average and cumulative deaths."""
    return history.compute_yearly_trends(
        read_stored_catalog(spark, data_dir), first_year, last_year, span
    )


def impact_revision_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return every version of each event's impact metrics with its validity period."""
    store = create_store(spark, data_dir, work_dir)
    history_df = history.build_impact_history(read_catalog_records(spark, data_dir))
    with store.change() as txn:
        txn.replace(history.IMPACT_HISTORY, history_df)
    return store.read(history.IMPACT_HISTORY)


def approx_places_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places in the raw records, per country and overall."""
    return estimates.estimate_distinct_places(read_catalog_records(spark, data_dir))


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that appear in at least 0.5% of the raw records, with estimated counts."""
    return estimates.estimate_frequent_places(read_catalog_records(spark, data_dir))


def approx_wave_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's median, 90th and 99th percentile of wave height."""
    return estimates.estimate_height_quantiles(read_stored_catalog(spark, data_dir))
