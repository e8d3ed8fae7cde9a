"""Impact and hazard metrics by country, place, period, cause and grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, join_tsunamis_with_events
from wavetally.analytics.figures import (
    IMPACT_COUNTS,
    avg_height,
    build_metric_aggregates,
    country_measures,
    compute_damage_metrics,
    compute_event_metrics,
    aggregate_metrics,
)
from wavetally.analytics.reports import TOP_N
from wavetally.functions.geo import degree_cell, has_position
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.ranking import ranking_order, top_per_group
from wavetally.schema import PLACE
from wavetally.storage.scratch import materialize


def summarize_countries(catalog: Catalog) -> DataFrame:
    """Return one row per country with its report metrics and its rank by deaths."""
    countries = aggregate_metrics(compute_event_metrics(catalog), "country").fillna(
        0, ["tsunamis"]
    )
    # An unpartitioned window is safe here because there is only one row per country.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_deaths")))
    deaths_rank = F.when(F.col("total_deaths").isNotNull(), rank).alias("deaths_rank")
    return countries.select(
        "country", "events", "tsunamis", *country_measures(), deaths_rank
    )


def yearly_country_ranks(events: DataFrame) -> DataFrame:
    """Return each country's event count, rank and share of events within each year."""
    counts = events.groupBy("year", "country").agg(F.count("*").alias("events"))
    year_window = Window.partitionBy("year")
    position = F.row_number().over(
        year_window.orderBy(*ranking_order("events", "country"))
    )
    share = F.col("events") / F.sum("events").over(year_window)
    return counts.withColumns({"position": position, "share": share})


def get_top_countries_by_impact(
    catalog: Catalog, first_year: int, last_year: int, top: int = TOP_N
) -> DataFrame:
    """Return the top countries for each impact metric over a range of years."""
    metrics = compute_event_metrics(catalog).filter(
        F.col("year").between(first_year, last_year)
    )
    countries = aggregate_metrics(metrics.filter("damages > 0"), "country")
    totals = countries.unpivot("country", list(IMPACT_COUNTS), "measure", "total")
    top_countries = top_per_group(
        totals, ["measure"], ranking_order("total", "country"), top
    )
    return top_countries.select("measure", "position", "country", "total")


def get_deadliest_places(catalog: Catalog, top: int = TOP_N) -> DataFrame:
    """Return each country's top places by deaths, with their number of deadly events."""
    places = (
        compute_event_metrics(catalog)
        .filter(F.col("total_deaths").isNotNull())
        .groupBy(*PLACE)
        .agg(
            F.sum("total_deaths").alias("total_deaths"),
            F.count_if(F.col("max_deaths") > 0).alias("deadly_events"),
        )
        .filter("total_deaths > 0")
    )
    top_places = top_per_group(
        places, ["country"], ranking_order("total_deaths", "location"), top
    )
    return top_places.select(
        "country", "position", "location", "total_deaths", "deadly_events"
    )


def get_highest_waves(catalog: Catalog, top: int = TOP_N) -> DataFrame:
    """Return each country's highest waves, with their year, location and deaths.

    The top waves are selected first, so Damage is filtered to their rows without being shuffled.
    """
    detail_cols = ["tsunami_id", "event_id", "year", "location", "max_water_height"]
    waves = join_tsunamis_with_events(catalog).filter(
        F.col("max_water_height").isNotNull()
    )
    sort_order = ranking_order("max_water_height", "tsunami_id")
    top_waves = top_per_group(
        waves.select("country", *detail_cols), ["country"], sort_order, top
    )
    top_waves = materialize(top_waves)
    damages = join_many_to_one(
        catalog.damages, top_waves, ["tsunami_id"], "id", "left_semi"
    )
    with_deaths = top_waves.join(compute_damage_metrics(damages), "tsunami_id", "left")
    return with_deaths.select("country", "position", *detail_cols, "total_deaths")


def build_cause_century_cube(catalog: Catalog) -> DataFrame:
    """Aggregate events, deaths and cost by cause and century, with subtotals and a grand total."""
    century = F.when(F.col("year") != 0, F.floor(F.col("year") / 100) * 100)
    # A cube replicates its input once per grouping set, so pre-aggregate to the finest grain.
    totals = aggregate_metrics(
        compute_event_metrics(catalog).withColumn("century", century),
        "cause_code",
        "century",
    )
    levels = F.lit(["cause_century", "cause", "century", "all"])
    level = F.get(levels, F.grouping_id().cast("int")).alias("level")
    cube = totals.cube("cause_code", "century").agg(
        level, *build_metric_aggregates(totals)
    )
    return cube.select(
        "level", "cause_code", "century", "events", "total_deaths", "total_damage"
    )


def aggregate_by_grid_cell(catalog: Catalog) -> DataFrame:
    """Aggregate events, wave heights and deaths for each one-degree grid cell that has events."""
    located_events = (
        compute_event_metrics(catalog).filter(has_position()).withColumns(degree_cell())
    )
    cells = aggregate_metrics(located_events, "cell_lat", "cell_lon")
    metric_cols = ["events", avg_height(), "max_height", "total_deaths"]
    return cells.select("cell_lat", "cell_lon", *metric_cols)


def compute_height_exceedance(
    catalog: Catalog, first_year: int, last_year: int, thresholds: Sequence[int]
) -> DataFrame:
    """Count the events and distinct years that reached each height threshold, per country.

    ``return_period`` is the length of the period divided by the number of years with such an event.
    """
    events = compute_event_metrics(catalog).filter(
        F.col("year").between(first_year, last_year)
    )
    exceedances = (
        F.struct(
            F.lit(height).alias("height"),
            F.count_if(F.col("max_height") >= height).alias("events"),
        )
        for height in thresholds
    )
    yearly_counts = events.groupBy("country", "year").agg(
        F.array(*exceedances).alias("reached")
    )
    totals = (
        yearly_counts.select("country", F.inline("reached"))
        .groupBy("country", "height")
        .agg(
            F.sum("events").alias("events"),
            F.count_if(F.col("events") > 0).alias("years_hit"),
        )
    )
    num_years = F.lit(last_year - first_year + 1)
    return totals.withColumn("return_period", F.try_divide(num_years, "years_hit"))
