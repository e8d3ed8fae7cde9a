"""Metrics over time: yearly series per country and the version history of each event's impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.analytics.figures import compute_event_metrics, aggregate_metrics
from wavetally.ingest.cleaning import sound_records
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.numbering import (
    split_hot_groups,
    range_window,
    with_neighbours,
)
from wavetally.operators.sizing import repartition_if_small
from wavetally.schema import DAMAGE_COLUMNS, DESCRIPTIONS, EVENT_KEY, Table
from wavetally.storage.scratch import materialize

_IMPACT = {
    name: dtype for name, dtype in DAMAGE_COLUMNS.items() if name not in DESCRIPTIONS
}
_REPORT_ORDER = ["reported_at", "record_id"]

# SCD Type 2 table: one row per version of an event's impact metrics, with its validity period.
IMPACT_HISTORY = Table(
    "ImpactHistory",
    {
        "event_key": "bigint",
        "version": "int",
        "record_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "reports": "bigint",
        **_IMPACT,
    },
)


def compute_yearly_trends(
    catalog: Catalog, first_year: int, last_year: int, span: int
) -> DataFrame:
    """Return events and deaths for every year of a period, for each country with an event in it.

    ``moving_events`` is the moving average over the last ``span`` years, clipped to the period.
    ``deaths_to_date`` is a running total over the period, null until the first known death count.
    """
    if first_year > last_year or span < 1:
        raise ValueError("The period and the span must each cover at least one year.")
    events = compute_event_metrics(catalog).filter(
        F.col("year").between(first_year, last_year)
    )
    # Each country's map is bounded: at most one entry per year of the period.
    entries = F.collect_list(F.struct("year", F.struct("events", "total_deaths")))
    metrics = F.try_element_at("by_year", "year")
    series = (
        aggregate_metrics(events, "country", "year")
        .groupBy("country")
        .agg(F.map_from_entries(entries).alias("by_year"))
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumns(
            {
                "events": F.zeroifnull(metrics.events),
                "total_deaths": metrics.total_deaths,
            }
        )
        .drop("by_year")
    )
    country_window = Window.partitionBy("country").orderBy("year")
    return series.select(
        "*",
        F.avg("events")
        .over(country_window.rowsBetween(1 - span, 0))
        .alias("moving_events"),
        F.sum("total_deaths").over(country_window).alias("deaths_to_date"),
    )


def build_impact_history(records: DataFrame) -> DataFrame:
    """Build the ``IMPACT_HISTORY`` rows from raw records, skipping invalid ones.

    Each event is keyed by its smallest record id, and its reports are ordered by timestamp, nulls
    first. A report starts a new version if any metric differs from the previous report, even if it
    reverts to earlier values. The comparison is null-safe: a null equals only another null.
    """
    event = F.struct(*EVENT_KEY).alias("event")
    impact = F.struct(*_IMPACT).alias("impact")
    valid_records = sound_records(repartition_if_small(records, "record_id"))
    reports = materialize(valid_records.select(event, impact, *_REPORT_ORDER))
    reports, hot_reports = split_hot_groups(reports, "event", _REPORT_ORDER)

    starts = _find_version_starts(reports, hot_reports)
    hot_starts = _find_version_starts(hot_reports, hot_reports)
    version_start = F.struct("report_no", "reported_at")
    versions = with_neighbours(
        starts, hot_starts, "event", _REPORT_ORDER, version_start
    )

    # Only split events need aggregating. The others have one range and can use its totals.
    aggregates = F.min("record_id").alias("event_key"), F.count("*").alias("count")
    hot_events = materialize(hot_reports.groupBy("event").agg(*aggregates))
    versions = join_many_to_one(
        versions, hot_events, ["event"], "record_id", "left", key_counts=hot_events
    )
    end_report_no = F.coalesce("next.report_no", F.coalesce("count", "range_count") + 1)
    return versions.select(
        F.coalesce("event_key", "range_key").alias("event_key"),
        F.col("place").cast("int").alias("version"),
        "record_id",
        F.col("reported_at").alias("valid_from"),
        F.col("next.reported_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        (end_report_no - F.col("report_no")).alias("reports"),
        "impact.*",
    )


def _find_version_starts(reports: DataFrame, hot_reports: DataFrame) -> DataFrame:
    """Return the reports that start a version, with their row number and per-range event totals."""
    with_previous = with_neighbours(
        reports, hot_reports, "event", _REPORT_ORDER, F.col("impact")
    )
    window = range_window("event", _REPORT_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "range_key": F.min("record_id").over(window),
        "range_count": F.count("*").over(window),
    }
    changed = with_previous.withColumns(totals).filter(
        ~F.col("impact").eqNullSafe(F.col("previous"))
    )
    return changed.select(*reports.columns, *totals, F.col("place").alias("report_no"))
