"""Streaming aggregations for small summary tables: country totals, daily intake, yearly leaders.

None uses a watermark, since late records must always be counted. State has one row per country,
day, or (year, country), so it stays small and each micro-batch can overwrite the whole table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.figures import (
    country_measures,
    compute_record_metrics,
    aggregate_metrics,
)
from wavetally.analytics.reports import TOP_N
from wavetally.ingest.cleaning import clean_records, sound_records
from wavetally.operators.ranking import ranking_order, top_per_group
from wavetally.schema import Table
from wavetally.session import core_count
from wavetally.storage.store import Transaction
from wavetally.streaming.job import StreamJob

COUNTRY_TOTALS = Table(
    "CountryTotals",
    {
        "country": "string",
        "events": "bigint",
        "total_deaths": "bigint",
        "total_houses_destroyed": "bigint",
        "total_houses_damaged": "bigint",
        "damage_avg": "double",
        "avg_height": "double",
    },
)
DAILY_INTAKE = Table(
    "DailyIntake",
    {
        "report_date": "date",
        "records": "bigint",
        "faulty_records": "bigint",
        "total_deaths": "bigint",
        "max_height": "double",
    },
)
YEARLY_LEADERS = Table(
    "YearlyLeaders",
    {"year": "int", "position": "int", "country": "string", "events": "bigint"},
)


def country_totals(records: DataFrame) -> StreamJob:
    """Build a job that maintains per-country report metrics from a stream of raw records."""
    metrics = aggregate_metrics(
        compute_record_metrics(sound_records(records), "country"), "country"
    )
    return _create_monitor_job(
        COUNTRY_TOTALS, metrics.select("country", "events", *country_measures())
    )


def daily_intake(records: DataFrame) -> StreamJob:
    """Build a job that totals raw records, invalid records and reported deaths by report date."""
    is_valid = F.col("faults").isNull()
    by_date = clean_records(records).groupBy(
        F.col("reported_at").cast("date").alias("report_date")
    )
    metrics = by_date.agg(
        F.count("*").alias("records"),
        F.count("faults").alias("faulty_records"),
        F.sum(F.when(is_valid, F.col("total_deaths"))).alias("total_deaths"),
        F.max(F.when(is_valid, F.col("max_water_height"))).alias("max_height"),
    )
    return _create_monitor_job(DAILY_INTAKE, metrics)


def yearly_leaders(events: DataFrame, top: int = TOP_N) -> StreamJob:
    """Build a job that maintains each year's top countries by event count.

    Counts are kept for all countries, since any of them may enter the top N later.
    """

    def rank_countries(counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["year"], ranking_order("events", "country"), top)

    counts = events.groupBy("year", "country").agg(F.count("*").alias("events"))
    return _create_monitor_job(YEARLY_LEADERS, counts, rank_countries)


def _create_monitor_job(
    table: Table,
    agg_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Build a job that overwrites ``table`` with the aggregate on every micro-batch.

    If given, ``transform`` is applied to the aggregate before it is written.
    """

    def overwrite_table(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(table, transform(batch_df) if transform else batch_df)

    # Limit partitions: each state partition writes files on every batch, however few rows it has.
    settings = {"spark.sql.shuffle.partitions": str(core_count(agg_df.sparkSession))}
    return StreamJob(table.name, agg_df, overwrite_table, "complete", settings)
