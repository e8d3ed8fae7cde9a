"""The ten numbered reports.

All but the first take a metrics DataFrame with ``country`` and ``year`` columns, so callers can
filter it first or pre-aggregate it once for several reports. Null and empty keys are ordinary
groups. Rankings sort null measures last and break ties by the ranked item.
"""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.analytics.figures import (
    avg_height,
    avg_damage,
    compute_event_metrics,
    aggregate_metrics,
)
from wavetally.operators.ranking import ranking_order, top_as_columns, top_k
from wavetally.schema import LINKED_TABLES, Table

TOP_N = 5


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row ``count``, even if the DataFrame is empty."""
    return df.agg(F.count("*").alias("count"))


def row_counts(
    contents: Iterable[DataFrame], tables: Iterable[Table] = LINKED_TABLES
) -> DataFrame:
    """Return the row count of each table, including orphan rows."""
    counts = (
        count_rows(df).select(F.lit(table.name).alias("name"), "count")
        for table, df in zip(tables, contents, strict=True)
    )
    return reduce(DataFrame.union, counts)


def busiest_countries_per_year(figures: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return each year's top countries by event count, with one column per rank."""
    rank_cols = [str(position) for position in range(1, top + 1)]
    counts = aggregate_metrics(figures, "year", "country")
    return top_as_columns(counts, "year", "country", "events", rank_cols).toDF(
        "YEAR", *rank_cols
    )


def busiest_years_per_country(figures: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return each country's top years by event count, with one column per rank."""
    rank_cols = [f"year_{position}" for position in range(1, top + 1)]
    return top_as_columns(
        aggregate_metrics(figures, "country", "year"),
        "country",
        "year",
        "events",
        rank_cols,
    )


def busiest_years(figures: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top years by event count."""
    return top_k(aggregate_metrics(figures, "year"), "year", "events", top).toDF(
        "year", "total_tsunamis"
    )


def hardest_hit(
    figures: DataFrame, key: str, measure: str, top: int = TOP_N
) -> DataFrame:
    """Return the top countries or years by ``measure``, among those that have damage rows."""
    return top_k(
        aggregate_metrics(figures.filter("damages > 0"), key), key, measure, top
    )


def mean_damage(figures: DataFrame) -> DataFrame:
    """Return the mean damage cost for each country that has damage rows, sorted by country."""
    means = aggregate_metrics(figures.filter("damages > 0"), "country").select(
        "country", avg_damage()
    )
    return means.orderBy(*by_key(means))


def mean_height(figures: DataFrame) -> DataFrame:
    """Return the mean wave height for each country that has tsunamis, highest first."""
    means = aggregate_metrics(figures.filter("tsunamis > 0"), "country").select(
        "country", avg_height()
    )
    return means.orderBy(*by_measure(means))


def by_key(report: DataFrame) -> list[Column]:
    return [F.asc_nulls_first(report.columns[0])]


def by_measure(report: DataFrame) -> list[Column]:
    key, measure = report.columns
    return ranking_order(measure, key)


class Report(NamedTuple):
    """A report definition: its compute function, output sort order and the metrics it ``reads``."""

    compute: Callable[..., DataFrame]
    order: Callable[[DataFrame], list[Column]]
    reads: tuple[str, ...]

    def build(self, catalog: Catalog, figures: DataFrame | None = None) -> DataFrame:
        """Build the report, using ``figures``, if given, instead of the catalog's event metrics."""
        if not self.reads:
            return self.compute(catalog)
        return self.compute(
            compute_event_metrics(catalog) if figures is None else figures
        )


def _build_hardest_hit_report(key: str, measure: str) -> Report:
    return Report(
        partial(hardest_hit, key=key, measure=measure), by_measure, ("damages", measure)
    )


REPORTS = {
    1: Report(row_counts, by_key, reads=()),
    2: Report(busiest_countries_per_year, by_key, reads=("events",)),
    3: Report(busiest_years_per_country, by_key, reads=("events",)),
    4: Report(mean_damage, by_key, reads=("damages", "costs", "total_damage")),
    5: _build_hardest_hit_report("country", "total_deaths"),
    6: _build_hardest_hit_report("year", "total_deaths"),
    7: Report(busiest_years, by_measure, reads=("events",)),
    8: _build_hardest_hit_report("country", "total_houses_destroyed"),
    9: _build_hardest_hit_report("country", "total_houses_damaged"),
    10: Report(mean_height, by_measure, reads=("tsunamis", "heights", "height_sum")),
}


def report(number: int) -> Report:
    """Look up a report by its number."""
    if number not in REPORTS:
        raise ValueError(
            f"There is no report {number!r}; choose from 1 to {len(REPORTS)}."
        )
    return REPORTS[number]
