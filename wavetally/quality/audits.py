"""Audits for issues that loads don't catch: broken references, invalid values and skipped data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.ingest.loading import check_lines
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.sizing import repartition_by_keys, partitions_for_ids
from wavetally.schema import DAMAGE, EVENT, TSUNAMI, Table
from wavetally.sources.catalog_files import preamble_lines

# Inclusive bounds for each column. The day is handled separately, as its range depends on the month.
VALID_RANGES = {
    "month": (1, 12),
    "hour": (0, 23),
    "minute": (0, 59),
    "second": (0, 59),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}


def find_broken_links(catalog: Catalog) -> DataFrame:
    """Return each one-to-one relationship violation as ``table_name``, ``id`` and ``problem``.

    Child rows are flagged as 'null_link' or 'dangling_link'. Parent rows are flagged as 'no_child'
    or 'many_children', with the child count in ``children``.
    """
    events_df, tsunamis_df, damages_df = catalog
    event_partitions = partitions_for_ids(events_df, tsunamis_df)
    tsunami_partitions = partitions_for_ids(tsunamis_df, damages_df)
    violation_dfs = (
        _find_parent_violations(
            EVENT, events_df, tsunamis_df, "event_id", event_partitions
        ),
        _find_child_violations(
            TSUNAMI, tsunamis_df, events_df, "event_id", event_partitions
        ),
        _find_parent_violations(
            TSUNAMI, tsunamis_df, damages_df, "tsunami_id", tsunami_partitions
        ),
        _find_child_violations(
            DAMAGE, damages_df, tsunamis_df, "tsunami_id", tsunami_partitions
        ),
    )
    return reduce(DataFrame.union, violation_dfs).toDF(
        "table_name", "id", "problem", "children"
    )


def find_invalid_values(events_df: DataFrame) -> DataFrame:
    """Return one row per out-of-range date part, time or coordinate. Null and 0 pass as unknown."""
    ranges = VALID_RANGES | {"day": (1, _days_in_month())}
    invalid_values = (
        F.when((F.col(name) != 0) & ~F.col(name).between(low, high), F.col(name)).alias(
            name
        )
        for name, (low, high) in ranges.items()
    )
    unpivoted_df = events_df.select("id", *invalid_values).unpivot(
        "id", list(ranges), "field", "value"
    )
    return unpivoted_df.filter(F.col("value").isNotNull())


def find_records_in_preambles(lines_df: DataFrame) -> DataFrame:
    """Return valid, dated records that a load silently skips, e.g. in a single-header file."""
    skipped_df = check_lines(preamble_lines(lines_df)).filter(
        "faults is null and year <> 0"
    )
    line_no = F.col("position").alias("line_no")
    return skipped_df.select(
        "file_id", line_no, "year", "country", "location", "total_deaths"
    )


def _find_parent_violations(
    table: Table,
    parent_df: DataFrame,
    child_df: DataFrame,
    foreign_key: str,
    num_partitions: int | None,
) -> DataFrame:
    counts_df = child_df.groupBy(F.col(foreign_key).alias("id")).agg(
        F.count("*").alias("children")
    )
    ids_df, counts_df = (
        repartition_by_keys(df, num_partitions, "id")
        for df in (parent_df.select("id"), counts_df)
    )
    joined_df = ids_df.join(counts_df, "id", "left").fillna(0, ["children"])
    problem = F.when(F.col("children") == 0, "no_child").otherwise("many_children")
    return joined_df.filter("children <> 1").select(
        F.lit(table.name), "id", problem, "children"
    )


def _find_child_violations(
    table: Table,
    child_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: str,
    num_partitions: int | None,
) -> DataFrame:
    child_keys_df = child_df.select("id", foreign_key)
    parent_ids_df = parent_df.select(F.col("id").alias(foreign_key))
    orphans_df = join_many_to_one(
        child_keys_df,
        parent_ids_df,
        [foreign_key],
        "id",
        "left_anti",
        partitions=num_partitions,
    )
    problem = F.when(F.col(foreign_key).isNull(), "null_link").otherwise(
        "dangling_link"
    )
    return orphans_df.select(F.lit(table.name), "id", problem, F.lit(None))


def _days_in_month() -> Column:
    """Return the maximum number of days in a row's month, allowing for an unknown month or year."""
    year = F.coalesce("year", F.lit(0))
    month = F.col("month")
    is_leap = (year % 400 == 0) | ((year % 4 == 0) & (year % 100 != 0))
    february_days = F.when(is_leap, 29).otherwise(28)
    return (
        F.when(month == 2, february_days)
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
