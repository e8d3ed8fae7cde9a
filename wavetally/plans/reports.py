"""Jobs for the ten numbered reports. Each returns its rows and writes them to ``query_<n>.csv``."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.analytics.report_files import export_report
from wavetally.plans.inputs import read_stored_catalog, work_path


def table_row_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 1: row counts for Event, Tsunami and Damage."""
    return _export(1, spark, data_dir, work_dir)


def top_countries_per_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 2: the top five countries by event count for each year."""
    return _export(2, spark, data_dir, work_dir)


def top_years_per_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 3: the top five years by event count for each country."""
    return _export(3, spark, data_dir, work_dir)


def avg_damage_by_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 4: the average damage cost per country, sorted by country."""
    return _export(4, spark, data_dir, work_dir)


def top_countries_by_deaths(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 5: the top five countries by deaths."""
    return _export(5, spark, data_dir, work_dir)


def top_years_by_deaths(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 6: the top five years by deaths."""
    return _export(6, spark, data_dir, work_dir)


def top_years_by_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 7: the top five years by event count."""
    return _export(7, spark, data_dir, work_dir)


def top_countries_by_houses_destroyed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 8: the top five countries by houses destroyed."""
    return _export(8, spark, data_dir, work_dir)


def top_countries_by_houses_damaged(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 9: the top five countries by houses damaged."""
    return _export(9, spark, data_dir, work_dir)


def avg_wave_height_by_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report 10: the average wave height per country, highest first."""
    return _export(10, spark, data_dir, work_dir)


def _export(
    number: int, spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    output_dir = work_path(spark, work_dir, "reports")
    return export_report(read_stored_catalog(spark, data_dir), number, output_dir)
