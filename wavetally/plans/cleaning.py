"""Jobs that read, validate and clean raw records without storing them."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.ingest import cleaning
from wavetally.plans.inputs import (
    read_catalog_lines,
    read_catalog_records,
    restored_lines,
)
from wavetally.sources.catalog_files import (
    archived_data_lines,
    is_data_line,
    raw_records,
    wrong_widths,
)


def scan_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalog files into 26 raw string fields, plus the source file and record number."""
    return raw_records(restored_lines(spark, data_dir).filter(is_data_line()))


def check_record_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV records that would fail a load because they don't have 26 fields."""
    return wrong_widths(archived_data_lines(read_catalog_lines(spark, data_dir)))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that would fail a load because they are invalid for their column type."""
    return cleaning.get_field_errors(
        read_catalog_records(spark, data_dir), ["record_id", "file_id"]
    )


def clean_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's time, place and cause into typed columns; missing numbers become 0."""
    return cleaning.event_fields(read_catalog_records(spark, data_dir), ["record_id"])


def clean_measure_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse physical and impact fields into typed columns; missing values stay null."""
    return cleaning.measure_fields(read_catalog_records(spark, data_dir), ["record_id"])


def clean_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw strings of the floating-point measures without parsing them."""
    return cleaning.extract_numeric_tokens(
        read_catalog_records(spark, data_dir), ["record_id"]
    )


def project_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized country and location of each record."""
    return cleaning.normalize_place_fields(
        read_catalog_records(spark, data_dir), ["record_id"]
    )
