"""Shared job helpers for reading input tables and setting up working directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.schema import LINKED_TABLES, Table
from wavetally.sources.catalog_files import read_restored_lines, restore_files
from wavetally.sources.tables import (
    CATALOG_LINES,
    CATALOG_RECORDS,
    read_table,
    table_path,
)
from wavetally.storage.scratch import output_folder, scratch_path
from wavetally.storage.store import Store


def read_stored_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read model tables from a data directory, using the latest commit if it is a store."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.version:
        return [snapshot.read(table) for table in tables]
    return [read_table(spark, data_dir, table) for table in tables]


def read_stored_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stored_tables(spark, data_dir, table)[0]


def read_stored_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(*read_stored_tables(spark, data_dir, *LINKED_TABLES))


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_LINES)


def read_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_RECORDS)


def work_path(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return f"{work_dir}/{name}" if work_dir else output_folder(spark, name)


def create_store(
    spark: SparkSession, data_dir: str, work_dir: str | None, *tables: Table
) -> Store:
    """Create a store seeded with only the given tables from the data directory."""
    store = Store(spark, work_path(spark, work_dir, "store"))
    store.reset({table.name: table_path(data_dir, table) for table in tables})
    return store


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines as CSV files and return the output directory."""
    output_dir = scratch_path(spark)
    restore_files(read_catalog_lines(spark, data_dir), output_dir)
    return output_dir


def restored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files as CSV and read their lines back."""
    return read_restored_lines(spark, restore_csv_files(spark, data_dir))


def with_numeric_file_id(df: DataFrame) -> DataFrame:
    """Cast ``file_id`` to bigint. File ids are generally strings, but numeric in a data directory."""
    return df.withColumn("file_id", F.col("file_id").cast("bigint"))
