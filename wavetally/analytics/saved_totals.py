"""Persisted country totals, updated incrementally from new files without rereading old data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.analytics.figures import (
    METRIC_COLUMNS,
    build_metric_aggregates,
    country_measures,
    compute_event_metrics,
    compute_record_metrics,
    aggregate_metrics,
)
from wavetally.ingest.cleaning import clean_records
from wavetally.operators.sizing import repartition_if_small
from wavetally.schema import Table
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction, Snapshot

SAVED_TOTALS = Table(
    "SavedTotals", {"country": "string", **METRIC_COLUMNS, "new_events": "bigint"}
)
MERGED_FILES = Table("FoldedFiles", {"file_id": "bigint"})


def save_totals(transaction: Transaction, catalog: Catalog) -> None:
    """Rebuild the saved totals from a catalog, discarding earlier incremental updates."""
    totals = aggregate_metrics(compute_event_metrics(catalog), "country")
    transaction.replace(SAVED_TOTALS, totals.withColumn("new_events", F.lit(0)))
    transaction.clear(MERGED_FILES)


def merge_files_into_totals(transaction: Transaction, records: DataFrame) -> None:
    """Merge raw records into the totals, skipping files already merged or with invalid records."""
    cleaned = clean_records(repartition_if_small(records, "record_id"))
    metrics = compute_record_metrics(cleaned, "file_id", "country", "faults")
    per_file = metrics.groupBy("file_id", "country").agg(
        *build_metric_aggregates(metrics), F.count("faults").alias("faulty")
    )
    # Validate files on their per-country aggregates, so the records are read only once.
    accepted = materialize(
        per_file.withColumn(
            "faulty", F.sum("faulty").over(Window.partitionBy("file_id"))
        )
        .filter("faulty = 0")
        .join(transaction.base.read(MERGED_FILES), "file_id", "left_anti")
    )
    increments = accepted.withColumn("new_events", F.col("events")).select(
        *SAVED_TOTALS.columns
    )
    combined = transaction.base.read(SAVED_TOTALS).unionByName(increments)
    totals = combined.groupBy("country").agg(
        *build_metric_aggregates(combined), F.sum("new_events").alias("new_events")
    )
    transaction.replace(SAVED_TOTALS, totals)
    transaction.append(MERGED_FILES, accepted.select("file_id").distinct())


def get_current_totals(snapshot: Snapshot) -> DataFrame:
    """Return report metrics per country. ``new_events`` counts events merged since the rebuild."""
    totals = snapshot.read(SAVED_TOTALS)
    return totals.select("country", "events", "new_events", *country_measures())
