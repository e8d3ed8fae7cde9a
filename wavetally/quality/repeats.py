"""Exact duplicates: detect resent files and deduplicate events loaded more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.text import digest
from wavetally.ingest.deleting import delete_events
from wavetally.operators.joins import join_many_to_one
from wavetally.schema import EVENT, EVENT_KEY
from wavetally.sources.catalog_files import archived_data_lines
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction


def resent_files(lines_df: DataFrame) -> DataFrame:
    """Measure each file's overlap with earlier files.

    ``seen_records`` counts the file's ``records`` that also appear in a file with a smaller id.
    ``copy_of`` is the first file with exactly the same records, in any order. Records are compared
    by SHA-256 hash.
    """
    digest_counts_df = materialize(
        archived_data_lines(lines_df.withColumn("digest", digest(F.col("line"))))
        .groupBy("file_id", "digest")
        .agg(F.count("*").alias("copies"))
    )
    shared_digests_df = (
        digest_counts_df.groupBy("digest")
        .agg(F.min("file_id").alias("first_file"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    seen_count = F.when(F.col("first_file") < F.col("file_id"), F.col("copies"))
    file_stats_df = materialize(
        join_many_to_one(
            digest_counts_df, shared_digests_df, ["digest"], "file_id", "left"
        )
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(seen_count).alias("seen_records"),
            _content_fingerprint().alias("content"),
        )
    )
    originals_df = file_stats_df.groupBy("content").agg(
        F.min("file_id").alias("original")
    )
    overlap_df = join_many_to_one(
        file_stats_df, originals_df, ["content"], "file_id"
    ).select(
        "file_id",
        "records",
        "seen_records",
        F.nullif("original", "file_id").alias("copy_of"),
    )
    all_files_df = lines_df.select("file_id").distinct()
    return all_files_df.join(overlap_df, "file_id", "left").fillna(
        0, ["records", "seen_records"]
    )


def delete_duplicate_events(transaction: Transaction) -> None:
    """Deduplicate events, keeping the smallest id per key and cascading deletes to child rows."""
    events_df = transaction.base.read(EVENT)
    first_ids_df = events_df.groupBy(*EVENT_KEY).agg(F.min("id").alias("id"))
    delete_events(
        transaction,
        events_df.select("id").join(first_ids_df.select("id"), "id", "left_anti"),
    )


def _content_fingerprint() -> Column:
    """Sum a file's digests in four 56-bit chunks. Order is ignored, but duplicates count."""
    chunks = (
        F.conv(F.hex(F.substring("digest", start, 7)), 16, 10).cast("decimal(18, 0)")
        for start in (1, 8, 15, 22)
    )
    return F.concat_ws(":", *(F.sum(chunk * F.col("copies")) for chunk in chunks))
