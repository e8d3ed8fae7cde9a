"""Cascading deletes that preserve referential integrity across the linked tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.ingest.loading import FILE_LOG
from wavetally.operators.joins import join_many_to_one
from wavetally.schema import DAMAGE, EVENT, LINKED_TABLES, TSUNAMI
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction


def delete_events(change: Transaction, event_ids: DataFrame) -> None:
    """Delete events by ``id``, cascading to their tsunami and damage rows."""
    events_df, tsunamis_df, damages_df = (
        change.base.read(table, bookkeeping=True) for table in LINKED_TABLES
    )
    deleted_events_df = materialize(event_ids.toDF("event_id"))
    deleted_tsunamis_df = join_many_to_one(
        tsunamis_df, deleted_events_df, ["event_id"], "id", "left_semi"
    )
    deleted_tsunamis_df = materialize(
        deleted_tsunamis_df.select(F.col("id").alias("tsunami_id"))
    )

    change.replace(
        EVENT, events_df.join(deleted_events_df.toDF("id"), "id", "left_anti")
    )
    change.replace(
        TSUNAMI, tsunamis_df.join(deleted_tsunamis_df.toDF("id"), "id", "left_anti")
    )
    remaining_damages_df = join_many_to_one(
        damages_df, deleted_tsunamis_df, ["tsunami_id"], "id", "left_anti"
    )
    change.replace(DAMAGE, remaining_damages_df)


def withdraw_files(change: Transaction, files: DataFrame) -> None:
    """Delete the linked rows loaded from each listed ``file_id``, and log the file as 'withdrawn'.

    Remaining rows keep their ids, and deleted ids are not reused.
    """
    withdrawn_files_df = materialize(
        files.select(F.col("file_id").cast("string")).distinct()
    )
    events_df = change.base.read(EVENT, bookkeeping=True)
    withdrawn_events_df = join_many_to_one(
        events_df, withdrawn_files_df, ["file_id"], "id", "left_semi"
    )
    delete_events(change, withdrawn_events_df.select("id"))

    status_updates_df = withdrawn_files_df.withColumn("verdict", F.lit("withdrawn"))
    was_loaded = F.col("status") != "rejected"
    status = F.coalesce(F.when(was_loaded, F.col("verdict")), "status")
    file_log_df = change.base.read(FILE_LOG).join(status_updates_df, "file_id", "left")
    change.replace(FILE_LOG, file_log_df.withColumn("status", status))
