"""Merge records into a store that may already contain their events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.text import null_if_empty
from wavetally.ingest.cleaning import clean_records, sound_records
from wavetally.ingest.loading import append_linked
from wavetally.operators.joins import join_many_to_one, prefilter_by_keys
from wavetally.operators.numbering import number_rows
from wavetally.operators.ranking import top_per_group
from wavetally.operators.sizing import repartition_if_small
from wavetally.schema import (
    DAMAGE,
    DAMAGE_COLUMNS,
    DESCRIPTIONS,
    EVENT,
    EVENT_KEY,
    TSUNAMI,
)
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction, Snapshot


def load_unseen_events(change: Transaction, records: DataFrame) -> DataFrame:
    """Deduplicate by event key and load the first valid record of each new event.

    Returns each ``record_id`` with its ``event_id`` and a ``status``: 'faulty' (invalid), 'known'
    (already stored), 'repeat' (duplicate of an earlier record) or 'loaded'.
    """
    cleaned_df = materialize(clean_records(repartition_if_small(records, "record_id")))
    is_valid = F.col("faults").isNull()
    is_new = F.col("stored_id").isNull()
    valid_df = cleaned_df.filter(is_valid)

    existing_df = prefilter_by_keys(change.base.read(EVENT), valid_df, EVENT_KEY)
    events_df = materialize(_match_reported_events(valid_df, existing_df))
    new_events_df = number_rows(
        events_df.filter(is_new).select("position"), ["position"], "number"
    )
    new_events_df = materialize(new_events_df)
    append_linked(
        change, valid_df.join(new_events_df, F.col("record_id") == F.col("position"))
    )

    event_id = F.coalesce("stored_id", F.col("number") + change.base.last_id(EVENT))
    events_df = events_df.join(new_events_df, "position", "left").withColumn(
        "event_id", event_id
    )
    first_records_df = events_df.select(
        "position", F.when(is_new, "loaded").otherwise("known"), "event_id"
    )
    duplicates_df = (
        join_many_to_one(
            valid_df, events_df.filter("reports > 1"), EVENT_KEY, "record_id"
        )
        .filter("record_id > position")
        .select("record_id", F.when(is_new, "repeat").otherwise("known"), "event_id")
    )
    invalid_df = cleaned_df.filter(~is_valid).select(
        "record_id", F.lit("faulty"), F.lit(None)
    )
    return (
        first_records_df.union(duplicates_df)
        .union(invalid_df)
        .toDF("record_id", "status", "event_id")
    )


def merge_revisions(change: Transaction, records: DataFrame) -> None:
    """Upsert Damage rows from records that match an existing event.

    Uses the latest valid record per event. Its non-empty fields overwrite the stored values for all
    the event's tsunamis; other values are preserved. Inserts a damage row for tsunamis without one.
    """
    revisions_df = materialize(_get_latest_revisions(change.base, records))
    damages_df = change.base.read(DAMAGE, bookkeeping=True)

    def merge_column(name: str) -> Column:
        new_value = F.col("revision")[name]
        return F.coalesce(
            null_if_empty(new_value) if name in DESCRIPTIONS else new_value, name
        )

    updated_df = join_many_to_one(
        damages_df, revisions_df, ["tsunami_id"], "id", "left"
    )
    updated_df = updated_df.withColumns(
        {name: merge_column(name) for name in [*DAMAGE_COLUMNS, "revised_by"]}
    )

    existing_keys_df = prefilter_by_keys(
        damages_df.select("tsunami_id"), revisions_df, ["tsunami_id"]
    ).distinct()
    unmatched_df = revisions_df.join(existing_keys_df, "tsunami_id", "left_anti")
    inserted_df = number_rows(
        materialize(unmatched_df), ["tsunami_id"], "number"
    ).select(
        (F.col("number") + change.base.last_id(DAMAGE)).alias("id"),
        "tsunami_id",
        "revision.*",
    )
    change.replace(DAMAGE, updated_df.drop("revision").unionByName(inserted_df))


def _match_reported_events(
    valid_records: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Return each reported event's ``reports`` count, first record ``position`` and ``stored_id``.

    A single aggregation over the union matches both inputs, and partial aggregation collapses
    duplicates before the shuffle.
    """
    return (
        valid_records.select(*EVENT_KEY, "record_id")
        .unionByName(existing_events.select(*EVENT_KEY, "id"), allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("record_id").alias("reports"),
            F.min("record_id").alias("position"),
            F.min("id").alias("stored_id"),
        )
        .filter("reports > 0")
    )


def _get_latest_revisions(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Return the ``tsunami_id`` and latest ``revision`` of each tsunami matched by ``records``."""
    latest_first = [F.desc_nulls_last("reported_at"), F.desc("record_id")]
    revision = F.struct(
        *DAMAGE_COLUMNS,
        F.col("file_id").cast("string").alias("file_id"),
        F.col("record_id").alias("position"),
        F.col("record_id").alias("revised_by"),
    )
    valid_df = sound_records(repartition_if_small(records, "record_id"))
    latest_df = top_per_group(valid_df, EVENT_KEY, latest_first, 1)
    latest_df = latest_df.select(*EVENT_KEY, revision.alias("revision"))

    events_df = snapshot.read(EVENT).withColumnRenamed("id", "event_id")
    revised_events_df = join_many_to_one(
        events_df, latest_df, EVENT_KEY, "event_id"
    ).select("event_id", "revision")
    tsunamis_df = snapshot.read(TSUNAMI).select(
        F.col("id").alias("tsunami_id"), "event_id"
    )
    return join_many_to_one(
        tsunamis_df, revised_events_df, ["event_id"], "tsunami_id"
    ).drop("event_id")
