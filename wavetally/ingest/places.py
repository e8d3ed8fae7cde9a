"""Surrogate key assignment and lookups for the Location table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.ingest.cleaning import normalize_place_fields
from wavetally.operators.joins import join_many_to_one, prefilter_by_keys
from wavetally.operators.numbering import number_rows
from wavetally.operators.pattern_search import first_matches
from wavetally.schema import EVENT, LOCATION, MAX_LABEL_LENGTH, PLACE, Table
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction, Snapshot

EVENT_LOCATION = Table("EventLocation", {"event_id": "bigint", "location_id": "bigint"})


def register_places(
    change: Transaction, records: DataFrame, order_by: str
) -> DataFrame:
    """Insert new places from ``records`` into Location, in order of first occurrence.

    Returns each place with its ``location_id``, its ``known_id`` if it already existed, its record
    count (``sightings``), and its minimum value of the unique column ``order_by`` (``first_seen``).
    Places whose names exceed the length limit are excluded.
    """
    place_stats_df = (
        records.groupBy(*PLACE)
        .agg(F.min(order_by).alias("first_seen"), F.count("*").alias("sightings"))
        .filter(F.greatest(*map(F.length, PLACE)) <= MAX_LABEL_LENGTH)
    )
    locations_df = prefilter_by_keys(change.base.read(LOCATION), records, PLACE)
    existing_ids_df = locations_df.groupBy(*PLACE).agg(F.min("id").alias("known_id"))
    places_df = materialize(place_stats_df.join(existing_ids_df, PLACE, "left"))

    is_new = F.col("known_id").isNull()
    inserted_df = number_rows(places_df.filter(is_new), ["first_seen"], "id")
    inserted_df = inserted_df.withColumn(
        "id", F.col("id") + change.base.last_id(LOCATION)
    )
    change.append(LOCATION, inserted_df)
    matched_df = places_df.filter(~is_new).withColumn("id", F.col("known_id"))
    return matched_df.unionByName(inserted_df).withColumnRenamed("id", "location_id")


def get_or_create_locations(change: Transaction, records: DataFrame) -> DataFrame:
    """Assign each raw record a location id; ``created`` flags a new location's first record."""
    normalized_df = normalize_place_fields(records, ["record_id"])
    places_df = register_places(change, normalized_df, "record_id")
    created = F.col("known_id").isNull() & F.col("record_id").eqNullSafe(
        F.col("first_seen")
    )
    joined_df = _join_places(normalized_df, places_df, "record_id")
    return joined_df.select(
        "record_id", *PLACE, "location_id", created.alias("created")
    )


def link_events_to_locations(change: Transaction) -> None:
    """Backfill Location from the stored events and rebuild the EventLocation mapping table."""
    events_df = (
        change.base.read(EVENT).select(F.col("id").alias("event_id"), *PLACE).fillna("")
    )
    places_df = register_places(change, events_df, "event_id")
    change.replace(EVENT_LOCATION, _join_places(events_df, places_df, "event_id"))


def count_events_by_location(snapshot: Snapshot) -> DataFrame:
    """Return every Location row with its count of linked ``events``."""
    event_counts_df = (
        snapshot.read(EVENT_LOCATION)
        .groupBy("location_id")
        .agg(F.count("*").alias("events"))
    )
    locations_df = snapshot.read(LOCATION).withColumnRenamed("id", "location_id")
    return locations_df.join(event_counts_df, "location_id", "left").fillna(
        0, ["events"]
    )


def look_up_places(lookups: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the id of the first stored location matching both search patterns of each lookup."""
    patterns_df = normalize_place_fields(lookups, ["lookup_id"])
    matches_df = first_matches(patterns_df, locations, PLACE)
    joined_df = join_many_to_one(patterns_df, matches_df, PLACE, "lookup_id", "left")
    return joined_df.groupBy("lookup_id").agg(F.min("id").alias("location_id"))


def _join_places(records: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """Left join records to places, reusing their counts to find hot keys without an extra scan."""
    key_counts_df = places.withColumnRenamed("sightings", "count")
    return join_many_to_one(records, places, PLACE, key, "left", key_counts_df)
