"""The Event, Tsunami and Damage tables and the joins between them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wavetally.operators.joins import join_many_to_one, estimate_key_counts
from wavetally.operators.sizing import estimated_bytes, fits_broadcast
from wavetally.schema import CLEAN_COLUMNS, LINKED_TABLES
from wavetally.session import shuffle_partitions
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Snapshot


class Catalog(NamedTuple):
    """The Event, Tsunami and Damage DataFrames, independent of their data source."""

    events: DataFrame
    tsunamis: DataFrame
    damages: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> Catalog:
        return cls(*map(snapshot.read, LINKED_TABLES))


def join_tsunamis_with_events(
    catalog: Catalog, salt_col: str = "tsunami_id", key_counts: DataFrame | None = None
) -> DataFrame:
    """Join each tsunami to its event, dropping rows with a null or unmatched foreign key.

    ``salt_col`` and ``key_counts`` are passed to ``join_many_to_one`` for join key ``event_id``.
    """
    tsunamis = catalog.tsunamis.withColumnRenamed("id", "tsunami_id")
    events = catalog.events.withColumnRenamed("id", "event_id")
    return join_many_to_one(
        tsunamis, events, ["event_id"], salt_col, key_counts=key_counts
    )


def damage_chain(catalog: Catalog) -> DataFrame:
    """Join each damage row to its tsunami and event, dropping null or unmatched foreign keys.

    Unless a table can be broadcast, the one joined to Tsunami first is shuffled twice, so the
    larger of Event and Damage is joined last.
    """
    damages = catalog.damages.withColumnRenamed("id", "damage_id")
    none_broadcastable = not any(map(fits_broadcast, catalog))
    if none_broadcastable and estimated_bytes(catalog.events) > estimated_bytes(
        damages
    ):
        joined = _join_events_last(damages, catalog)
    else:
        tsunamis = join_tsunamis_with_events(catalog)
        joined = join_many_to_one(damages, tsunamis, ["tsunami_id"], "damage_id")
    first_cols = ["damage_id", "tsunami_id", "event_id", *CLEAN_COLUMNS]
    return joined.select(
        *first_cols, *(name for name in joined.columns if name not in first_cols)
    )


def _join_events_last(damages: DataFrame, catalog: Catalog) -> DataFrame:
    tsunamis = catalog.tsunamis.withColumnRenamed("id", "tsunami_id")
    join_keys = ["tsunami_id"]
    # Detect hot keys for both joins from one sample. Sampling the first join would run it twice.
    tsunami_key_counts = materialize(estimate_key_counts(damages, join_keys))
    event_key_counts = tsunami_key_counts.join(
        tsunamis.select(*join_keys, "event_id"), join_keys
    )
    # These rows compress so well that coalescing partitions by size would overload the tasks.
    partitions = shuffle_partitions(damages.sparkSession)
    joined = join_many_to_one(
        damages,
        tsunamis,
        join_keys,
        "damage_id",
        key_counts=tsunami_key_counts,
        partitions=partitions,
    )
    return join_tsunamis_with_events(
        catalog._replace(tsunamis=joined), "damage_id", event_key_counts
    )
