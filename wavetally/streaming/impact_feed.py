"""Join event, tsunami and damage streams whose rows can arrive in any order.

A child row may arrive arbitrarily long before or after its parent. A stream-stream join would keep
every row in state indefinitely and process all children of a parent in one task. Instead, state is
kept in append-only tables: the parents, and the children that arrived before their parent. Each
micro-batch shuffles only the state matching its join keys, and the joins handle skewed parent keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.operators.joins import join_many_to_one, bloom_filter_by_keys
from wavetally.schema import Table
from wavetally.storage.scratch import materialize
from wavetally.storage.store import Transaction
from wavetally.streaming.job import StreamJob

FEED_EVENTS = Table(
    "FeedEvents",
    {"event_id": "bigint", "year": "int", "country": "string", "location": "string"},
)
PENDING_TSUNAMIS = Table(
    "WaitingTsunamis",
    {"tsunami_id": "bigint", "event_id": "bigint", "max_water_height": "double"},
)
PENDING_DAMAGES = Table(
    "WaitingDamages",
    {
        "damage_id": "bigint",
        "tsunami_id": "bigint",
        "total_deaths": "int",
        "total_damage": "double",
    },
)
FEED_TSUNAMIS = Table(
    "FeedTsunamis",
    {"tsunami_id": "bigint"} | FEED_EVENTS.columns | PENDING_TSUNAMIS.columns,
)
IMPACT_FEED = Table(
    "ImpactFeed",
    {"damage_id": "bigint"} | FEED_TSUNAMIS.columns | PENDING_DAMAGES.columns,
)

_INPUT_TABLES = (FEED_EVENTS, PENDING_TSUNAMIS, PENDING_DAMAGES)


def impact_feed(streams: Catalog) -> StreamJob:
    """Build a job that appends each damage row to the feed once its tsunami and event arrive."""
    tagged = (
        stream.withColumnRenamed("id", table.key).select(
            F.lit(table.name).alias("kind"), *table.columns
        )
        for table, stream in zip(_INPUT_TABLES, streams, strict=True)
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return StreamJob(IMPACT_FEED.name, union_df, _update_impact_feed)


def _update_impact_feed(change: Transaction, batch: DataFrame) -> None:
    batch = materialize(batch)
    events, tsunamis, damages = (
        batch.filter(F.col("kind") == table.name).select(*table.columns)
        for table in _INPUT_TABLES
    )
    joined = _join_to_parents(change, tsunamis, PENDING_TSUNAMIS, events, FEED_EVENTS)
    change.append(
        IMPACT_FEED,
        _join_to_parents(change, damages, PENDING_DAMAGES, joined, FEED_TSUNAMIS),
    )


def _join_to_parents(
    change: Transaction,
    new_children: DataFrame,
    pending_table: Table,
    new_parents: DataFrame,
    parent_table: Table,
) -> DataFrame:
    """Return newly matched children with their parents; store new parents and unmatched children."""
    join_key = parent_table.key
    new_children = new_children.filter(F.col(join_key).isNotNull())

    def read_candidates(keys_df: DataFrame, table: Table) -> DataFrame:
        # Predicate pushdown lets Parquet skip old files, unless an outlier key widens the range.
        min_key, max_key = keys_df.agg(F.min(join_key), F.max(join_key)).first()
        in_range_df = change.base.read(table).filter(
            F.col(join_key).between(min_key, max_key)
        )
        return bloom_filter_by_keys(in_range_df, keys_df, [join_key])

    # Each parent arrives only once, so matched pending rows never match again and need no deletion.
    children = read_candidates(new_parents, pending_table).withColumn(
        "is_new", F.lit(False)
    )
    children = materialize(
        children.unionByName(new_children.withColumn("is_new", F.lit(True)))
    )
    parents = read_candidates(new_children, parent_table).unionByName(new_parents)
    parents = parents.withColumn("found", F.lit(True))
    joined = materialize(
        join_many_to_one(children, parents, [join_key], pending_table.key, "left")
    )
    change.append(parent_table, new_parents.sortWithinPartitions(join_key))
    change.append(
        pending_table,
        joined.filter("is_new and found is null").sortWithinPartitions(join_key),
    )
    return joined.filter("found").drop("found", "is_new")
