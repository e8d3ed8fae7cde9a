"""Near-duplicate detection: nearby reports of the same tsunami, and variant place spellings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.functions.geo import AXES, chord_length, has_position, unit_vector
from wavetally.operators.components import connected_components, relabel
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.proximity import single_linkage_clusters
from wavetally.schema import PLACE
from wavetally.storage.scratch import materialize


def cluster_reports(events_df: DataFrame, radius_km: float = 50) -> DataFrame:
    """Cluster same-day events by single linkage, with ``radius_km`` as the distance threshold.

    Each event gets its cluster's smallest id and number of ``reports``. An event without a complete
    date or usable coordinates forms a singleton cluster.
    """
    has_full_date = F.expr("year <> 0 and month <> 0 and day <> 0")
    is_comparable = F.coalesce(has_full_date & has_position(), F.lit(False))
    date_key = F.concat_ws("/", "year", "month", "day").alias("group")
    points_df = (
        events_df.filter(is_comparable)
        .withColumns(unit_vector())
        .select("id", date_key, *AXES)
    )
    clustered_df = single_linkage_clusters(points_df, chord_length(radius_km))
    singletons_df = events_df.filter(~is_comparable).select(
        "id", F.col("id").alias("cluster_id"), F.lit(1)
    )
    return clustered_df.union(singletons_df).toDF("id", "cluster_id", "reports")


def preferred_spellings(events_df: DataFrame) -> DataFrame:
    """Map each place to the most frequent spelling connected to it by single-character edits."""
    spellings_df = materialize(
        events_df.filter("country <> '' and location <> ''")
        .groupBy(*PLACE)
        .agg(F.count("*").alias("events"), F.min("id").alias("node"))
    )
    components_df = connected_components(_build_typo_edges(spellings_df))
    members_df = spellings_df.withColumn("component", F.col("node"))
    members_df = materialize(relabel(members_df, "component", components_df, "node"))
    groups_df = members_df.groupBy("component").agg(
        F.min(F.struct(-F.col("events"), "location"))["location"].alias("preferred"),
        F.sum("events").alias("group_events"),
    )
    mapped_df = join_many_to_one(members_df, groups_df, ["component"], "node")
    return mapped_df.select(*PLACE, "events", "preferred", "group_events")


def _build_typo_edges(spellings_df: DataFrame) -> DataFrame:
    """Build edges that connect spellings at edit distance 1 within the same country.

    Each spelling is expanded into its single-character deletion variants. Spellings with the same
    variant at the same position differ by a substitution, and are all linked to one representative
    instead of pairwise. A variant that matches an existing spelling indicates an insertion.
    """
    deletion_variant = F.overlay("location", F.lit(""), "gap", 1).alias("rest")
    exploded_df = spellings_df.withColumn(
        "gap", F.explode(F.sequence(F.lit(1), F.length("location")))
    )
    originals_df = spellings_df.select(
        "country", F.col("location").alias("rest"), F.lit(0), "node"
    )
    variants_df = exploded_df.select("country", deletion_variant, "gap", "node").union(
        originals_df
    )

    # Spellings are distinct, so a window partition has at most one row per character and position.
    variant_window = Window.partitionBy("country", "rest").orderBy("gap")
    deletion_match = F.min(F.when(F.col("gap") == 0, F.col("node"))).over(
        variant_window
    )
    substitution_match = F.min("node").over(variant_window.rangeBetween(0, 0))
    return variants_df.select(
        F.col("country").alias("group"),
        F.col("node").alias("a"),
        F.coalesce(deletion_match, substitution_match).alias("b"),
    )
