"""Approximate aggregations that use one pass and fixed memory, and shuffle only their sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, join_tsunamis_with_events
from wavetally.ingest.cleaning import normalize_place_fields
from wavetally.schema import PLACE

# 2**14 registers give HyperLogLog a standard error of 0.8%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_places(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct places in the raw records, per country and ``overall``."""
    sketch = F.hll_sketch_agg(
        F.when(_has_location(), F.xxhash64(*PLACE)), HLL_REGISTER_BITS
    )
    country_sketches = (
        normalize_place_fields(records)
        .groupBy("country")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )
    per_country = country_sketches.select(
        F.lit(False).alias("overall"),
        "country",
        "records",
        F.hll_sketch_estimate("sketch").alias("places"),
    )
    overall = country_sketches.agg(
        F.lit(True),
        F.lit(None),
        F.coalesce(F.sum("records"), F.lit(0)),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    return per_country.union(overall)


def estimate_frequent_places(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the places that account for at least ``min_share`` of the raw records with a location.

    Counts are accurate to within ``max_error`` times the total. There are no false negatives, and
    any false positive is at most ``2 * max_error`` below ``min_share``.
    """
    # The sketch's error is at most 3.5 / num_counters of the total.
    num_counters = math.ceil(4 / max_error)
    num_candidates = math.ceil(1 / (min_share - 2 * max_error))
    place = F.to_json(F.struct(*PLACE)).alias("place")
    summary = (
        normalize_place_fields(records)
        .filter(_has_location())
        .select(place)
        .agg(
            F.expr(f"approx_top_k(place, {num_candidates}, {num_counters})").alias(
                "leaders"
            ),
            F.count("*").alias("total"),
        )
    )
    return (
        summary.select(F.inline("leaders").alias("place", "records"), "total")
        .filter(F.col("records") >= (min_share - max_error) * F.col("total"))
        .withColumn("place", F.from_json("place", "country string, location string"))
        .select("place.*", "records", "total")
    )


def estimate_height_quantiles(catalog: Catalog) -> DataFrame:
    """Estimate wave height quantiles per country. Unlike a mean, these are robust to outliers."""
    waves = join_tsunamis_with_events(catalog).filter(
        F.col("max_water_height").isNotNull()
    )
    estimates = F.percentile_approx(
        "max_water_height", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return waves.groupBy("country").agg(
        F.count("*").alias("heights"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _has_location() -> Column:
    return F.col("location") != ""
