"""Cluster events into geographic source zones with spherical k-means, ignoring country borders."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions import geo
from wavetally.storage.scratch import materialize

# Refinement stops once every centre is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE_KM = 25


def assign_zones(events: DataFrame, max_zones: int = 20, seed: int = 0) -> DataFrame:
    """Fit up to ``max_zones`` centres and assign each event with coordinates to the nearest one.

    Most iterations run on one-degree cells (at most 64,800) weighted by event count. Only the
    final refinement, usually a single iteration, runs on individual events.
    """
    points = events.filter(geo.has_position()).withColumns(geo.unit_vector())
    centres = _refine_centres(points, _fit_initial_centres(points, max_zones, seed))

    centre = [F.get(F.lit(axis.tolist()), "index") for axis in centres.T]
    return points.withColumn("index", _nearest_centre_index(centres)).select(
        "id",
        (F.col("index") + 1).alias("zone"),
        geo.latitude_of(centre).alias("centre_latitude"),
        geo.longitude_of(centre).alias("centre_longitude"),
        geo.distance_km(list(map(F.col, geo.AXES)), centre).alias("distance_km"),
    )


def _fit_initial_centres(points: DataFrame, max_zones: int, seed: int) -> np.ndarray:
    cell_cols = geo.degree_cell()
    cells = materialize(
        points.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.array(*map(F.avg, geo.AXES)).alias("mean"), F.count("*").alias("weight"))
        # Fix the row order so that a given seed yields the same zones regardless of partitioning.
        .repartition(1)
        .sortWithinPartitions(*cell_cols)
    )
    if cells.isEmpty():
        return np.eye(1, 3)
    kmeans = KMeans(
        k=max_zones, weightCol="weight", distanceMeasure="cosine", seed=seed
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector(F.col("mean"))))
    return _normalize_vectors(np.array(model.clusterCenters()))


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the centres converge, dropping empty clusters."""
    while True:
        cluster_sums = points.groupBy(_nearest_centre_index(centres)).agg(
            *map(F.sum, geo.AXES)
        )
        sums = np.array(sorted(cluster_sums.collect())).reshape(-1, 1 + len(geo.AXES))
        if not len(sums):
            return centres
        centres = centres[sums[:, 0].astype(int)]
        totals = sums[:, 1:]
        means = _normalize_vectors(
            np.where(totals.any(axis=1, keepdims=True), totals, centres)
        )
        if np.linalg.norm(means - centres, axis=1).max() <= geo.chord_length(
            CONVERGENCE_TOLERANCE_KM
        ):
            return centres
        centres = means


def _nearest_centre_index(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to a row's ``x``, ``y`` and ``z``."""
    dot_products = (
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D" for x, y, z in centres.tolist()
    )
    similarities = F.expr(f"array({', '.join(dot_products)})")
    return (F.array_position(similarities, F.array_max(similarities)) - 1).cast("int")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
