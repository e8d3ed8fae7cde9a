"""Cluster 3D points that lie within a radius of each other, without enumerating all pairs.

Space is divided into a grid of cubes whose diagonal is the radius, so all points in a cube share a
cluster and the cube can be treated as one vertex. Two cubes are connected if any pair of their
points is within the radius. Bounding boxes resolve most cases. Otherwise, boxes with few points are
compared pairwise, and dense ones are split into octants and rechecked, which avoids quadratic cost
in dense regions.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.operators.components import connected_components, relabel
from wavetally.operators.joins import join_many_to_one
from wavetally.storage.scratch import materialize

AXES = "xyz"
# Maximum number of point pairs for which two boxes are compared directly.
DIRECT_COMPARISONS = 1_024
# Cubes are joined in 8 x 8 x 8 blocks. Points within the radius are at most two cubes apart per axis.
_BLOCK_BITS = 3
_NEIGHBOUR_RANGE = 2


def single_linkage_clusters(points_df: DataFrame, radius: float) -> DataFrame:
    """Cluster each group's points by single linkage, with ``radius`` as the distance threshold.

    ``points_df`` has a unique ``id``, a ``group`` and coordinates ``x``, ``y`` and ``z``. Returns
    each ``id`` with the smallest id of its cluster, ``cluster_id``, and the cluster's ``size``.
    """
    side = radius / math.sqrt(3) * (1 - 1e-9)
    cubes_df = materialize(_aggregate_boxes(points_df, side))
    components_df = connected_components(
        _build_cube_edges(points_df, cubes_df, side, radius)
    )

    members_df = cubes_df.select(
        "group", "box", "first_id", "size", F.col("first_id").alias("component")
    )
    members_df = materialize(
        relabel(members_df, "component", components_df, "first_id")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"), F.sum("size").alias("size")
    )
    cube_clusters_df = join_many_to_one(
        members_df.drop("size"), clusters_df, ["component"], "first_id"
    )
    indexed_df = points_df.select("id", "group", _box_index(side))
    clustered_df = join_many_to_one(
        indexed_df, cube_clusters_df, ["group", "box"], "id"
    )
    return clustered_df.select("id", "cluster_id", "size")


def _build_cube_edges(
    points_df: DataFrame, cubes_df: DataFrame, side: float, radius: float
) -> DataFrame:
    """Return edges between cubes with points within ``radius``, using ``first_id`` as vertex id."""
    edge_dfs = []
    pairs_df = _nearby_cube_pairs(cubes_df)
    is_small = (
        F.col("one.size").cast("double") * F.col("other.size") <= DIRECT_COMPARISONS
    )
    while True:
        pairs_df = materialize(_prune_by_bounds(pairs_df, radius))
        unresolved_df = pairs_df.filter("not certain")
        matched_df = _compare_points(
            unresolved_df.filter(is_small), points_df, side, radius
        )
        edges_df = (
            pairs_df.filter("certain").select("group", "a", "b").union(matched_df)
        )
        dense_df = unresolved_df.filter(~is_small)
        if dense_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs, edges_df)

        edge_dfs.append(materialize(edges_df.distinct()))
        side /= 2
        pairs_df = _subdivide_box_pairs(
            dense_df.join(edge_dfs[-1], ["group", "a", "b"], "left_anti"),
            points_df,
            side,
        )


def _box_index(side: float, box_col: str = "box") -> Column:
    indices = ", ".join(f"floor({axis} / {side!r}D) as {axis}" for axis in AXES)
    return F.expr(f"struct({indices}) as {box_col}")


def _aggregate_boxes(points_df: DataFrame, side: float, *extra_keys: str) -> DataFrame:
    """Return the point count, smallest id and bounding box of each non-empty cube."""
    bounds = (
        F.expr(f"{agg}({axis}) as {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    )
    return points_df.groupBy("group", *extra_keys, _box_index(side)).agg(
        F.count("*").alias("size"), F.min("id").alias("first_id"), *bounds
    )


def _nearby_cube_pairs(cubes_df: DataFrame) -> DataFrame:
    """Self-join cubes by block, padding one side by a margin. The grid bounds the pair count."""
    blocks = {f"block_{axis}": axis for axis in AXES}
    left_df = cubes_df.select("group", F.struct("*").alias("one")).withColumns(
        {
            block: F.shiftright(f"one.box.{axis}", _BLOCK_BITS)
            for block, axis in blocks.items()
        }
    )
    right_df = cubes_df.select("group", F.struct("*").alias("other"))
    for block, axis in blocks.items():
        index = F.col(f"other.box.{axis}")
        first, last = (
            F.shiftright(index + offset, _BLOCK_BITS)
            for offset in (-_NEIGHBOUR_RANGE, _NEIGHBOUR_RANGE)
        )
        right_df = right_df.withColumn(block, F.explode(F.sequence(first, last)))
    pairs_df = left_df.join(right_df, ["group", *blocks]).filter(
        "one.first_id < other.first_id"
    )
    return pairs_df.selectExpr(
        "group", "one.first_id as a", "other.first_id as b", "one", "other"
    )


def _prune_by_bounds(pairs_df: DataFrame, radius: float) -> DataFrame:
    """Keep box pairs that may have points within ``radius``; set ``certain`` if all must be."""
    gaps = (
        f"greatest(one.min_{a} - other.max_{a}, other.min_{a} - one.max_{a}, 0)"
        for a in AXES
    )
    spans = (
        f"greatest(one.max_{a} - other.min_{a}, other.max_{a} - one.min_{a})"
        for a in AXES
    )
    return pairs_df.filter(_within(gaps, radius)).select(
        "group",
        "a",
        "b",
        *(
            F.struct(f"{alias}.box", f"{alias}.size").alias(alias)
            for alias in ("one", "other")
        ),
        _within(spans, radius).alias("certain"),
    )


def _compare_points(
    pairs_df: DataFrame, points_df: DataFrame, side: float, radius: float
) -> DataFrame:
    box_points_df = _points_in_boxes(pairs_df, points_df, side, "box")
    for alias in ("one", "other"):
        coords_df = box_points_df.select(
            "group", "box", F.struct(*AXES).alias(f"{alias}_point")
        )
        pairs_df = pairs_df.withColumn("box", F.col(f"{alias}.box")).join(
            coords_df, ["group", "box"]
        )
    within_radius = _within(
        (f"one_point.{axis} - other_point.{axis}" for axis in AXES), radius
    )
    return pairs_df.filter(within_radius).select("group", "a", "b").distinct()


def _subdivide_box_pairs(
    pairs_df: DataFrame, points_df: DataFrame, side: float
) -> DataFrame:
    """Replace each box pair with the pairs of its non-empty octants of edge length ``side``."""
    octants_df = materialize(
        _aggregate_boxes(
            _points_in_boxes(pairs_df, points_df, side * 2, "parent"), side, "parent"
        )
    )
    for alias in ("one", "other"):
        children_df = octants_df.select("group", "parent", F.struct("*").alias(alias))
        parents_df = pairs_df.withColumn("parent", F.col(f"{alias}.box")).drop(alias)
        pairs_df = parents_df.join(children_df, ["group", "parent"])
    return pairs_df


def _points_in_boxes(
    pairs_df: DataFrame, points_df: DataFrame, side: float, box_col: str
) -> DataFrame:
    """Return the points in any box of ``pairs_df``, with the box index in ``box_col``."""
    boxes_df = pairs_df.select(
        "group", F.explode(F.array("one.box", "other.box")).alias(box_col)
    )
    indexed_df = points_df.select("*", _box_index(side, box_col))
    return join_many_to_one(
        indexed_df, boxes_df.distinct(), ["group", box_col], "id", "left_semi"
    )


def _within(offsets: Iterable[str], radius: float) -> Column:
    """Check whether a vector (one SQL expression per axis) has a norm of at most ``radius``."""
    return F.expr(" + ".join(f"pow({offset}, 2)" for offset in offsets)) <= radius**2
