"""Connected components of a graph partitioned into disjoint groups, such as days or countries."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.operators.joins import join_many_to_one
from wavetally.session import core_count
from wavetally.storage.scratch import materialize

# A group with at most this many edges (16 bytes each) is solved in a single task.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the id of one of its nodes.

    ``edges`` has a ``group`` and bigint endpoints ``a`` and ``b``; each node must belong to only
    one group. While any group is too large for one task, a round of distributed graph contraction
    merges each node into the neighbour (or itself) with the smallest hash. Each round is expected
    to remove a constant fraction of the nodes, regardless of graph diameter (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    while True:
        edges = materialize(edges.select("group", "a", "b").filter("a <> b"))
        group_sizes = edges.groupBy("group").count()
        max_group_size, edge_count = (
            group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        if max_group_size <= TASK_EDGES:
            break
        contractions.append(materialize(_contract_nodes(edges, seed=len(contractions))))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = relabel(edges, endpoint, contractions[-1], other_endpoint)
        edges = edges.selectExpr(
            "group", "least(a, b) as a", "greatest(a, b) as b"
        ).distinct()

    labels = _solve_in_tasks(edges, edge_count)
    for contraction in reversed(contractions):
        labels = relabel(contraction, "component", materialize(labels), "node")
    return labels.select("node", "component")


def relabel(
    rows: DataFrame, node_col: str, labels: DataFrame, salt_by: str
) -> DataFrame:
    """Replace node ids in ``node_col`` with component ids, leaving unlabelled nodes unchanged."""
    labels = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    labelled = join_many_to_one(rows, labels, [node_col], salt_by, "left")
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def in_memory_solver() -> (
    Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
):
    """Return a union-find function that maps edge endpoint arrays to (node ids, component ids).

    Each component is identified by its smallest node id.
    """

    # Nested so that it is serialized by value and executors don't need this package installed.
    def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = np.split(indices, 2)
        parent = np.arange(len(nodes))
        while (unmerged := parent[a] != parent[b]).any():
            a, b = parent[a[unmerged]], parent[b[unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
        return nodes, nodes[parent]

    return union_find


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``component``) for one round of contraction."""
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    min_hash_endpoint = F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b"))
    representative = F.min_by(min_hash_endpoint, F.least(hash_a, hash_b))
    return incident_edges.groupBy("node").agg(representative.alias("component"))


def _solve_in_tasks(edges: DataFrame, edge_count: int) -> DataFrame:
    """Find components in memory, bucketing groups to avoid a Python call for every group."""
    find_components = in_memory_solver()

    def solve_bucket(bucket: pa.Table) -> pa.Table:
        nodes, components = find_components(
            bucket["a"].to_numpy(), bucket["b"].to_numpy()
        )
        return pa.table({"node": nodes, "component": components})

    num_buckets = max(
        core_count(edges.sparkSession), math.ceil(edge_count / TASK_EDGES)
    )
    bucketed = edges.select(
        F.pmod(F.xxhash64("group"), F.lit(num_buckets)).alias("bundle"), "a", "b"
    )
    return bucketed.groupBy("bundle").applyInArrow(
        solve_bucket, "node bigint, component bigint"
    )
