"""Compare operators with brute-force results on the code paths used for large, skewed tables."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from wavetally.operators import components, numbering, proximity
from wavetally.operators.joins import (
    join_many_to_one,
    bloom_filter_by_keys,
    prefilter_by_keys,
)
from wavetally.operators.numbering import (
    split_hot_groups,
    number_rows,
    number_within_groups,
    running_total,
)
from wavetally.operators.thinning import reduce_duplicates
from wavetally.session import session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def find_reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups |= dict.fromkeys(groups[b], groups[a])
    return {node: min(group) for node, group in groups.items()}


@pytest.fixture
def positions():
    rng = random.Random(3)
    keys = {(rng.choice([1, 1, 2, 9]), rng.randrange(-40, 200)) for _ in range(300)}
    return sorted(keys | {(2, 2**62), (2, -(2**62))})


def test_rows_are_numbered_without_gaps(spark, positions):
    df = spark.createDataFrame(positions, "file bigint, line bigint").repartition(5)
    numbered_df = number_rows(df, ["file", "line"], "n")
    assert collect_sorted_rows(numbered_df, "file", "line", "n") == [
        (*k, n) for n, k in enumerate(positions, 1)
    ]


def test_blocks_with_and_without_gaps_are_numbered_consecutively(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_BITS", 12)
    df = spark.range(-9_000, 30_000).filter("id not in (-1, 5, 4096, 20000)")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        numbered_rows = collect_sorted_rows(number_rows(df, ["id"], "n"), "id", "n")
    assert [n for _, n in numbered_rows] == list(range(1, 38_997))


def test_each_group_is_numbered_from_one(spark, positions):
    df = spark.createDataFrame(positions, "file bigint, line bigint")
    expected = [
        (*key, sum(k[0] == key[0] and k <= key for k in positions)) for key in positions
    ]
    assert (
        collect_sorted_rows(
            number_within_groups(df, "file", "line", "n"), "file", "line", "n"
        )
        == expected
    )


def test_running_total_accumulates_across_ranges(spark, positions):
    df = spark.createDataFrame(positions, "file bigint, line bigint")
    totals_df = running_total(df, ["file", "line"], F.col("file"), "total")
    assert [row[2] for row in collect_sorted_rows(totals_df)] == list(
        accumulate(file for file, _ in positions)
    )


@pytest.mark.parametrize("hot", ["-1", "null"])
def test_only_hot_groups_are_split_into_ranges(spark, hot):
    df = spark.range(900).selectExpr(f"if(id % 3 = 0, {hot}, id div 9) as k", "id")
    ranged_df, hot_df = split_hot_groups(df, "k", ["id"])
    assert collect_sorted_rows(ranged_df, "k", "id") == collect_sorted_rows(df)
    assert collect_sorted_rows(hot_df, "k", "id") == collect_sorted_rows(
        df.filter("id % 3 = 0")
    )
    assert max(Counter(collect_sorted_rows(ranged_df, "k", "_range")).values()) < 60


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(300).selectExpr(
        "id", "array(7, null, 99, id)[int(id % 4)] as k"
    )
    dim_df = spark.range(50).selectExpr("id as k", "-id as value")
    expected_df = fact_df.join(dim_df, "k", how)
    assert collect_sorted_rows(
        join_many_to_one(fact_df, dim_df, ["k"], "id", how)
    ) == collect_sorted_rows(expected_df)


def test_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) as k")
    joined_df = join_many_to_one(fact_df, spark.range(3000).toDF("k"), ["k"], "id")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000
    assert max(partition_sizes.values()) < 500


@pytest.mark.parametrize("key", ["id", "array(7, null, -1, id)[int(id % 4)]"])
@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_join_balances_rows_across_requested_partitions(spark, how, key):
    fact_df = spark.range(3000).selectExpr("id", f"{key} as k")
    dim_df = spark.range(1500).toDF("k")
    joined_df = join_many_to_one(fact_df, dim_df, ["k"], "id", how, partitions=13)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "k", how)
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 13
    assert max(partition_sizes.values()) < 250


def test_prefilter_applies_only_for_small_batches(spark):
    df = spark.range(1000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert collect_sorted_rows(
            prefilter_by_keys(df, spark.range(998, 1003), ["id"])
        ) == [(998,), (999,)]
        assert prefilter_by_keys(df, spark.range(500), ["id"]) is df


def test_reduce_duplicates_keeps_all_keys_and_hot_key_once_per_partition(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr("if(id % 3 = 0, -1, id % 700) as k")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        key_counts = Counter(row.k for row in reduce_duplicates(df, "k").collect())
    assert set(key_counts) == {row.k for row in df.collect()}
    assert key_counts[-1] == 4


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [("star", 1500, leaf) for leaf in range(1000, 1200)] + [
        ("loop", 5000, 5000)
    ]
    edges += [
        ("any", rng.randrange(2000, 2300), rng.randrange(2000, 2300))
        for _ in range(150)
    ]

    edges_df = spark.createDataFrame(edges, "group string, a bigint, b bigint")
    labels = dict(components.connected_components(edges_df).collect())
    nodes = {node for _, *endpoints in edges for node in endpoints}
    expected = find_reference_components(nodes, [endpoints for _, *endpoints in edges])
    assert find_reference_components(nodes, labels.items()) == expected
    assert len({labels.get(node, node) for node in nodes}) == len(
        set(expected.values())
    )


@pytest.mark.parametrize("direct_comparisons", [30, 10_000])
def test_single_linkage_clusters_match_brute_force(
    spark, monkeypatch, direct_comparisons
):
    monkeypatch.setattr(proximity, "DIRECT_COMPARISONS", direct_comparisons)
    rng = random.Random(6)
    centres = [[rng.uniform(-5, 5), rng.uniform(-5, 5), 0] for _ in range(22)]
    clustered = [
        [coord + rng.uniform(-0.2, 0.2) for coord in rng.choice(centres)]
        for _ in range(600)
    ]
    noise = [[rng.uniform(-9, 9) for _ in range(3)] for _ in range(100)]
    all_coords = clustered + noise + clustered[:1] * 300
    points = [
        (key, rng.choice("aab"), *coords) for key, coords in enumerate(all_coords)
    ]

    neighbour_pairs = (
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and math.dist(a[2:], b[2:]) <= 1
    )
    clusters = find_reference_components(range(len(points)), neighbour_pairs)
    sizes = Counter(clusters.values())
    df = spark.createDataFrame(
        points, "id bigint, group string, x double, y double, z double"
    )
    assert collect_sorted_rows(proximity.single_linkage_clusters(df, 1.0)) == sort_rows(
        (key, cluster, sizes[cluster]) for key, cluster in clusters.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("many_types", "one_types"),
    [
        (["int"], ["bigint"]),
        (["bigint"], ["int"]),
        (["int", "double"], ["bigint", "smallint"]),
    ],
)
def test_salted_join_keeps_every_row_when_key_types_differ(
    spark, how, many_types, one_types
):
    join_keys = ["a", "b"][: len(many_types)]

    def select_typed_keys(df, value_expr, dtypes, *other_exprs):
        key_exprs = (
            f"{dtype}({value_expr}) as {key}" for key, dtype in zip(join_keys, dtypes)
        )
        return df.selectExpr(*key_exprs, *other_exprs)

    fact_df = select_typed_keys(
        spark.range(600), "if(id < 400, 7, nullif(id % 50, 0))", many_types, "id"
    )
    dim_df = select_typed_keys(spark.range(30), "id", one_types, "-id as partner")
    assert collect_sorted_rows(
        join_many_to_one(fact_df, dim_df, join_keys, "id", how)
    ) == collect_sorted_rows(fact_df.join(dim_df, join_keys, how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    batch_df = spark.range(0, 100_000, 50).selectExpr("int(id) as id")
    matched_ids = {
        key
        for (key,) in bloom_filter_by_keys(
            spark.range(100_000), batch_df, ["id"]
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 50))
    assert len(matched_ids) < 2_020
