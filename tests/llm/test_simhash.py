"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs, simhash
from wavetally.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def compute_reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_groups(docs):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs
    ]
    distinct_values = {value for _, value in fingerprints}
    components = find_reference_components(
        distinct_values, find_close_pairs(distinct_values, 3)
    )
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_sample_documents(spark, data_dir, sample_texts):
    groups = brute_force_simhash_groups(sample_texts.items())
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert sort_rows(jobs.simhash_groups(spark, data_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_oversized_buckets_preserve_connected_components(
    spark, monkeypatch, as_if_large, distance
):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 8)
    rng, values = random.Random(distance), set()
    for bits in (range(64), range(64), range(20), range(44, 64)):
        value = rng.getrandbits(64)
        for _ in range(150):
            value ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randint(1, distance + 1))
            )
            values.add(value - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, distance).collect()
    assert find_reference_components(values, edges) == find_reference_components(
        values, find_close_pairs(values, distance)
    )


def test_dense_component_yields_sparse_edges(spark):
    edges = link_fingerprints(spark.range(1024).toDF("fingerprint")).collect()
    assert len(find_reference_components(range(1024), edges)[0]) == 1024
    assert len(edges) < len(find_close_pairs(range(1024), 3)) / 20


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    rng, size = random.Random(0), 20_000
    values = [(value,) for value in rng.sample(range(2**32), size)]
    fingerprints_df = spark.createDataFrame(values, "fingerprint bigint")
    bucketed_df = simhash._split_oversized_buckets(
        simhash._candidates(fingerprints_df, 2), 3
    )
    bucket_sizes_df = bucketed_df.groupBy("mask", "value", "bit").count()
    max_bucket_size, n_comparisons = bucket_sizes_df.selectExpr(
        "max(count)", "sum(count * count)"
    ).first()
    assert max_bucket_size <= simhash.BUCKET_FINGERPRINTS
    assert n_comparisons < size**2 / 50


def test_edge_cases(spark):
    long_text = generate_prose(0, 100_000)
    docs = [
        (9, None),
        (8, ""),
        (7, " \n"),
        (6, "One"),
        (5, "oNE"),
        (5, "oNE"),
        (None, "one"),
    ]
    docs += [(5, "a b c d"), (None, "no id"), (None, "no id")]
    docs += [(2, long_text), (1, long_text + " x")]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    groups = near_duplicate_groups(docs_df).collect()
    result = [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups]
    assert sort_rows(result) == sort_rows(brute_force_simhash_groups(docs))

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(7, " \n"), (5, "oNE"), (5, "a b c d"), (None, "no id"), docs[-1]]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
