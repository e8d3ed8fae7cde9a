"""Test repeated passage removal against a brute-force count of sliding byte windows."""

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    sha256,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs, repeated_passages
from wavetally.llm.burrows_wheeler import compute_lcp_array
from wavetally.llm.repeated_passages import remove_repeated_passages
from wavetally.llm.suffix_array import sort_suffixes


def brute_force_passage_removal(docs, window_size):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    windows = (
        data[i : i + window_size]
        for _, data in docs
        for i in range(len(data) - window_size + 1)
    )
    hash_counts = Counter(map(hash, windows))
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if hash_counts[hash(data[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        yield doc_id, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, docs, window_size):
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, docs)), window_size
    ).collect()
    assert all(row.key == row["odd.name"] == "extra" for row in result)
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_passage_removal(docs, window_size)
    )


def test_sample_documents(spark, data_dir, sample_texts):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_passage_removal(
        sample_texts.items(), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert sort_rows(
        jobs.repeated_passage_cuts(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_edge_cases(spark):
    a, b, c = (generate_prose(seed)[:200] for seed in range(3))
    long_text = generate_prose(9, 40_000)
    texts = [None, "", "z" * 200, "y" * 201, f"é{a}é", f"©{a}è"]
    texts += [b[:199], b[:199], c[:100], c[100:], c]
    texts += [long_text, long_text[65_000:140_000], "ab" * 50_000]
    duplicate_doc = (20, generate_prose(4))
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            duplicate_doc,
            duplicate_doc,
            (20, generate_prose(5)),
            (None, a),
        ],
        200,
    )


@pytest.mark.parametrize("size", [1, 12, 40])
def test_skewed_routing_keys_match_brute_force(spark, monkeypatch, as_if_large, size):
    monkeypatch.setattr(repeated_passages, "HEAVY_ROUTE_BYTES", 400)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    monkeypatch.setattr(repeated_passages, "PIECE_WINDOWS", 16)
    rng = random.Random(size)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    phrase = "all rights reserved by the writer"[: size - 6]
    texts = [generate_noise() + phrase + generate_noise() for _ in range(300)] + [
        generate_prose(1, 30)
    ] * 150
    assert_matches_brute_force(spark, list(enumerate(texts)), size)


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [1, 5, 40, 70])
def test_lcp_array_matches_common_prefixes_capped_at_threshold(threshold):
    part = np.random.default_rng(threshold).choice(4, 300, p=[0.01, 0.8, 0.1, 0.09])
    text = np.concatenate([part, part[20:], [1] * 150, part, [0]]).astype(np.uint8)
    suffixes = sort_suffixes(text, threshold)
    prefixes = [
        text[start:].tobytes().partition(b"\0")[0][:threshold] for start in suffixes
    ]
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(text[suffixes - 1], threshold).tolist() == [
        0,
        *expected,
        0,
    ]
