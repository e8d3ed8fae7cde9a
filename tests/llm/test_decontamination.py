"""Test benchmark contamination detection against a brute-force search."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    sha256,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import decontamination, jobs, suffix_array
from wavetally.llm.decontamination import find_contamination, remove_contaminated
from wavetally.llm.suffix_array import SuffixArray


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_sample_documents(spark, data_dir, sample_texts):
    table = pq.read_table(f"{data_dir}/benchmark.parquet")
    items = [tuple(row.values()) for row in table.to_pylist()]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(matched_ids),
            sha256(",".join(matched_ids)),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, matched_ids in brute_force_contamination(
            sample_texts.items(), items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    result = jobs.benchmark_overlap(spark, data_dir).collect()
    assert sort_rows(row[:6] for row in result) == sort_rows(expected)


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_edge_cases_with_single_and_multiple_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)

    def generate_text(words, word_limit):
        return " ".join(rng.choices(words, k=rng.randrange(3, word_limit)))

    items = [(i, generate_text(["a", "B", "c!", "é"], 12)) for i in range(15)]
    items += [
        items[0],
        (None, "x y"),
        (20, None),
        (21, "?!"),
        (100, "Solo"),
        (100, "x É"),
    ]
    docs = [
        (i, generate_text(["A", "b,", "c", "é", "É", "x", "y"], 60)) for i in range(150)
    ]
    docs += [
        docs[0],
        (0, "so-lo"),
        (None, "solo"),
        (200, None),
        (201, ""),
        (202, "x y " * 50_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    benchmark_df = create_benchmark_df(spark, items)
    expected = list(brute_force_contamination(docs, items, 4))
    result = find_contamination(docs_df, benchmark_df, 4).drop("longest_match")
    assert sort_rows(result.collect()) == sort_rows(expected)

    clean_df = remove_contaminated(docs_df, benchmark_df, 4)
    assert clean_df.columns == docs_df.columns
    expected_ids = [row[:1] for row in expected if not row[2]]
    assert sort_rows(clean_df.select("doc_id").collect()) == sort_rows(expected_ids)


def test_longest_match_of_a_very_long_item(spark):
    words = generate_prose(1, 40_000).split()
    text = " ".join(["Intro:", *words[5:25], "gap", *words[100:]])
    result = find_contamination(
        create_documents_df(spark, [text]),
        create_benchmark_df(spark, [(7, " ".join(words))]),
    )
    assert tuple(result.first().longest_match) == (39_900, 22, "7", 100)


def test_highly_repetitive_document_and_benchmark(spark):
    docs_df = create_documents_df(spark, ["la " * 500_000])
    benchmark_df = create_benchmark_df(spark, [(7, "la " * 3_000)])
    result = find_contamination(docs_df, benchmark_df).selectExpr(
        "size(hit_words)", "longest_match.*"
    )
    assert tuple(result.first()) == (500_000, 3_000, 497_000, "7", 0)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    )
    assert sort_rows(unmatched_df.collect()) == [(0, 2, [], [], None)]


def test_suffix_array_finds_the_longest_match_of_every_suffix():
    rng = np.random.default_rng(4)
    text, query = (
        np.append(rng.choice(3, n, p=[0.01, 0.9, 0.09]), 0) for n in (600, 200)
    )
    starts = np.flatnonzero(query)
    lengths, positions = SuffixArray(text).longest_matches(query, starts)
    text_tokens = text.tolist()
    query_tokens = np.where(query, query, -1).tolist()
    for start, length, position in zip(starts, lengths, positions):
        prefix_lengths = [
            len(os.path.commonprefix([text_tokens[i:], query_tokens[start:]]))
            for i in range(len(text_tokens))
        ]
        assert length == max(prefix_lengths) == prefix_lengths[position]


@pytest.mark.parametrize("stride", [2, 5])
def test_strided_search_of_sorted_suffixes_matches_full_search(monkeypatch, stride):
    monkeypatch.setattr(suffix_array, "STRIDE", stride)
    rng = np.random.default_rng(stride)
    text, query = (
        np.append(rng.choice(3, n, p=[0.02, 0.9, 0.08]), 0) for n in (100, 3000)
    )
    index = SuffixArray(text)
    starts = SuffixArray(query).suffixes
    strided_matches = index.longest_matches(query, starts, in_order=True)
    assert np.array_equal(strided_matches, index.longest_matches(query, starts))
