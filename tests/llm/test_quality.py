"""Test quality metrics against brute force, and filter decisions against held-out labels."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs, quality
from wavetally.llm.frames import written
from wavetally.llm.quality import (
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(5)})
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeat_words,
        failed,
    )


def test_sample_documents(spark, data_dir, sample_texts):
    result = {
        row.doc_id: row for row in jobs.document_quality(spark, data_dir).collect()
    }
    assert {i: row[1:7] for i, row in result.items()} == {
        i: compute_base_metrics(text) for i, text in sample_texts.items()
    }
    predictions_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        if not result[label["doc_id"]].base_failed:
            predictions_by_label[label["quality"]].append(result[label["doc_id"]].kept)
    assert sum(predictions_by_label[1]) >= 0.99 * len(predictions_by_label[1])
    assert sum(predictions_by_label[0]) <= 0.1 * len(predictions_by_label[0])


def test_edge_cases(spark):
    boundary_text = "a b c d e " + " ".join(f"w{i}" for i in range(40)) + " a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "x " * 5,
        "x " * 6,
        "a\n\na\n a\na\r\n<🙂>\x85é",
        boundary_text,
    ]
    docs = [
        *enumerate(texts),
        (None, generate_prose(1)),
        (9, generate_prose(2)),
        (9, generate_prose(2)),
    ]
    docs += [
        (10, boundary_text.replace("w0 ", "")),
        (11, generate_prose(3, 30_000) + " la" * 30_000),
    ]
    result = assess_quality(
        with_conflicting_columns(create_documents_df(spark, docs, lang=None))
    ).collect()
    assert sort_rows(row[:7] for row in result) == sort_rows(
        (i, *compute_base_metrics(t)) for i, t in docs
    )
    assert all(row.kept != row.base_failed for row in result)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(500_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    _, word, colliding_word = hash_groups_df.where("a <> b").first()
    texts = [
        f"a b {word} c d a b {second_word} c d"
        for second_word in (colliding_word, word)
    ]
    result = assess_quality(create_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.n_repeat_words for row in result} == {0: 0, 1: 10}


def test_common_word_counts_include_adjacent_words_and_exclude_substrings(spark):
    texts = ["à of longer lengthy", "à\tà\vof\fof\r\nvoilà! often! of-course offshore"]
    rules = QualityRules(min_words=1, min_histogram_words=1, min_reference_docs=1)
    result = assess_quality(create_documents_df(spark, texts), rules).collect()
    assert [row.word_distance for row in result] == pytest.approx([0, 0])


def test_drops_low_quality_text_when_its_duplicates_dominate(
    spark, as_if_large, monkeypatch
):
    plans = []

    def capture_plan_and_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(quality, "written", capture_plan_and_write)
    clean_texts = [
        generate_prose(seed, n_words) for seed in range(20) for n_words in (12, 60, 400)
    ]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_texts = [
        generate_prose(30).upper(),
        generate_prose(31).replace(" ", "### "),
        " ".join(word for word in generate_prose(32, 600).split() if len(word) > 5),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_texts + 40 * low_quality_texts)
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1.0, 0.0], [1.0, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((0, 1, 0.5579230))


def test_empty_table(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
