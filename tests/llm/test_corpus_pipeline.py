"""Test that every pipeline stage is applied. All PII and low-quality text is synthetic."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    sort_rows,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import create_benchmark_df

QUESTION = generate_prose(99, 24)


def write_corpus_dataset(spark, output_dir, docs):
    with_conflicting_columns(create_documents_df(spark, docs)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_benchmark_df(spark, [(1, QUESTION)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_end_to_end(spark, tmp_path, model_path):
    clean_docs = [(seed, generate_prose(seed)) for seed in range(20)]
    clean_docs += [(None, generate_prose(20)), (21, generate_prose(21, 20_000))]
    rejected_docs = [
        (30, None),
        (31, ""),
        (32, generate_prose(32).upper()),
        clean_docs[0],
        (33, clean_docs[1][1]),
        (34, clean_docs[-1][1] + " More."),
        (35, f"{generate_prose(35)} {QUESTION}"),
    ]
    pii_doc = (36, generate_prose(36) + " Ask kim [at] example [dot] com.")
    result = corpus_pipeline.run(
        spark,
        write_corpus_dataset(spark, tmp_path, [*clean_docs, *rejected_docs, pii_doc]),
    )
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected_docs = [*clean_docs, (36, generate_prose(36) + " Ask <EMAIL>.")]
    expected = [
        (doc_id, tokenizer.encode(text, add_eos=True)) for doc_id, text in expected_docs
    ]
    assert sort_rows(result.select("doc_id", "ids").collect()) == sort_rows(expected)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    sf_dir = write_corpus_dataset(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = [stage(spark, docs_df, sf_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 5
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


def test_redaction_recomputes_n_chars(spark):
    docs_df = create_documents_df(spark, [None, "é kim@example.com"])
    rows = corpus_pipeline.redact(spark, docs_df, "").collect()
    assert [(row.text, row.n_chars) for row in rows] == [(None, None), ("é <EMAIL>", 9)]
