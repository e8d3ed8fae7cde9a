"""Predefined jobs over the text tables in a data directory, stored as ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). Each job returns one row per
document or page, with digests in place of large values so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.decontamination import find_contamination
from wavetally.llm.main_text import extract_main_text
from wavetally.llm.personal_data import PII_TYPES, find_personal_data
from wavetally.llm.piece_codec import encode_and_decode
from wavetally.llm.quality import assess_quality
from wavetally.llm.repeated_passages import remove_repeated_passages
from wavetally.llm.simhash import near_duplicate_groups
from wavetally.llm.token_counts import count_tokens
from wavetally.llm.toxicity import fit_severity_model
from wavetally.llm.warc_records import header_field, sha1_base32
from wavetally.llm.web_archive import PAGE_ID, REFERS_TO_PAGE_ID, WebArchive
from wavetally.storage.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece BPE model."""
    docs = read_text_table(spark, data_dir, "documents")
    return encode_and_decode(docs, model_path or get_default_model_path()).select(
        "doc_id", *token_digests()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_text_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "content_path")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by type, and list all spans, obfuscated or not."""
    docs = find_personal_data(read_text_table(spark, data_dir, "documents"))
    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(pii_type: str) -> Column:
        return _count(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == pii_type)
        ).alias(f"n_{pii_type}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return docs.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the model's pieces as a unigram vocabulary."""
    docs = read_text_table(spark, data_dir, "documents")
    return count_tokens(docs, model_path or get_default_model_path()).select(
        "doc_id", "n_tokens"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and its longest match."""
    docs = read_text_table(spark, data_dir, "documents")
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.col("longest_match.length").alias("longest_match_words"),
        F.col("longest_match.word").alias("longest_match_start"),
        F.col("longest_match.item_id").alias("longest_match_item"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(read_text_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC and list the records read back. Set ``archive_dir`` to keep the files."""
    archive = WebArchive(spark, archive_dir or scratch_path(spark))
    archive.write_pages(read_text_table(spark, data_dir, "pages"))
    record = F.col("record")
    return archive.read().select(
        header_field(record, PAGE_ID).cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field(record, "WARC-Type").alias("record_type"),
        header_field(record, REFERS_TO_PAGE_ID).cast("bigint").alias("refers_to"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte passages and report how much was removed from each document."""
    docs = remove_repeated_passages(read_text_table(spark, data_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 3) with a model fit on the ``toxic`` flags."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flags = labels.select("doc_id", F.col("toxic").alias("grade"))
    scored = fit_severity_model(docs, flags, flag_levels=3).score(docs)
    return scored.select(
        "doc_id", "toxic", "expected_severity", "severity", "toxic_probability"
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_model_path() -> str:
    """Return the SentencePiece model path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``ids`` and the ``decoded`` text."""
    return [
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _count(items: Column | str) -> Column:
    return F.size(items).cast("bigint")
