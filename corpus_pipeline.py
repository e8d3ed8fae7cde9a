"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.decontamination import remove_contaminated
from wavetally.llm.jobs import get_default_model_path, read_text_table, token_digests
from wavetally.llm.personal_data import redact_personal_data
from wavetally.llm.piece_codec import encode_and_decode
from wavetally.llm.quality import filter_by_quality
from wavetally.llm.simhash import drop_near_duplicates
from wavetally.storage.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Keep duplicates."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest non-null ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null or empty text never matches."""
    return remove_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and digests. Null or empty text yields only the EOS token."""
    return encode_and_decode(docs, get_default_model_path()).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's intermediate tables are cleaned up as soon as its output is written.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
