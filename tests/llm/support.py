"""Test data helpers for the text operators."""

import hashlib
import random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """a b bit blocks common component component_id content_path count data decoded end
first fingerprint grade head host ids item_id kept key n_tokens n_words page payload rank record
removed row severity sha256 spans toxic winners words _salt _hash""".split() + [
    "odd.name"
]
_FUNCTION_WORDS = (
    """the the the the of of of and and to to a in is that it for was on with as
by""".split()
)


def create_documents_df(spark, rows, lang="en"):
    """Create a documents DataFrame from texts or ``(doc_id, text)`` pairs."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        [(*pair, lang, None, None) for pair in pairs], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_prose(seed, n_words=200):
    """Generate synthetic sentences that mix random words with English function words."""
    rng = random.Random(seed)

    def generate_word():
        random_word = "".join(
            rng.choices("aabcdeeefghiilmnnooprssttu", k=rng.randint(4, 9))
        )
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.4 else random_word

    sentence_lengths = [min(12, n_words - start) for start in range(0, n_words, 12)]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
