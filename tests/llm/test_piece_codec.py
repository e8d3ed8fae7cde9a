"""Test encoding and decoding against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.support import (
    create_documents_df,
    sha256,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.piece_codec import Decoder, Encoder, decode, encode
from wavetally.llm.vocabulary import read_vocabulary

EDGE_CASE_TEXTS = ["", " ", "  a  b ", " " * 70 + "x", "▁a ▁", "a\0b", "\n\n\t"]
EDGE_CASE_TEXTS += ["<s> <0x0A> </s>", "𝔘 龘🙂é"]


def generate_random_texts(count):
    rng = random.Random(1)
    alphabets = [
        "ab",
        "a ",
        "-=_ ",
        "the rain in ",
        "éß中文🙂龘\n ▁",
        "etaoinshrdlu",
        "0123.,",
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(90)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_sample_documents(spark, data_dir, sample_texts, library):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = library.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(jobs.piece_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_batch_and_single_encoding_match_sentencepiece_with_tied_merges(
    model_path, library
):
    vocabulary = read_vocabulary(model_path)
    encoder = Encoder(vocabulary, add_end=False)
    texts = EDGE_CASE_TEXTS + generate_random_texts(3000) + list(vocabulary.ids)
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    for text in texts[:200]:
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]


@pytest.mark.parametrize("trims_spaces", [False, True])
def test_decoding_arbitrary_ids_matches_sentencepiece(
    model_path, tmp_path, trims_spaces
):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = trims_spaces
    (path := tmp_path / "variant.model").write_bytes(model.SerializeToString())
    tokenizer = SentencePieceProcessor(model_file=str(path))
    vocabulary = read_vocabulary(str(path))
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        500,
        *(3 + byte for byte in "é▁🙂".encode()),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)]
    decoded = Decoder(vocabulary).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids) for ids in sequences]
    ids = Encoder(vocabulary, add_end=False).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == tokenizer.encode(EDGE_CASE_TEXTS)


def test_edge_cases(spark, model_path, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 100_000),
    ]
    result = decode(
        encode(with_conflicting_columns(create_documents_df(spark, rows)), model_path),
        model_path,
    )
    expected = [
        (i, library.encode(t or "", add_eos=True), t or "", "extra") for i, t in rows
    ]
    actual = result.select("doc_id", "ids", "decoded", "key").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_null_ids_and_empty_tables(spark, model_path):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 264],)], "ids array<bigint>"
    )
    assert [row.decoded for row in decode(ids_df, model_path).collect()] == [
        "",
        "",
        "a",
    ]
    assert encode(create_documents_df(spark, []), model_path).collect() == []
