"""Token counts match two reference unigram tokenizers using the same vocabulary."""

import itertools
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.support import create_documents_df, sort_rows, with_conflicting_columns
from tests.llm.test_piece_codec import EDGE_CASE_TEXTS, generate_random_texts
from wavetally.llm import jobs
from wavetally.llm.token_counts import count_tokens


@pytest.fixture
def model(model_path):
    return ModelProto.FromString(Path(model_path).read_bytes())


def assert_counts_match_sentencepiece(spark, model, folder, rows):
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (path := folder / "unigram.model").write_bytes(model.SerializeToString())
    tokenizer = SentencePieceProcessor(model_file=str(path))
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = [
        (row.doc_id, len(tokenizer.encode(row.text or ""))) for row in docs_df.collect()
    ]
    result_df = count_tokens(docs_df, str(path)).select("doc_id", "n_tokens")
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_sample_counts_match_huggingface_tokenizers(
    spark, data_dir, sample_texts, model
):
    tokenizer = Tokenizer(
        Unigram([(p.piece, p.score) for p in model.pieces], 0, byte_fallback=True)
    )
    assert dict(jobs.unigram_token_counts(spark, data_dir).collect()) == {
        doc_id: len(tokenizer.encode(f" {text}".replace(" ", "▁")))
        for doc_id, text in sample_texts.items()
    }


def test_sample_and_edge_case_counts_match_sentencepiece(
    spark, model, sample_texts, tmp_path
):
    # Runs of spaces have a sentinel score of -1e9. At that magnitude, sentencepiece's unigram search
    # loses the precision to distinguish close scores, so clamp it to the range of the other scores.
    for piece in model.pieces:
        piece.score = max(piece.score, -len(model.pieces))
    rows = [
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (-3, "ab" * 100_000),
    ]
    rows += [*sample_texts.values(), *EDGE_CASE_TEXTS, *generate_random_texts(2000)]
    assert_counts_match_sentencepiece(spark, model, tmp_path, rows)


def test_ties_prefer_longest_last_piece_and_unknown_runs_count_once(spark, tmp_path):
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    # Each piece's score is minus its length, so all segmentations tie but differ in token count.
    for piece in ["▁", "a", "b", "ab", "ba", "aab", "abab", "bbb", "▁ab"]:
        model.pieces.add(piece=piece, score=-len(piece))
    texts = ["".join(letters) for letters in itertools.product("ab", repeat=9)]
    assert_counts_match_sentencepiece(
        spark, model, tmp_path, [*texts, "a??b  ?é? ab ", "?"]
    )


def test_empty_table(spark, model_path):
    assert count_tokens(create_documents_df(spark, []), model_path).collect() == []
