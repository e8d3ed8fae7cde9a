"""Token counts for a unigram tokenizer, computed without materializing the tokens."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavetally.llm.arrays import sizes_to_offsets
from wavetally.llm.automaton import NO_PIECE, Automaton
from wavetally.llm.frames import map_texts, sanitize_text
from wavetally.llm.vocabulary import read_vocabulary


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of each full ``text``.

    The SentencePiece model's pieces and scores are treated as a unigram vocabulary, regardless of
    model type. As in unigram tokenizers, a path must score strictly higher to replace another, so
    ties go to the path with the longest last piece. Scores are summed in double precision. With
    byte fallback, unknown characters count as one token per byte; otherwise, as one token per run.

    Null and empty texts have 0 tokens. Rows are processed independently, in time linear in their
    length and without a shuffle, so duplicates are preserved. Other columns pass through; an
    existing ``n_tokens`` column is replaced.
    """
    vocabulary = read_vocabulary(model_path)
    automaton = Automaton(vocabulary.spellings(), vocabulary.size)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = vocabulary.words(texts)
        table = ViterbiTable(len(words.symbols), automaton, vocabulary.scores)
        automaton.fill(table, words)
        token_offsets = sizes_to_offsets(table.counts[words.ends][words.occurrences])
        return pa.array(np.diff(token_offsets[words.text_offsets]))

    return docs.withColumn(
        "n_tokens", map_texts(sanitize_text(), count_batch, "bigint")
    )


class ViterbiTable:
    """A Viterbi table storing each prefix's best score and piece count, without backpointers."""

    def __init__(
        self, size: int, automaton: Automaton, piece_scores: np.ndarray
    ) -> None:
        self.scores = np.zeros(size)
        self.counts = np.zeros(size, np.int32)
        self._lengths = automaton.lengths
        self._shorter = automaton.shorter
        self._piece_scores = piece_scores

    def solve_many(self, ends: np.ndarray, pieces: np.ndarray) -> None:
        self.scores[ends] = -math.inf
        while len(ends):
            starts = ends - self._lengths[pieces]
            candidate_scores = self.scores[starts] + self._piece_scores[pieces]
            improved = np.flatnonzero(candidate_scores > self.scores[ends])
            self.scores[ends[improved]] = candidate_scores[improved]
            self.counts[ends[improved]] = self.counts[starts[improved]] + 1
            pieces = self._shorter[pieces]
            remaining = np.flatnonzero(pieces != NO_PIECE)
            ends, pieces = ends[remaining], pieces[remaining]

    def solve_one(self, end: int, piece: int) -> None:
        best_score, count = -math.inf, 0
        while piece != NO_PIECE:
            start = end - self._lengths.item(piece)
            if (
                score := self.scores.item(start) + self._piece_scores.item(piece)
            ) > best_score:
                best_score = score
                count = self.counts.item(start) + 1
            piece = self._shorter.item(piece)
        self.scores[end], self.counts[end] = best_score, count

    def copy(self, sources: np.ndarray, targets: np.ndarray) -> None:
        self.scores[targets], self.counts[targets] = (
            self.scores[sources],
            self.counts[sources],
        )
