"""SentencePiece BPE encoding, using dynamic programming over prefixes, and decoding.

Two tokens are *compatible* if applying BPE to their concatenated text yields the same two tokens. A
token sequence is the encoding of its text if and only if all adjacent pairs are compatible. So among
the pieces that end a prefix, exactly one is compatible with the last token of the preceding text. A
table stores that piece for each prefix, and the ids are recovered by backtracking. BPE merges are
never applied to the input text.
"""

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.arrays import (
    to_binary_array,
    factorize,
    sizes_to_offsets,
    batch_by_size,
    flatten_text_bytes,
)
from wavetally.llm.automaton import NO_PIECE, Automaton
from wavetally.llm.frames import KERNEL_BATCH_BYTES, map_texts, sanitize_text
from wavetally.llm.vocabulary import Vocabulary, read_vocabulary

PAIR_CACHE_SIZE = 2**18
# Python's "surrogateescape" handler maps each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the sentencepiece library's output.

    A null or empty text yields only the EOS id, if requested. Merge score ties go to the leftmost
    pair. Each row is encoded independently, in linear time and without a shuffle, so duplicate rows
    are preserved. Other columns pass through; an existing ``ids`` column is replaced.
    """
    encoder = Encoder(read_vocabulary(model_path), add_end)
    return docs.withColumn(
        "ids", map_texts(sanitize_text(), encoder.encode, "array<int>")
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` to text, adding or replacing the ``decoded`` column.

    Null arrays, null ids and control ids produce no text. A byte piece that is not part of a valid
    UTF-8 sequence decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    decoder = Decoder(read_vocabulary(model_path))

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in batch_by_size(
                pc.list_value_length(batch).to_numpy(), KERNEL_BATCH_BYTES
            ):
                yield decoder.decode(batch[rows])

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return df.withColumn("decoded", decode_udf(ids))


def encode_and_decode(
    docs: DataFrame, model_path: str, add_end: bool = True
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single JVM-to-Python round trip."""
    vocabulary = read_vocabulary(model_path)
    encoder = Encoder(vocabulary, add_end)
    decoder = Decoder(vocabulary)

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        sanitize_text(), encode_and_decode_batch, "ids array<int>, decoded string"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class Encoder:
    """Encodes a batch of texts as lists of token ids."""

    def __init__(self, vocabulary: Vocabulary, add_end: bool) -> None:
        if not vocabulary.is_bpe or (add_end and vocabulary.end_id < 0):
            raise ValueError(
                "The model must be of the BPE type, with an end id if one is wanted."
            )
        self._vocabulary = vocabulary
        self._add_end = add_end
        self._merges = MergeTable(vocabulary)
        self._automaton = Automaton(self._merges.tokens, vocabulary.size)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._vocabulary.words(texts)
        table = LastTokenTable(len(words.symbols), self._automaton, self._merges)
        self._automaton.fill(table, words)
        encoded = table.read_backwards(words.ends).take(words.occurrences)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[words.text_offsets]
        if self._add_end:
            ids = np.insert(ids, offsets[1:], self._vocabulary.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)


class MergeTable:
    """Records each token's BPE merge steps and uses them to check token compatibility."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        piece_ids = vocabulary.spellings()
        scores = vocabulary.scores.tolist()
        self._size = vocabulary.size
        self._scores = {
            (piece_ids[symbols[:split]], piece_ids[symbols[split:]]): scores[piece]
            for symbols, piece in piece_ids.items()
            for split in range(1, len(symbols))
            if symbols[:split] in piece_ids and symbols[split:] in piece_ids
        }
        # Each token's merge steps, as (first part, last part, score of the next merge). A piece
        # that BPE cannot reach from its own text is never emitted as a token.
        self._stages: dict[int, list[tuple[int, int, float]]] = {}
        self.tokens: dict[tuple[int, ...], int] = {}
        for symbols, piece in piece_ids.items():
            parts, steps = [(symbol,) for symbol in symbols], []
            while len(parts) > 1:
                ids = [piece_ids[part] for part in parts]
                pair_scores = [
                    self._scores.get(pair, -math.inf) for pair in pairwise(ids)
                ]
                if (best_score := max(pair_scores)) == -math.inf:
                    break
                steps.append((ids[0], ids[-1], best_score))
                index = pair_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            else:
                self._stages[piece] = [*steps, (piece, piece, -math.inf)]
                self.tokens[symbols] = piece

    def compatible(self, left: int, right: int) -> bool:
        return self._remembered(left * self._size + right)

    def compatible_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys, inverse = factorize(left.astype(np.int64) * self._size + right)
        return np.fromiter(
            map(self._remembered, pair_keys.tolist()), bool, len(pair_keys)
        )[inverse]

    @cached_property
    def _remembered(self):
        return lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, pair_key: int) -> bool:
        """Replay both tokens' merges and return True if no cross-boundary merge takes priority."""
        left, right = (
            iter(self._stages[token]) for token in divmod(pair_key, self._size)
        )
        (_, left_edge, left_score), (right_edge, _, right_score) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get((left_edge, right_edge), -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left)
            else:
                right_edge, _, right_score = next(right)


class LastTokenTable:
    """Dynamic programming table holding the last token in the encoding of each prefix."""

    def __init__(self, size: int, automaton: Automaton, merges: MergeTable) -> None:
        self._last = np.full(size, NO_PIECE, np.int32)
        self._lengths = automaton.lengths
        self._shorter = automaton.shorter
        self._merges = merges

    def solve_many(self, ends: np.ndarray, pieces: np.ndarray) -> None:
        while len(ends):
            self._last[ends] = pieces
            previous = self._last[ends - self._lengths[pieces]]
            # Skip the check if the piece spans the whole prefix or is the only remaining candidate.
            to_check = np.flatnonzero(
                (previous != NO_PIECE) & (self._shorter[pieces] != NO_PIECE)
            )
            rejected = to_check[
                ~self._merges.compatible_many(previous[to_check], pieces[to_check])
            ]
            ends = ends[rejected]
            pieces = self._shorter[pieces[rejected]]

    def solve_one(self, end: int, piece: int) -> None:
        while True:
            previous = self._last.item(end - self._lengths.item(piece))
            if previous == NO_PIECE or self._merges.compatible(previous, piece):
                self._last[end] = piece
                return
            piece = self._shorter.item(piece)

    def copy(self, sources: np.ndarray, targets: np.ndarray) -> None:
        self._last[targets] = self._last[sources]

    def read_backwards(self, word_ends: np.ndarray) -> pa.ListArray:
        """Return each word's token ids by backtracking through the table from the word's end."""
        is_token_end = np.zeros(len(self._last), bool)
        positions = word_ends
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[self._last[positions]]
            positions = positions[self._last[positions] != NO_PIECE]
        offsets = sizes_to_offsets(is_token_end)[np.append(0, word_ends + 1)]
        return pa.ListArray.from_arrays(offsets, self._last[is_token_end])


class Decoder:
    """Decodes a batch of token id lists to texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = {i: text.encode() for text, i in vocabulary.ids.items()}
        bytes_by_id |= {
            i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids.tolist())
        }
        bytes_by_id[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        self._surfaces = pa.array(
            [bytes_by_id.get(i, b"") for i in range(vocabulary.size)]
        )
        self._controls = frozenset(vocabulary.control_ids)
        self._trims_spaces = vocabulary.trims_spaces
        lstrip = vocabulary.adds_space or vocabulary.trims_spaces
        self._spaced = {
            i: text for text, i in vocabulary.ids.items() if lstrip and text[0] == " "
        }

    def decode(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().to_numpy()
        bounds = sizes_to_offsets(pc.list_value_length(batch).to_numpy())
        data, offsets = flatten_text_bytes(self._surfaces.take(ids))
        bytes_by_row = to_binary_array(data, offsets[bounds]).to_pylist()
        control_counts = sizes_to_offsets(np.isin(ids, list(self._controls)))
        texts = []
        for (start, end), row_bytes in zip(pairwise(bounds.tolist()), bytes_by_row):
            # Bytes on either side of a control id never form one character.
            needs_split = (
                end - start > 2 and control_counts[end - 1] > control_counts[start + 1]
            )
            runs = (
                self._between_controls(ids[start:end]) if needs_split else [row_bytes]
            )
            texts.append(
                "".join(map(_decode_utf8_lossy, runs))[
                    self._added_spaces(ids[start:end]) :
                ]
            )
        return pa.array(texts, pa.string())

    def _between_controls(self, ids: np.ndarray) -> Iterator[bytes]:
        for _, run in groupby(ids.tolist(), self._controls.__contains__):
            yield b"".join(self._surfaces.take(list(run)).to_pylist())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the model's normalization, not from the text."""
        count = 0
        for token in (token for token in ids if token not in self._controls):
            count += token in self._spaced
            if not (self._trims_spaces and self._spaced.get(token) == " "):
                break
        return count


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
