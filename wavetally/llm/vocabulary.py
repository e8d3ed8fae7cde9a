"""SentencePiece vocabulary loading and pre-tokenization of text into symbol-encoded words."""

import re
import sys
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wavetally.llm.arrays import to_binary_array, sizes_to_offsets, flatten_text_bytes

# The character that represents a space in SentencePiece model files.
SPACE_MARK = "▁"


class DistinctWords(NamedTuple):
    """The distinct words in a batch. Pieces never span words, so each word is tokenized once."""

    symbols: (
        np.ndarray
    )  # concatenated distinct words, each preceded by an empty-prefix slot
    starts: np.ndarray  # index of each word's empty-prefix slot
    ends: np.ndarray  # index of each word's last symbol
    occurrences: (
        np.ndarray
    )  # the words of all texts in order, as indices of distinct words
    text_offsets: np.ndarray  # offsets of each text into occurrences


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces and normalization rules. A *symbol* is the id of one character or byte."""

    is_bpe: bool
    ids: dict[
        str, int
    ]  # normal piece -> id, with SPACE_MARK replaced by a literal space
    scores: np.ndarray
    byte_ids: np.ndarray  # empty unless the model uses byte fallback
    control_ids: frozenset[int]
    end_id: int
    unknown_id: int
    unknown_text: str
    adds_space: bool
    trims_spaces: bool
    normalizer: (
        SentencePieceProcessor | None
    )  # only set for models that normalize their input

    @property
    def size(self) -> int:
        return len(self.scores)

    def spellings(self) -> dict[tuple[int, ...], int]:
        """Map symbol sequences to ids for every piece that tokenization can produce."""
        fallbacks = {(i,): i for i in [self.unknown_id, *self.byte_ids.tolist()]}
        return fallbacks | {
            tuple(map(self.ids.get, text)): i for text, i in self.ids.items()
        }

    def character_ids(self) -> np.ndarray:
        """Return a lookup table from code point to symbol."""
        symbols = np.full(sys.maxunicode + 1, self.unknown_id, np.int32)
        characters = [text for text in self.ids if len(text) == 1]
        symbols[list(map(ord, characters))] = [self.ids[text] for text in characters]
        return symbols

    def words(self, texts: pa.Array) -> DistinctWords:
        """Apply the model's normalization and split texts before each run of spaces."""
        data, offsets = flatten_text_bytes(self._normalized(texts))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        symbols, symbol_offsets = self._symbols(words.dictionary)
        padded_offsets = symbol_offsets + np.arange(len(symbol_offsets))
        return DistinctWords(
            symbols=np.insert(symbols, symbol_offsets[:-1], 0),
            starts=padded_offsets[:-1],
            ends=padded_offsets[1:] - 1,
            occurrences=words.indices.to_numpy(),
            text_offsets=np.searchsorted(word_offsets, offsets),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            normalized = [
                self.normalizer.normalize(text).encode() for text in texts.to_pylist()
            ]
        else:
            prefix = b" " if self.adds_space else b""
            normalized = [
                text and prefix + text
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        return pa.array(
            [text.replace(SPACE_MARK.encode(), b" ") for text in normalized],
            pa.binary(),
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as symbols. Unknown characters use byte fallback, or else one id per run."""
        data, offsets = flatten_text_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = data & 0xC0 != 0x80
        symbols = self.character_ids()[code_points][np.cumsum(is_char_start) - 1]
        is_unknown = symbols == self.unknown_id
        if len(self.byte_ids):
            symbols[is_unknown] = self.byte_ids[data[is_unknown]]
            keep_mask = is_char_start | is_unknown
        else:
            keep_mask = is_char_start & ~(is_unknown & np.roll(is_unknown, 1))
            keep_mask[offsets[:-1]] = True
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read a model file. The result is shipped with the job, so executors don't need the file."""
    model = ModelProto.FromString(Path(model_path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec

    def get_pieces(piece_type: int) -> dict[str, int]:
        return {
            entry.piece: i
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_type
        }

    ids = {
        text.replace(SPACE_MARK, " "): i
        for text, i in get_pieces(piece_types.NORMAL).items()
    }
    if (
        get_pieces(piece_types.USER_DEFINED)
        or get_pieces(piece_types.UNUSED)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "User-defined, unused and space-ended pieces aren't supported."
        )
    if any(re.search("[^ ] ", text) or not ids.keys() >= set(text) for text in ids):
        raise ValueError(
            "Pieces must stay within a word, and each character must be a piece."
        )
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return Vocabulary(
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        ids=ids,
        scores=np.array([entry.score for entry in model.pieces]),
        byte_ids=np.array(
            [i for _, i in sorted(get_pieces(piece_types.BYTE).items())], np.int32
        ),
        control_ids=frozenset(get_pieces(piece_types.CONTROL).values()),
        end_id=trainer_spec.eos_id,
        unknown_id=trainer_spec.unk_id,
        unknown_text=trainer_spec.unk_surface,
        adds_space=normalizer_spec.add_dummy_prefix,
        trims_spaces=normalizer_spec.remove_extra_whitespaces,
        normalizer=(
            SentencePieceProcessor(model_file=model_path) if needs_normalizer else None
        ),
    )
