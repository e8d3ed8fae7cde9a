"""A vectorized Aho-Corasick automaton that scans many words at once.

It drives a dynamic program over word prefixes: for each prefix, shortest first, it reports the
vocabulary pieces that end there.
"""

from typing import Protocol

import numpy as np

from wavetally.llm.arrays import factorize
from wavetally.llm.vocabulary import DistinctWords

NO_PIECE = -1
# Below this many unfinished words, a vectorized step is slower than a plain loop.
MIN_VECTORIZED_BATCH_SIZE = 32


class PrefixTable(Protocol):
    """A dynamic programming table indexed by the position of each prefix's last symbol."""

    def solve_many(self, ends: np.ndarray, pieces: np.ndarray) -> None:
        """Compute entries for prefixes of different words, given the longest piece ending each."""

    def solve_one(self, end: int, piece: int) -> None:
        """Compute the entry for a single prefix, given the longest piece ending it."""

    def copy(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Copy computed entries to identical prefixes of other words."""


class Automaton:
    """Finds the longest piece ending at each position; ``shorter`` links to the shorter matches."""

    def __init__(self, piece_ids: dict[tuple[int, ...], int], size: int) -> None:
        self.lengths = np.zeros(size, np.int64)
        self.shorter = np.full(size, NO_PIECE)
        self._size = size
        self._edges: dict[int, int] = {}

        prefixes = {
            symbols[:n] for symbols in piece_ids for n in range(len(symbols) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._fallback = np.zeros(len(states), np.int64)
        self._longest = np.full(len(states), NO_PIECE)
        for prefix, state in list(states.items())[1:]:
            parent, symbol = states[prefix[:-1]], prefix[-1]
            if parent:
                self._fallback[state] = self._step_one(
                    self._fallback.item(parent), symbol
                )
            self._edges[parent * size + symbol] = state
            self._longest[state] = self._longest[self._fallback[state]]
            if (piece := piece_ids.get(prefix)) is not None:
                self.lengths[piece], self.shorter[piece] = (
                    len(prefix),
                    self._longest[state],
                )
                self._longest[state] = piece
        self._edge_keys, self._edge_states = np.array(
            sorted(self._edges.items())
        ).T.copy()

    def fill(self, table: PrefixTable, words: DistinctWords) -> None:
        """Populate ``table`` for every prefix of every word, computing shared prefixes once."""
        positions, ends = words.starts, words.ends
        prefix_ids = np.zeros(len(positions), np.int64)
        states = np.zeros(1, np.int64)
        while len(positions) >= MIN_VECTORIZED_BATCH_SIZE:
            positions = positions + 1
            unique_keys, prefix_ids = factorize(
                prefix_ids * self._size + words.symbols[positions]
            )
            representatives = np.empty(len(unique_keys), np.int64)
            representatives[prefix_ids] = positions
            states = self._step_many(
                states[unique_keys // self._size], words.symbols[representatives]
            )
            table.solve_many(representatives, self._longest[states])
            table.copy(representatives[prefix_ids], positions)
            unfinished = np.flatnonzero(positions < ends)
            positions = positions[unfinished]
            ends = ends[unfinished]
            prefix_ids = prefix_ids[unfinished]

        for last_position, end, state in zip(
            positions.tolist(), ends.tolist(), states[prefix_ids].tolist()
        ):
            for position in range(last_position + 1, end + 1):
                state = self._step_one(state, words.symbols.item(position))
                table.solve_one(position, self._longest.item(state))

    def _step_one(self, state: int, symbol: int) -> int:
        # The loop terminates because every symbol is a piece, so the root has an edge for it.
        while (next_state := self._edges.get(state * self._size + symbol)) is None:
            state = self._fallback.item(state)
        return next_state

    def _step_many(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys, inverse_indices = factorize(states * self._size + symbols)
        next_states = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            edge_indices = np.searchsorted(self._edge_keys[:-1], keys)
            next_states[pending] = self._edge_states[edge_indices]
            is_unmatched = self._edge_keys[edge_indices] != keys
            states, symbols = np.divmod(keys[is_unmatched], self._size)
            keys = self._fallback[states] * self._size + symbols
            pending = pending[is_unmatched]
        return next_states[inverse_indices]
