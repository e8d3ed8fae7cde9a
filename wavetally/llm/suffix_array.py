"""Suffix arrays over one shard of a corpus.

A shard is an array of non-negative symbols terminated by ``SENTINEL``. A sentinel never matches any
symbol, including another sentinel, so matches cannot span one.
"""

import math

import numpy as np

from wavetally.llm.arrays import mark_run_starts

SENTINEL = 0
# Maximum number of symbol pairs held in memory per comparison step.
COMPARISON_BATCH_SIZE = 2**20
# Sampling interval for the first search pass over a large set of sorted suffixes.
STRIDE = 64


def sort_suffixes(text: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` symbols.

    Sentinels sort first, by position. Each prefix-doubling round re-sorts only the suffixes that
    are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    bits_per_symbol = max(1, int(text.max()).bit_length())
    sorted_depth = 63 // bits_per_symbol
    sentinels = np.flatnonzero(text == SENTINEL)
    positions = np.flatnonzero(text != SENTINEL)
    keys = np.zeros(len(positions), np.int64)
    symbols = text[positions]
    for offset in range(sorted_depth):
        symbols = text.take(positions + offset, mode="clip") * (symbols != SENTINEL)
        keys <<= bits_per_symbol
        keys |= symbols

    suffixes = np.empty(len(text), np.int64)
    rank = np.empty(len(text), np.int64)
    suffixes[: len(sentinels)], rank[sentinels] = sentinels, np.arange(len(sentinels))
    slots = np.arange(len(sentinels), len(text))
    sort_order = np.argsort(keys, kind="stable")
    is_group_start = mark_run_starts(keys[sort_order]) | (
        symbols[sort_order] == SENTINEL
    )
    while True:
        suffixes[slots] = positions = positions[sort_order]
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied) or sorted_depth >= depth:
            return suffixes
        rank[positions] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        slots, positions = slots[tied], positions[tied]
        keys = group_ranks[tied] * len(text) + rank[positions + sorted_depth]
        sort_order = np.argsort(keys, kind="stable")
        is_group_start = mark_run_starts(keys[sort_order])
        sorted_depth *= 2


class SuffixArray:
    """A suffix array with vectorized binary search for suffixes of another text, the *query*."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.suffixes = sort_suffixes(text)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, in_order: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and one matching text position for each query start.

        Set ``in_order`` if ``starts`` is sorted by suffix; repetitive queries then need far fewer
        searches.
        """
        index, low_lcp, high_lcp = self._places(query, starts, in_order)
        return np.maximum(low_lcp, high_lcp), self.suffixes.take(
            index - (low_lcp > high_lcp), mode="clip"
        )

    def rows_of(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``suffixes`` containing all occurrences of each query substring."""
        lower, upper = (
            self._search(query, starts, lengths, upper_bound)[0]
            for upper_bound in (False, True)
        )
        return lower, upper

    def _places(
        self, query: np.ndarray, starts: np.ndarray, in_order: bool
    ) -> np.ndarray:
        """Run ``_search`` on full suffixes, reusing results between sorted samples that agree."""
        if not in_order or len(starts) <= STRIDE**2:
            return np.stack(
                self._search(query, starts, np.full(len(starts), len(query)), False)
            )
        sample_results = self._places(
            query, np.append(starts[::STRIDE], starts[-1]), in_order=True
        )
        sample_indices = np.arange(len(starts)) // STRIDE
        results = sample_results[:, sample_indices]
        unresolved = (results != sample_results[:, sample_indices + 1]).any(axis=0)
        results[:, unresolved] = self._places(query, starts[unresolved], in_order=False)
        return results

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        upper_bound: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each substring's insertion index and LCP lengths with the suffixes either side."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        low_lcp = np.zeros_like(low)
        high_lcp = np.zeros_like(low)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            text_pos = self.suffixes[mid]
            query_pos = starts[active]
            limit = limits[active]
            min_lcp = np.minimum(low_lcp[active], high_lcp[active])
            lcp = min_lcp + self._shared(
                text_pos + min_lcp, query, query_pos + min_lcp, limit - min_lcp
            )
            is_smaller = self.text[text_pos + lcp] < query[query_pos + lcp]
            go_right = np.where(lcp == limit, upper_bound, is_smaller)
            low[active[go_right]], low_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, low_lcp, high_lcp

    def _shared(
        self,
        text_starts: np.ndarray,
        query: np.ndarray,
        query_starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, up to ``limits``."""
        lengths = (
            (self.text[text_starts] == query[query_starts])
            & (query[query_starts] != SENTINEL)
        ).astype(np.int64)
        active, width = np.flatnonzero(lengths), 1
        while len(active):
            # Align steps to multiples of the width, so all comparisons within one long match
            # converge on the same position pair and are deduplicated from there on.
            offsets = lengths[active]
            pairs = (
                (text_starts[active] + offsets) * len(query)
                + query_starts[active]
                + offsets
            )
            pairs, inverse = np.unique(pairs, return_inverse=True)
            text_pos, query_pos = np.divmod(pairs, len(query))
            symbols = query.take(query_pos[:, None] + np.arange(width), mode="clip")
            is_equal = (
                self.text.take(text_pos[:, None] + np.arange(width), mode="clip")
                == symbols
            )
            run_lengths = np.logical_and.accumulate(
                is_equal & (symbols != SENTINEL), axis=1
            ).sum(axis=1)
            step = width - query_pos % width
            lengths[active] += np.minimum(run_lengths, step)[inverse]
            active = active[
                (run_lengths >= step)[inverse] & (lengths[active] < limits[active])
            ]
            if 2 * width * len(pairs) <= COMPARISON_BATCH_SIZE:
                width *= 2
        return np.minimum(lengths, limits)
