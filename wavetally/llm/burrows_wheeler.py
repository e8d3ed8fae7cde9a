"""Compute the longest common prefix (LCP) array from a shard's Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform", 2013, with LCP values capped at a threshold. It operates on the
run-length encoded BWT, which has long runs for repetitive text.
"""

import numpy as np

from wavetally.llm.arrays import sizes_to_offsets, concat_ranges, mark_run_starts
from wavetally.llm.suffix_array import SENTINEL, sort_suffixes


def mark_repeat_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` symbols starts."""
    suffixes = sort_suffixes(text, depth=length)
    matches_previous = compute_lcp_array(text[suffixes - 1], length) == length
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffixes] = matches_previous[:-1] | matches_previous[1:]
    return is_repeated


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each row's LCP length with the previous row, capped at ``max_lcp``, plus a final 0.

    Rows with a common prefix form an interval. Each level of a breadth-first search prepends one
    symbol to the prefixes. If an interval for a prefix of ``n + 1`` symbols is the first to end at
    a boundary, the LCP at that boundary is exactly ``n``; only these intervals are extended
    further. Boundaries not reached by the last level keep the value ``max_lcp``.
    """
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    # Start with one interval per sentinel occurrence, and one per distinct non-sentinel symbol.
    symbol_counts = np.bincount(bwt)
    bounds = np.union1d(
        np.arange(symbol_counts[SENTINEL]), sizes_to_offsets(symbol_counts)
    )
    lcp[bounds] = 0
    starts, ends = bounds[:-1], bounds[1:]
    for level in range(1, max_lcp):
        starts, ends = run_length_bwt.extend_backwards(starts, ends)
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp


class _RunLengthBWT:
    """A run-length encoded BWT. The LF mapping sends each run to consecutive rows."""

    def __init__(self, bwt: np.ndarray) -> None:
        is_run_start = mark_run_starts(bwt)
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._starts = np.flatnonzero(is_run_start)
        self._ends = np.append(self._starts[1:], len(bwt))
        symbols = bwt[self._starts]
        order = np.argsort(symbols, kind="stable")
        # LF mapping: the offset from a row to the row of the suffix that starts one symbol earlier.
        self._shift = np.empty_like(self._starts)
        self._shift[order] = sizes_to_offsets((self._ends - self._starts)[order])[:-1]
        self._shift -= self._starts

        # Previous and next occurrence of each run's symbol. Sentinels count as present everywhere.
        is_sentinel = symbols == SENTINEL
        self._seen_until = np.where(is_sentinel, len(bwt), 0)
        self._seen_again = np.where(is_sentinel, 0, len(bwt))
        is_same_symbol = (symbols[order[1:]] == symbols[order[:-1]]) & ~is_sentinel[
            order[1:]
        ]
        prev_runs = order[:-1][is_same_symbol]
        next_runs = order[1:][is_same_symbol]
        self._seen_until[next_runs] = self._ends[prev_runs]
        self._seen_again[prev_runs] = self._starts[next_runs]

    def extend_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals by backward search, giving one per distinct preceding symbol."""
        first_runs = self._run_of[starts]
        run_counts = self._run_of[ends - 1] - first_runs + 1
        runs = concat_ranges(first_runs, run_counts)
        starts = np.repeat(starts, run_counts)
        ends = np.repeat(ends, run_counts)
        # A symbol's first and last runs in an interval give the start and end of its new interval.
        first_indices = np.flatnonzero(self._seen_until[runs] <= starts)
        last_indices = np.flatnonzero(self._seen_again[runs] >= ends)
        starts = np.maximum(starts[first_indices], self._starts[runs[first_indices]])
        starts += self._shift[runs[first_indices]]
        ends = (
            np.minimum(ends[last_indices], self._ends[runs[last_indices]])
            + self._shift[runs[last_indices]]
        )
        # The new intervals are also disjoint, so sorting starts and ends separately pairs them up.
        return np.sort(starts.astype(np.int32)), np.sort(ends.astype(np.int32))
