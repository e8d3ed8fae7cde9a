"""Select a content-defined substring (an anchor) to fingerprint each sliding window of a text.

Equal windows have equal anchors, and adjacent windows usually share one (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). A window whose anchor occurs once in the corpus can't be a duplicate.
"""

import numpy as np
import pyarrow as pa

from wavetally.llm.arrays import mark_run_starts, flatten_text_bytes

# Process windows in tiles small enough to fit in the CPU cache and use 16-bit positions.
TILE_SIZE = 2**16
MAX_WINDOW = TILE_SIZE // 2
# The 64-bit golden ratio, an odd multiplier with good bit mixing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def find_anchor_runs(
    texts: pa.Array, window_size: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Group the consecutive windows of each text into runs that share an anchor.

    Each run has its ``text`` index, its window offsets from ``first`` to ``end`` (exclusive), its
    ``anchor`` hash, and the number of positions at which that anchor was selected (``uses``).
    """
    data, offsets = flatten_text_bytes(texts)
    change_points, anchor_positions, anchors = (
        [np.empty(0, np.int64)] for _ in range(3)
    )
    for tile_start in range(
        0, len(data) - window_size + 1, TILE_SIZE - window_size + 1
    ):
        hashes = _compute_window_hashes(
            data[tile_start : tile_start + TILE_SIZE], anchor_length
        )
        min_positions = _sliding_argmin(hashes, window_size - anchor_length + 1)
        run_starts = np.flatnonzero(mark_run_starts(min_positions))
        change_points.append(tile_start + run_starts)
        anchor_positions.append(tile_start + min_positions[run_starts].astype(np.int64))
        anchors.append(hashes[min_positions[run_starts]].view(np.int64))
    is_new_position = mark_run_starts(np.concatenate(anchor_positions))
    change_points = np.concatenate(change_points)[is_new_position]
    anchors = np.concatenate(anchors)[is_new_position]

    # The texts were processed as one buffer, so drop the windows that cross a text boundary.
    window_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([change_points, offsets, window_limits]))
    split_points = split_points[mark_run_starts(split_points)]
    text_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_limits[text_indices]
    text_indices = text_indices[in_bounds]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    run_bounds = np.append(
        np.flatnonzero(mark_run_starts(text_indices) | mark_run_starts(anchors)),
        len(text_indices),
    )
    first_indices = run_bounds[:-1]
    last_indices = run_bounds[1:] - 1
    return {
        "text": text_indices[first_indices],
        "first": (starts - offsets[text_indices])[first_indices].astype(np.int32),
        "end": (ends - offsets[text_indices])[last_indices].astype(np.int32),
        "anchor": anchors[first_indices],
        "uses": np.diff(run_bounds),
    }


def _compute_window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each position, using prefix doubling."""
    hashed_length = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - hashed_length + 1, "<u8", padded, strides=1)
    hashes = (words & np.uint64(256**hashed_length - 1)) * np.uint64(_GOLDEN_RATIO_64)
    hashes ^= hashes >> np.uint64(32)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (
            hashes[:-step] * np.uint64(_GOLDEN_RATIO_64 + 2 * hashed_length)
            + hashes[step:]
        )
        hashed_length += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum hash, comparing the top 16 bits."""
    keys = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype="u4"
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys.astype(np.uint16)
