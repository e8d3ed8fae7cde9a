"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards and builds a word-level suffix array for each shard.
Every suffix of every benchmark item is binary-searched in it for its longest exact match. If the
match is long enough, a range of the array gives all its occurrences. The corpus is never shuffled.

The benchmark is sent to the tasks in size-limited blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)
from wavetally.llm.frames import map_texts, row_key, sanitize_text, written
from wavetally.llm.suffix_array import SENTINEL, SuffixArray

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 1024 * 1024

# Words are split on every non-alphanumeric ASCII character.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTE_MASK = bytes(byte not in _SEPARATORS for byte in range(256))

_FINDINGS_SCHEMA = """
    n_words bigint, hit_words array<int>, item_ids array<string>,
    longest_match struct<length int, word int, item_id string, item_word int>
"""
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "word": pa.int32(),
        "item_id": pa.string(),
        "item_word": pa.int32(),
    }
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find where each row of ``docs`` (``doc_id``, ``text``) overlaps with a ``benchmark`` item.

    A *window* is ``window_words`` consecutive words of an item (``item_id``, ``text``), or the whole
    item if it is shorter. ASCII case and punctuation are ignored. The result has ``doc_id`` and:

    - ``n_words``;
    - ``hit_words``, the zero-based positions of all words covered by a matching window;
    - ``item_ids``, the distinct items with a matching window, as sorted strings;
    - ``longest_match``, the longest exact match that starts with a window: its ``length``, its
      first ``word``, and an ``item_id`` and ``item_word`` locating it in the benchmark. Ties go to
      the last match. Null if there is no match.

    Null and empty texts have no words, and long texts are never truncated. An item with a null id
    produces matches but isn't listed. Duplicate items count once; duplicate documents each get
    their own row. An empty benchmark produces no matches. Other columns are ignored.
    """
    search_cols = _build_search_columns(benchmark, window_words)
    key = row_key("doc_id", "text").alias("key")
    findings = docs.select("doc_id", key, F.array(next(search_cols)).alias("blocks"))
    extra_block_hits = [
        written(docs.select(key, search_col.alias("block")))
        .filter(_is_hit(F.col("block")))
        .distinct()
        for search_col in search_cols
    ]
    if extra_block_hits:
        hits = reduce(DataFrame.union, extra_block_hits)
        hits_by_key = hits.groupBy("key").agg(F.collect_list("block").alias("more"))
        blocks = F.concat("blocks", F.coalesce("more", F.array()))
        findings = findings.join(hits_by_key, "key", "left").withColumn(
            "blocks", blocks
        )

    def merge_block_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(f"blocks.{name}"))).alias(name)

    return findings.select(
        "doc_id",
        F.col("blocks")[0]["n_words"].alias("n_words"),
        merge_block_arrays("hit_words"),
        merge_block_arrays("item_ids"),
        F.array_max("blocks.longest_match").alias("longest_match"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, keeping all columns."""
    for block_index, search_col in enumerate(
        _build_search_columns(benchmark, window_words)
    ):
        docs = (written(docs) if block_index else docs).filter(~_is_hit(search_col))
    return docs


def _is_hit(findings: Column) -> Column:
    return findings["longest_match"].isNotNull()


def _build_search_columns(benchmark: DataFrame, window_words: int) -> Iterator[Column]:
    """Yield a column of per-document findings for each benchmark block (always at least one)."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        )
        searcher = BenchmarkBlock(block.toArrow(), window_words)
        yield map_texts(sanitize_text(), searcher.search_shard, _FINDINGS_SCHEMA)


class BenchmarkBlock:
    """A block of benchmark items encoded as one array of word ids, with a sentinel after each item."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, word_counts = _tokenize_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = words.unique()
        self._text, self._offsets = self._numbered(words, word_counts)

        self._starts = np.flatnonzero(self._text != SENTINEL)
        self._items = np.repeat(np.arange(len(word_counts)), word_counts)
        self._window_lengths = np.minimum(word_counts, window_words)[self._items]

    def search_shard(self, texts: pa.Array) -> pa.Array:
        """Return the contamination findings for each text in a shard."""
        words, word_counts = _tokenize_words(texts)
        word_ids, offsets = self._numbered(words, word_counts)
        shard = SuffixArray(word_ids)
        longest_lengths, _ = shard.longest_matches(self._text, self._starts)
        matched = np.flatnonzero(longest_lengths >= self._window_lengths)
        lengths = self._window_lengths[matched]
        row_ranges = shard.rows_of(self._text, self._starts[matched], lengths)

        # Deduplicate windows within and across items so that each is located only once.
        (first, end, lengths), window_ids = np.unique(
            [*row_ranges, lengths], axis=1, return_inverse=True
        )
        items_by_window = [set() for _ in lengths]
        for window, item_index in zip(
            window_ids.tolist(), self._items[matched].tolist()
        ):
            items_by_window[window].add(self._item_ids[item_index])
        hit_rows = concat_ranges(first, end - first)
        order = np.argsort(shard.suffixes[hit_rows])
        hit_rows = hit_rows[order]
        windows = np.repeat(np.arange(len(first)), end - first)[order]
        positions = shard.suffixes[hit_rows]
        match_lengths, block_positions = self._full_matches(shard, hit_rows)

        hit_words = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        matches = [None] * len(texts)
        for doc_index, (low, high) in enumerate(
            pairwise(np.searchsorted(positions, offsets))
        ):
            if low == high:
                continue
            starts, doc_windows = (
                positions[low:high] - offsets[doc_index],
                windows[low:high],
            )
            hit_words[doc_index] = _get_covered_positions(
                starts, starts + lengths[doc_windows]
            )
            item_ids[doc_index] = list(
                set().union(*(items_by_window[w] for w in np.unique(doc_windows)))
                - {None}
            )
            best = high - 1 - match_lengths[low:high][::-1].argmax()
            matches[doc_index] = (
                match_lengths[best],
                starts[best - low],
                *self._place(block_positions[best]),
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(word_counts),
                pa.array(hit_words, pa.list_(pa.int32())),
                pa.array(item_ids, pa.list_(pa.string())),
                pa.array(matches, _MATCH_TYPE),
            ],
            ["n_words", "hit_words", "item_ids", "longest_match"],
        )

    def _full_matches(
        self, shard: SuffixArray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's length and block position for each given suffix array row."""
        rows, inverse = np.unique(rows, return_inverse=True)
        starts = shard.suffixes[rows]
        match_lengths, block_positions = self._index.longest_matches(
            shard.text, starts, in_order=True
        )
        return match_lengths[inverse], block_positions[inverse]

    @cached_property
    def _index(self) -> SuffixArray:
        return SuffixArray(self._text)

    def _place(self, position: int) -> tuple[str | None, int]:
        item_index = np.searchsorted(self._offsets, position, "right") - 1
        return self._item_ids[item_index], position - self._offsets[item_index]

    def _numbered(
        self, words: pa.Array, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and text offsets. Out-of-vocabulary words can't match, so they become sentinels."""
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        offsets = sizes_to_offsets(word_counts)
        return np.insert(word_ids, offsets, SENTINEL), offsets + np.arange(
            1, len(offsets) + 1
        )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and the word count of each text."""
    data, offsets = flatten_text_bytes(texts)
    padded = np.insert(data, offsets, ord(" ")).tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(padded.translate(_WORD_BYTE_MASK), bool))
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    words = to_binary_array(
        padded.translate(None, _SEPARATORS).lower(), sizes_to_offsets(ends - starts)
    )
    return words, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def _get_covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the positions covered by any span. ``starts`` must be sorted."""
    max_ends = np.maximum.accumulate(ends)
    clipped_starts = np.maximum(starts, np.append(0, max_ends[:-1]))
    return concat_ranges(clipped_starts, max_ends - clipped_starts).astype(np.int32)
