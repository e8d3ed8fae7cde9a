"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` differ by at
most one bit in some segment, so they share a *variant*: that segment with one wildcard bit.

Variants are indexed per distinct segment value rather than per document. At most two values share
a variant, so their equi-join has no hot keys, regardless of the number of duplicates.

Fingerprints that share a value or variant form a *bucket*. They have the same ``value`` under a
``mask`` and are split into two sides by the wildcard ``bit`` (0 if there is none). Oversized
buckets are split on their remaining bits until all are small. Verification emits only a spanning
forest.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.arrays import batch_by_size, concat_ranges
from wavetally.llm.frames import map_texts, row_key, sanitize_text, written
from wavetally.operators.components import (
    connected_components,
    in_memory_solver,
    relabel,
)
from wavetally.operators.joins import join_many_to_one
from wavetally.session import shuffle_partitions

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SUPPORTED_DISTANCE = 9
BUCKET_FINGERPRINTS = 2 ** (MAX_SUPPORTED_DISTANCE + 1)
COMPARISON_BATCH_SIZE = 2**19
VOTE_BATCH_SIZE = 2**15

_SEGMENT_KEY = ["mask", "value"]
_BUCKET_KEY = [*_SEGMENT_KEY, "bit"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 hash (seed 42) of more than half the shingles, so ties give 0. A text with too few words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _simhash(raw.lower().split(), shingle_words) for raw in encoded_texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, fingerprint_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved, and a shared id does not connect documents. Other columns
    are ignored.
    """
    groups = _with_group_representative(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a text digest.
    """
    groups = _with_group_representative(docs, shingle_words, max_distance)
    retained_keys = written(
        groups.filter(F.col("key") == F.col("first.key")).select("key")
    )
    # Exact duplicates are dropped before the shuffle, and the join reuses its partitioning.
    rows = docs.select(
        row_key("doc_id", "text").alias("key"), F.struct("*").alias("row")
    )
    return (
        rows.dropDuplicates(["key"])
        .join(retained_keys.distinct(), "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints as all close pairs would."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits."
        )
    members = _split_oversized_buckets(
        _candidates(fingerprints, max_distance // 2 + 1), max_distance
    )
    solve_components = in_memory_solver()

    def collect_side(bit_value: Column | int) -> Column:
        return F.collect_set(
            F.when(_masked_fingerprint(F.col("bit")) == bit_value, F.col("fingerprint"))
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _find_close_pairs(batch["zeros"], batch["ones"], max_distance):
                nodes, roots = solve_components(a, b)
                yield pa.record_batch(
                    {"a": roots[nodes != roots], "b": nodes[nodes != roots]}
                )

    # Buckets cost more to process than their size suggests, so prevent partition coalescing.
    partitioned = members.repartition(
        shuffle_partitions(members.sparkSession), *_BUCKET_KEY
    )
    buckets = partitioned.groupBy(*_BUCKET_KEY).agg(
        collect_side(0).alias("zeros"), collect_side(F.col("bit")).alias("ones")
    )
    return (
        buckets.select("zeros", "ones")
        .mapInArrow(verify_candidates, "a bigint, b bigint")
        .distinct()
    )


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and group representative ``first``."""
    simhash = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    rows = written(
        docs.select("doc_id", row_key("doc_id", "text").alias("key"), simhash)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_fingerprints = written(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = link_fingerprints(distinct_fingerprints, max_distance)
    labels = written(connected_components(edges.withColumn("group", F.lit(0))))
    nodes = distinct_fingerprints.withColumn("component", F.col("fingerprint"))
    nodes = written(relabel(nodes, "component", labels, "fingerprint"))
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    representatives = join_many_to_one(
        nodes.drop("first"), representatives, ["component"], "fingerprint"
    )
    return join_many_to_one(
        rows, representatives.drop("component"), ["fingerprint"], "key"
    )


def _candidates(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Assign each ``fingerprint`` to a bucket for every value or variant it shares with another."""
    bounds = [BITS * segment // num_segments for segment in range(num_segments + 1)]
    masks = [
        F.expr(f"(-1L >>> {BITS - high + low}) << {low}")
        for low, high in pairwise(bounds)
    ]
    mask, value, bit = map(F.col, _BUCKET_KEY)
    segments = fingerprints.select(
        "fingerprint", F.explode(F.array(*masks)).alias("mask")
    )
    segments = segments.withColumn("value", _masked_fingerprint(mask))
    value_counts = written(segments.groupBy(*_SEGMENT_KEY).count())

    variants = value_counts.select(
        *_SEGMENT_KEY, F.explode(_bits()).alias("bit")
    ).filter("mask & bit <> 0")
    zeros = variants.filter("value & bit = 0")
    ones = variants.filter("value & bit <> 0").withColumn(
        "value", value.bitwiseXOR(bit)
    )
    matches = zeros.join(ones.hint("shuffle_hash"), _BUCKET_KEY)

    neighbours = matches.withColumn(
        "value", F.explode(F.array(value, value.bitwiseOR(bit)))
    )
    shared_values = value_counts.filter("count > 1").select(
        *_SEGMENT_KEY, F.lit(0).alias("bit")
    )
    wildcard_bits = (
        neighbours.union(shared_values)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.collect_list(bit).alias("bits"))
    )
    segments = join_many_to_one(
        segments, written(wildcard_bits), _SEGMENT_KEY, "fingerprint"
    )
    return _rebucket(
        segments.withColumn("bit", F.explode("bits")), mask.bitwiseXOR(bit)
    )


def _split_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized buckets into small ones that together cover all their close pairs.

    A bucket's varying bits are divided into one more block than a close pair can differ in. By the
    pigeonhole principle, such a pair matches on some block, so each block extends the mask in turn.
    """
    # Above this size, a bucket has enough varying bits that no block is empty.
    is_oversized = F.col("count") > max(BUCKET_FINGERPRINTS, 2 ** (max_distance + 1))
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    block_masks = _split_masks(F.col("varying"), F.col("bit"), max_distance).alias(
        "pieces"
    )
    small_buckets = []
    while True:
        members = written(members)
        bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("count"), varying_bits
        )
        oversized = written(
            bucket_stats.filter(is_oversized).select(*_BUCKET_KEY, block_masks)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, small_buckets, members)
        joined = join_many_to_one(
            members, oversized, _BUCKET_KEY, "fingerprint", "left"
        )
        small_buckets.append(joined.filter("pieces is null").drop("pieces"))
        exploded = joined.withColumn("piece", F.explode("pieces"))
        members = _rebucket(
            exploded, F.col("mask").bitwiseOR(F.col("piece"))
        ).distinct()


def _split_masks(varying_bits: Column, wildcard: Column, max_distance: int) -> Column:
    """Return the masks for splitting an oversized bucket, or no masks if one side is empty."""
    free_bits = F.filter(
        _bits(), lambda bit: (varying_bits.bitwiseAND(bit) != 0) & (bit != wildcard)
    )
    num_blocks = max_distance + 1 - F.bit_count(wildcard)

    def build_block_mask(block_index: Column) -> Column:
        return _combine_bits(
            F.filter(free_bits, lambda _, index: index % num_blocks == block_index)
        )

    block_masks = F.transform(F.sequence(F.lit(0), num_blocks - 1), build_block_mask)
    return F.when(varying_bits.bitwiseAND(wildcard) == wildcard, block_masks).otherwise(
        F.array()
    )


def _rebucket(members: DataFrame, mask: Column) -> DataFrame:
    return members.select(
        "fingerprint",
        mask.alias("mask"),
        _masked_fingerprint(mask).alias("value"),
        "bit",
    )


def _masked_fingerprint(mask: Column) -> Column:
    return F.col("fingerprint").bitwiseAND(mask)


def _bits() -> Column:
    """Return an array of all single-bit masks, least significant first."""
    return F.expr(
        f"array({', '.join(f'shiftleft(1L, {shift})' for shift in range(BITS))})"
    )


def _combine_bits(bits: Column) -> Column:
    return F.aggregate(
        bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
    )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each bucket's two sides in bounded batches, yielding pairs within the distance."""
    (left_starts, left_sizes), (right_starts, right_sizes) = (
        (offsets[:-1], np.diff(offsets))
        for offsets in (
            side.offsets.to_numpy().astype(np.int64) for side in (left, right)
        )
    )
    for rows in batch_by_size(left_sizes * right_sizes, COMPARISON_BATCH_SIZE):
        candidate_counts = np.repeat(right_sizes[rows], left_sizes[rows])
        a = np.repeat(
            left.values.to_numpy()[concat_ranges(left_starts[rows], left_sizes[rows])],
            candidate_counts,
        )
        candidate_starts = np.repeat(right_starts[rows], left_sizes[rows])
        b = right.values.to_numpy()[concat_ranges(candidate_starts, candidate_counts)]
        is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield a[is_close], b[is_close]
