"""Exact substring deduplication: remove every long passage that is repeated in the corpus.

A *window* is a substring of the minimum length. Repeated windows are found using the Burrows-Wheeler
transform of size-bounded shards, so Spark's job is to co-locate all equal windows in one shard:

1. Count the anchors of all windows, and filter out windows whose anchor is unique.
2. Assign each remaining anchor a *route* (a partition key), and split texts into *chunks* of windows
   that share a route. A rare anchor is routed by the location of one of its occurrences, so a
   duplicated passage is shuffled in long chunks. A frequent anchor is its own route.
3. Deduplicate the chunks, pack whole routes into shards, and search each shard.
4. Handle skewed routes that are too large for a shard, such as a boilerplate phrase in many
   contexts, by recursing on their chunks with whole windows as anchors. Each route then has only a
   few distinct windows, so it deduplicates to a few chunks however often those windows occur.

Hashes only determine how windows are partitioned. Equality is checked on their bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.anchors import MAX_WINDOW, find_anchor_runs
from wavetally.llm.arrays import batch_by_size, mark_run_starts, flatten_text_bytes
from wavetally.llm.burrows_wheeler import mark_repeat_starts
from wavetally.llm.frames import let, row_key, short_digest, sanitize_text, written
from wavetally.llm.suffix_array import SENTINEL
from wavetally.operators.joins import join_many_to_one
from wavetally.session import shuffle_partitions

MIN_BYTES = 200
# A shard uses about 100 bytes of memory per byte of text.
SHARD_BYTES = 256 * 1024
HEAVY_ROUTE_BYTES = 1024 * 1024
PIECE_WINDOWS = 2048
MAX_RARE_ANCHOR_COUNT = 16
WINDOWS_PER_SPLIT_ROUTE = 64


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove from each ``text`` every ``min_bytes``-byte substring that is repeated in the corpus.

    Repeats may be in the same text and may overlap, but no substring spans two rows. All
    occurrences are removed, so no tie-breaking is needed. Two columns are added or replaced:
    ``removed``, the maximal spans of removed UTF-8 bytes (``start`` and exclusive ``end``), and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a character.

    Null texts are treated as empty, short texts are left intact, and long texts are searched in
    full. Duplicate rows are preserved and count as repeats of each other. ``doc_id`` may be null or
    non-unique. Other columns pass through.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"The minimum length must be from 1 to {MAX_WINDOW} bytes.")
    key = row_key("doc_id", "text").alias("key")
    data = sanitize_text().cast("binary")
    texts = docs.select(key, data.alias("data"))
    windows = _find_repeated_windows(
        texts, min_bytes, anchor_length=(min_bytes + 1) // 2
    )
    span = F.struct(
        F.col("first").alias("start"), (F.col("end") + min_bytes - 1).alias("end")
    )
    merged = let(F.sort_array(F.collect_set(span)), _merge_spans)
    spans = windows.groupBy("key").agg(merged.alias("spans"))

    joined = docs.select(key, F.struct("*").alias("row")).join(
        written(spans), "key", "left"
    )
    removed = F.coalesce("spans", F.array())
    remaining = let(
        sanitize_text("row.text").cast("binary"),
        lambda data: _remove_spans(data, removed),
    )
    row = F.col("row").withField("removed", removed).withField("kept", remaining)
    return joined.select(row.alias("row")).select("row.*")


def _find_repeated_windows(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return the ranges (``first``, ``end``) of repeated windows in texts (``key``, ``data``)."""
    chunks = written(_build_chunks(texts, window_size, anchor_length))
    distinct_chunks = written(
        chunks.groupBy("route", "data")
        .agg(F.count("*").alias("copies"))
        .withColumns({"piece": short_digest(F.col("data")), "bytes": F.length("data")})
    )
    skewed_routes = None
    if anchor_length < window_size:
        sizes = distinct_chunks.groupBy("route").agg(F.sum("bytes").alias("weight"))
        skewed_routes = written(
            sizes.filter(F.col("weight") > HEAVY_ROUTE_BYTES).select("route")
        )

    if skewed_routes is None or skewed_routes.isEmpty():
        matches = _search_shards(distinct_chunks, window_size)
    else:
        regular_chunks, skewed_chunks = (
            join_many_to_one(distinct_chunks, skewed_routes, ["route"], "piece", how)
            for how in ("left_anti", "left_semi")
        )
        # Two copies of a chunk are enough to detect it as a duplicate.
        copies = F.explode(
            F.array_repeat("data", F.least("copies", F.lit(2)).cast("int"))
        )
        corpus = skewed_chunks.select(F.col("piece").alias("key"), copies.alias("data"))
        skewed_matches = _find_repeated_windows(
            corpus, window_size, window_size
        ).withColumnRenamed("key", "piece")
        matches = _search_shards(regular_chunks, window_size).unionByName(
            skewed_matches
        )

    ranges = F.collect_set(F.struct("first", "end")).alias("ranges")
    chunk_ranges = written(matches.groupBy("piece").agg(ranges))
    joined = join_many_to_one(
        chunks.select("key", "offset", "piece"), chunk_ranges, ["piece"], "key"
    )
    return joined.select("key", "offset", F.inline("ranges")).selectExpr(
        "key", "`offset` + first as first", "`offset` + `end` as `end`"
    )


def _build_chunks(texts: DataFrame, window_size: int, anchor_length: int) -> DataFrame:
    """Return each chunk's ``data``, ``route``, ``piece`` digest, source ``key`` and ``offset``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_size(
                pc.binary_length(batch["data"]).to_numpy(), 2 * SHARD_BYTES
            ):
                runs = find_anchor_runs(batch["data"][rows], window_size, anchor_length)
                yield pa.record_batch(
                    {"key": batch["key"][rows].take(runs.pop("text"))} | runs
                )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_size(
                pc.binary_length(batch["data"]).to_numpy(), 2 * SHARD_BYTES
            ):
                yield _split_into_chunks(batch[rows], window_size)

    schema = "key binary, first int, `end` int, anchor bigint, uses bigint"
    runs = written(texts.mapInArrow(find_anchors, schema))
    if anchor_length < window_size:
        is_rare = F.col("uses") <= MAX_RARE_ANCHOR_COUNT
        bucket_size = PIECE_WINDOWS
        route = F.when(is_rare, F.col("place")).otherwise(F.col("anchor"))
    else:
        route = F.col("place")
        bucket_size = WINDOWS_PER_SPLIT_ROUTE
    # Locations sort by text first, so all anchors of a duplicated passage pick the same occurrence.
    location = F.xxhash64("key").bitwiseXOR(F.floor(F.col("first") / bucket_size))
    stats = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min(location).alias("place")
    )
    routes = written(stats.filter("uses > 1").select("anchor", route.alias("route")))

    routed = join_many_to_one(
        runs.drop("uses"), routes.hint("shuffle_hash"), ["anchor"], "key"
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "end", "route")))
    runs_by_key = written(routed.groupBy("key").agg(sorted_runs.alias("runs")))
    schema = "key binary, `offset` int, route bigint, data binary"
    chunks = texts.join(runs_by_key, "key").mapInArrow(split_texts, schema)
    return chunks.withColumn("piece", short_digest(F.col("data")))


def _split_into_chunks(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Merge adjacent runs with the same route and extract their bytes. Chunks share no windows."""
    row_ids = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["runs"]))
    starts, ends, routes = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    is_start = (
        mark_run_starts(row_ids)
        | mark_run_starts(routes)
        | (starts != np.roll(ends, 1))
    )
    merged_runs = np.stack(
        [
            row_ids[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
            routes[is_start],
        ],
        1,
    )
    keys = batch["key"].to_pylist()
    data = batch["data"].to_pylist()
    chunks = [
        (
            keys[i],
            start,
            route,
            data[i][start : min(start + PIECE_WINDOWS, end) + window_size - 1],
        )
        for i, run_start, end, route in merged_runs.tolist()
        for start in range(run_start, end, PIECE_WINDOWS)
    ]
    fields = {
        "key": pa.binary(),
        "offset": pa.int32(),
        "route": pa.int64(),
        "data": pa.binary(),
    }
    return pa.record_batch([list(column) for column in zip(*chunks)], pa.schema(fields))


def _search_shards(chunks: DataFrame, window_size: int) -> DataFrame:
    """Return the ranges of repeated windows in each distinct chunk. Routes must not be skewed."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch_by_size(batch["weight"].to_numpy(), SHARD_BYTES):
                yield _search_shard(
                    *batch["pieces"][shard].flatten().flatten(), window_size
                )

    partitioned = chunks.repartition(shuffle_partitions(chunks.sparkSession), "route")
    route_chunks = F.collect_list(F.struct("piece", "data", "copies")).alias("pieces")
    routes = partitioned.groupBy("route").agg(
        F.sum("bytes").alias("weight"), route_chunks
    )
    return routes.mapInArrow(search_batches, "piece binary, first int, `end` int")


def _search_shard(
    chunk_ids: pa.Array, texts: pa.Array, copy_counts: pa.Array, window_size: int
) -> pa.RecordBatch:
    data, offsets = flatten_text_bytes(texts)
    # UTF-8 never contains the byte 255, so adding 1 frees up 0 for the sentinel.
    is_repeated = mark_repeat_starts(
        np.insert(data + 1, offsets[1:], SENTINEL), window_size
    )
    chunk_starts = offsets + np.arange(len(offsets))
    # Each suffix of a deduplicated chunk represents several identical rows of the transform.
    for chunk_index in np.flatnonzero(copy_counts.to_numpy() > 1):
        is_repeated[
            chunk_starts[chunk_index] : chunk_starts[chunk_index + 1] - window_size
        ] = True

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    chunk_index = np.searchsorted(chunk_starts, starts, "right") - 1
    return pa.record_batch(
        {
            "piece": chunk_ids.take(chunk_index),
            "first": (starts - chunk_starts[chunk_index]).astype(np.int32),
            "end": (ends - chunk_starts[chunk_index]).astype(np.int32),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    starts = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))[
        "start"
    ]
    ends = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))["end"]
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` that fall outside ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
