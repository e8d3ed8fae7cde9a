"""Match many search patterns against many rows using an inverted index instead of a cross join.

Small character classes in a pattern are expanded into *variants*, and a matching row must contain
a variant's literal text. Each variant therefore yields *anchors* (index keys) with one fragment per
column: the full text, its length, a prefix, a suffix or an inner substring. Rows are indexed by the
same kinds of fragment, and a pattern is evaluated only against rows that share a variant's most
selective anchor. Candidates are scanned in growing id ranges, stopping at the first match.

A fragment's *shape* is its position in the text: the offset and length passed to ``substr``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.patterns import (
    has_wildcards,
    extract_literals,
    matches,
    prepare,
    expand_variants,
)
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.numbering import number_within_groups
from wavetally.session import shuffle_partitions
from wavetally.storage.scratch import materialize

# Fragments are truncated to these lengths to limit the number of shapes in the index.
EDGE_LENGTHS = (24, 16, 12, 8, 6, 4, 3, 2, 1)
MIDDLE_LENGTHS = (8, 6, 4, 3, 2, 1)
# An anchor's rows are bucketed by id (``hand``) and its patterns are salted (``lane``). Both are
# part of the join key, so a frequent anchor doesn't skew either side of the join.
ROWS_PER_HAND = 64
PATTERNS_PER_LANE = 1_000
# Each pass multiplies the upper bound of the bucket range by this factor.
GROWTH_FACTOR = 8

_ANYWHERE = 0
_WHOLE_LENGTH = 2**31 - 1
# Sentinel shape length: the fragment is the text's character count rather than a substring.
_COUNTED = -1


def first_matches(
    patterns_df: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a lookup table that maps each pattern to the smallest ``id`` of a matching row.

    Both inputs and the result have the string ``columns``, and a row must match on all of them.
    Unmatched patterns are omitted, and a row with a null in any of the columns never matches.
    """
    rows = (
        rows.dropna(subset=list(columns)).groupBy(*columns).agg(F.min("id").alias("id"))
    )
    is_wildcard = reduce(or_, (has_wildcards(F.col(name)) for name in columns))
    wildcards_df = patterns_df.filter(is_wildcard).select(*columns).distinct()
    # A row without wildcard characters is already the lookup entry for its exact-match pattern.
    return rows.filter(~is_wildcard).unionByName(_search(wildcards_df, rows, columns))


def _search(
    patterns_df: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    anchors_df = materialize(_pattern_anchors(patterns_df, columns))
    keys_df = anchors_df.select("anchor").distinct()
    index_df = _index_rows(rows, anchors_df, columns)
    index_df = materialize(
        join_many_to_one(index_df, keys_df, ["anchor"], "id", "left_semi").distinct()
    )
    pending_df = materialize(_rarest_anchors(anchors_df, index_df))

    salt_counts_df = pending_df.groupBy("anchor").agg(
        F.ceil(F.count("*") / PATTERNS_PER_LANE).alias("lanes")
    )
    buckets_df = materialize(
        _bucket_postings(
            join_many_to_one(index_df, salt_counts_df, ["anchor"], "id"), columns
        )
    )
    pending_df = join_many_to_one(pending_df, salt_counts_df, ["anchor"], "pattern")

    all_match = reduce(
        and_, (matches(F.col(name), F.col(f"{name}_test")) for name in columns)
    )
    match_dfs, first, end = [], 0, 1
    while not match_dfs or not pending_df.isEmpty():
        matched_df = _candidates(pending_df, buckets_df, first, end, columns).filter(
            all_match
        )
        match_dfs.append(
            materialize(
                matched_df.groupBy("pattern", "anchor").agg(F.min("id").alias("id"))
            )
        )
        remaining_df = pending_df.filter(F.col("hands") > end)
        pending_df = remaining_df.join(
            match_dfs[-1], ["pattern", "anchor"], "left_anti"
        )
        first, end = end, end * GROWTH_FACTOR
    min_ids_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("pattern")
        .agg(F.min("id").alias("id"))
    )
    return min_ids_df.select("pattern.*", "id")


def _rarest_anchors(anchors_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each pattern variant's most selective ``anchor`` and its bucket count, ``hands``."""
    sizes_df = index_df.groupBy("anchor").agg(F.count("*").alias("size"))
    candidates_df = join_many_to_one(
        anchors_df, sizes_df, ["anchor"], "pattern", "left"
    ).fillna(0, ["size"])
    num_buckets = F.ceil(F.min("size") / ROWS_PER_HAND).alias("hands")
    rarest = F.min_by("anchor", "size").alias("anchor")
    # A variant cannot match if any of its anchors has no rows.
    selected_df = (
        candidates_df.groupBy("pattern", "variant")
        .agg(rarest, num_buckets)
        .filter("hands > 0")
    )
    return selected_df.drop("variant").distinct()


def _bucket_postings(index_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect each anchor's ``rows`` into buckets (``hand``). Bucket 0 has the smallest ids."""
    ranked_df = number_within_groups(index_df, "anchor", "id", "rank")
    bucket = F.floor((F.col("rank") - 1) / ROWS_PER_HAND).alias("hand")
    postings = F.collect_list(F.struct("id", *columns)).alias("rows")
    return ranked_df.groupBy("anchor", "lanes", bucket).agg(postings)


def _candidates(
    searching: DataFrame, hands: DataFrame, first: int, end: int, columns: Sequence[str]
) -> DataFrame:
    """Join each pattern to its anchor's rows in the bucket range ``[first, end)``."""
    join_keys = ["anchor", "hand", "lane"]
    num_salts = F.col("lanes")
    probes_df = (
        searching.withColumns(
            {f"{name}_test": prepare(F.col("pattern")[name]) for name in columns}
        )
        .withColumn("lane", F.pmod(F.xxhash64("pattern"), num_salts))
        .withColumn(
            "hand",
            F.explode(F.sequence(F.lit(first), F.least("hands", F.lit(end)) - 1)),
        )
        .repartition(shuffle_partitions(hands.sparkSession), *join_keys)
    )
    buckets_df = hands.filter(F.col("hand").between(first, end - 1))
    replicated_df = buckets_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("lanes")
    return probes_df.join(replicated_df.hint("shuffle_hash"), join_keys).select(
        "*", F.inline("rows")
    )


def _pattern_anchors(patterns_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every ``anchor`` for each ``pattern`` and ``variant``, with its fragment ``shapes``."""
    anchors_df = patterns_df.withColumn("pattern", F.struct(*columns))
    for name in columns:
        anchors_df = anchors_df.withColumn(
            name, F.explode(expand_variants(F.col(name)))
        )
    anchors_df = anchors_df.withColumn("variant", F.struct(*columns))
    for name in columns:
        anchors_df = anchors_df.withColumn("runs", extract_literals(F.col(name)))
        anchors_df = anchors_df.withColumn(
            name, F.explode(_variant_fragments(F.col(name), F.col("runs")))
        )
    shapes = F.struct(*(F.col(name)["shape"].alias(name) for name in columns))
    anchor = F.xxhash64(shapes, *(F.col(name)["text"] for name in columns))
    return anchors_df.select(
        "pattern", "variant", shapes.alias("shapes"), anchor.alias("anchor")
    )


def _index_rows(
    rows: DataFrame, anchors_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Index each row by every ``anchor`` it contains, limited to the few shapes in use."""
    shapes_json = anchors_df.agg(F.to_json(F.collect_set("shapes"))).first()[0]
    shapes_type = anchors_df.schema["shapes"].dataType.simpleString()
    shapes = F.from_json(F.lit(shapes_json), f"array<{shapes_type}>")
    index_df = rows.withColumn("shapes", F.explode(shapes))
    fragments = []
    for name in columns:
        shape = F.col("shapes")[name]
        all_offsets = F.sequence(
            F.lit(1), F.greatest(F.length(name) - shape.length + 1, F.lit(1))
        )
        offsets = F.when(shape.offset == _ANYWHERE, all_offsets).otherwise(
            F.array(shape.offset)
        )
        index_df = index_df.withColumn(f"{name}_offset", F.explode(offsets))
        substring = F.substr(name, f"{name}_offset", shape.length)
        length_fragment = F.when(
            shape.length == _COUNTED, F.length(name).cast("string")
        )
        fragments.append(length_fragment.otherwise(substring))
    return index_df.select(
        "id", *columns, F.xxhash64("shapes", *fragments).alias("anchor")
    )


def _variant_fragments(variant: Column, literals: Column) -> Column:
    """Return a variant's prefix, suffix, length and n-grams, or its full text if it is literal."""

    def split_into_ngrams(literal: Column) -> Column:
        size = F.greatest(_usable_length(literal, MIDDLE_LENGTHS), F.lit(1))
        last_offset = F.greatest(F.length(literal) - size + 1, F.lit(1))
        offsets = F.array_append(F.sequence(F.lit(1), last_offset, size), last_offset)
        return F.transform(
            offsets,
            lambda pos: _fragment_struct(_ANYWHERE, size, F.substr(literal, pos, size)),
        )

    prefix = F.element_at(literals, 1)
    suffix = F.element_at(literals, -1)
    prefix_len = _usable_length(prefix, EDGE_LENGTHS)
    suffix_len = _usable_length(suffix, EDGE_LENGTHS)
    length = F.when(variant.contains("%"), "").otherwise(
        F.length(variant).cast("string")
    )
    base_fragments = F.array(
        _fragment_struct(1, prefix_len, F.left(prefix, prefix_len)),
        _fragment_struct(-suffix_len, suffix_len, F.right(suffix, suffix_len)),
        _fragment_struct(1, _COUNTED, length),
    )
    # Truncating a long prefix or suffix may drop its only selective part.
    long_affixes = F.filter(
        F.array(prefix, suffix), lambda literal: F.length(literal) > max(MIDDLE_LENGTHS)
    )
    ngram_sources = F.concat(F.slice(literals, 2, F.size(literals) - 2), long_affixes)
    ngrams = F.flatten(F.transform(ngram_sources, split_into_ngrams))
    # Keep the prefix even if it is empty, so that a pattern without literal text has an anchor.
    fragments = F.filter(
        F.concat(base_fragments, ngrams),
        lambda fragment, i: (i == 0) | (fragment["text"] != ""),
    )
    full_text = F.array(_fragment_struct(1, _WHOLE_LENGTH, prefix))
    return F.when(F.size(literals) > 1, F.array_distinct(fragments)).otherwise(
        full_text
    )


def _fragment_struct(
    offset: int | Column, length: int | Column, text: Column
) -> Column:
    shape = F.struct(F.lit(offset).alias("offset"), F.lit(length).alias("length"))
    return F.struct(shape.alias("shape"), text.alias("text"))


def _usable_length(literal: Column, lengths: Sequence[int]) -> Column:
    """Return the largest of ``lengths`` that fits within ``literal``, or 0 if none does."""
    lookup = [
        max(n for n in (0, *lengths) if n <= size) for size in range(max(lengths) + 1)
    ]
    return F.get(
        F.expr(f"array{tuple(lookup)}"), F.least(F.length(literal), F.lit(max(lengths)))
    )
