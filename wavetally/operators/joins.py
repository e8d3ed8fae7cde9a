"""Equi-joins for skewed keys and for inputs of very different sizes."""

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.operators.sizing import fits_broadcast, repartition_by_keys
from wavetally.session import shuffle_partitions

SAMPLE_FRACTION = 0.001
HOT_KEY_ROWS = 100_000
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16
# Cap on hot keys per partition. Any remaining key holds at most a quarter of an average partition.
HOT_KEYS_PER_PARTITION = 4
# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at 20 million keys.
BLOOM_WORDS = 2**22


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, which must have at most one row per key, salting any hot keys.

    If either side is within the session's broadcast threshold, a plain join is safe. Otherwise hot
    keys are detected from ``key_counts`` (a ``count`` per key) if given, or by sampling ``left``.
    Their rows are salted across the shuffle partitions by ``salt_by``, and the matching ``right``
    row is replicated for each salt. The counts affect only partitioning, never the result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``partitions`` is set and
    ``right`` is too large to broadcast, it is repartitioned into that many partitions, which are
    not coalesced, and ``left`` is co-partitioned with it.
    """
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    unsalted = left.join(repartition_by_keys(right, partitions, *on), list(on), how)
    if fits_broadcast(left):
        return unsalted
    key_hash = _key_hash(left, right, on)
    hot_keys = _find_hot_keys(left, key_counts, key_hash, partitions)
    if not hot_keys:
        return unsalted

    hot_key_array = F.from_json(
        F.lit(json.dumps(hot_keys)), "array<struct<_hash bigint, _salts int>>"
    )
    salt_counts = F.broadcast(left.sparkSession.tvf.inline(hot_key_array))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.withColumn("_hash", key_hash).join(
            salt_counts, "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")

    salted = add_salt(left, F.pmod(F.hash(salt_by), num_salts))
    replicated = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    keys = [*on, "_salt"]
    return salted.join(
        repartition_by_keys(replicated, partitions, *keys), keys, how
    ).drop("_salt")


def estimate_key_counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate each key's ``count`` from a sample of ``rows``, for use as ``key_counts``."""
    sample = rows.select(*on).sample(SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*on).agg((F.count("*") / SAMPLE_FRACTION).alias("count"))


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate for keys that could overload a partition, based on a sample of ``rows``.

    The result is never null and is always the same for rows with equal keys.
    """
    key_hash = F.xxhash64(*on)
    return key_hash.isin(
        [key["_hash"] for key in _find_hot_keys(rows, None, key_hash, None)]
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a subset of ``table`` that includes every row whose key is in ``batch``.

    If the batch keys are within the broadcast threshold, a semi join keeps only the matching rows,
    so a merge scans a large table without shuffling it. If they aren't, or if the table is itself
    small enough to broadcast, the whole table is returned.
    """
    keys = batch.select(*on)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(F.broadcast(keys.distinct()), list(on), "left_semi")


def bloom_filter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch``, plus a few false positives, without shuffling it.

    Broadcasts a blocked Bloom filter whose size is bounded regardless of the batch size.
    """
    key_hash = _key_hash(table, batch, on)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS))
    # shiftleft uses only the lowest six bits of the shift amount.
    shifts = (
        F.shiftrightunsigned(key_hash, offset).cast("int")
        for offset in (40, 46, 52, 58)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    bloom = batch.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom), might_contain, "left_semi")


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys cast to common types, as equal int and bigint values hash differently."""
    key_schema = left.select(*on).union(right.select(*on)).schema
    return F.xxhash64(
        *(F.col(name).cast(field.dataType) for name, field in zip(on, key_schema))
    )


def _find_hot_keys(
    rows: DataFrame,
    key_counts: DataFrame | None,
    key_hash: Column,
    partitions: int | None,
) -> list[dict]:
    """Return the ``_hash`` and number of ``_salts`` of each key that could overload a partition."""
    if key_counts is None:
        sample = rows.select(key_hash.alias("hash")).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy("hash").agg(
            (F.count("*") / SAMPLE_FRACTION).alias("count")
        )
    else:
        counts = key_counts.groupBy(key_hash.alias("hash")).agg(
            F.sum("count").alias("count")
        )
    partitions = partitions or shuffle_partitions(rows.sparkSession)
    candidates = counts.filter(F.col("count") >= HOT_KEY_ROWS).orderBy(F.desc("count"))
    hot_keys = candidates.take(HOT_KEYS_PER_PARTITION * partitions)
    split_counts = {
        key: min(math.ceil(count / HOT_KEY_ROWS), partitions) for key, count in hot_keys
    }
    return [
        {"_hash": key, "_salts": SALTS_PER_PARTITION * n}
        for key, n in split_counts.items()
    ]
