"""Consecutive row numbers and running totals without sorting a large table in a single task.

The numbering is deterministic, so a retried task assigns the same number to every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wavetally.operators.joins import has_hot_key
from wavetally.operators.sizing import fits_broadcast
from wavetally.storage.scratch import materialize

# A block spans 2**16 consecutive positions, which bounds window size regardless of skew.
BLOCK_BITS = 16


def assign_ranges(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id, in sort order, as ``_range``."""
    # Range boundaries are sampled, so materialize the result to keep them stable downstream.
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def split_hot_groups(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a ``_range``, and the subset whose groups may span multiple ranges.

    Only groups that could overload a task are range-partitioned by ``order_by``; the rest are
    neither split nor shuffled. ``rows`` is read more than once, so it should be cheap to compute.
    """
    is_hot = has_hot_key(rows, [group_col])
    hot_df = assign_ranges(rows.filter(is_hot), [group_col, *order_by])
    return (
        rows.filter(~is_hot).withColumn("_range", F.lit(0)).unionByName(hot_df),
        hot_df,
    )


def running_total(
    rows: DataFrame, order_by: Sequence[str | Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row.

    ``order_by`` must have no ties. The table is range-partitioned, and each range's local running
    total is offset by the total of the preceding ranges. ``rows`` is read twice.
    """
    ranged_df = assign_ranges(rows, order_by)
    # One row per shuffle partition.
    totals = ranged_df.groupBy("_range").agg(F.sum(amount).alias("_size"))
    starts = totals.withColumn(
        "_start", _exclusive_running_total("_size", Window.orderBy("_range"))
    )
    local_sum = F.sum(amount).over(
        _cumulative_window(Window.partitionBy("_range").orderBy(*order_by))
    )
    return (
        ranged_df.join(F.broadcast(starts), "_range")
        .withColumn(output_col, F.col("_start") + local_sum)
        .drop("_range", "_size", "_start")
    )


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows from 1 by ``order_by``, a unique non-null key ending in an integer column.

    Only per-block row counts are summed globally. ``rows`` is shuffled at most once but is read
    more than once, so it should be cheap to compute.
    """
    *group_cols, position = order_by
    block_key = [*group_cols, "_block"]
    blocked_df = rows.withColumn("_block", F.shiftright(position, BLOCK_BITS))
    is_contiguous = F.max(position) - F.min(position) + 1 == F.count("*")
    first_position = F.when(is_contiguous, F.min(position)).alias("_first")
    sizes = materialize(
        blocked_df.groupBy(*block_key).agg(F.count("*").alias("_rows"), first_position)
    )

    if not fits_broadcast(sizes):
        ends = running_total(sizes, block_key, F.col("_rows"), "_end")
        starts = ends.withColumn("_start", F.col("_end") - F.col("_rows"))
        return _number_from_offsets(blocked_df, starts, block_key, position, output_col)

    offset = _exclusive_running_total("_rows", Window.orderBy(*block_key))
    starts = F.broadcast(sizes.coalesce(1).withColumn("_start", offset))
    if fits_broadcast(rows):
        return _number_from_offsets(blocked_df, starts, block_key, position, output_col)

    # Contiguous blocks, as in most files, are numbered from their positions to avoid a shuffle.
    contiguous_df = blocked_df.join(starts.filter("_first is not null"), block_key)
    row_number = F.col("_start") + (F.col(position) - F.col("_first")) + 1
    sparse_df = _number_from_offsets(
        blocked_df, starts.filter("_first is null"), block_key, position, output_col
    )
    return contiguous_df.select(
        *rows.columns, row_number.alias(output_col)
    ).unionByName(sparse_df)


def number_within_groups(
    rows: DataFrame, group_col: str, position: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by an integer ``position``. Scales to any group size."""
    block_key = [group_col, "_block"]
    df = rows.withColumn("_block", F.shiftright(position, BLOCK_BITS))
    return _number_from_offsets(
        df, block_offsets(df, *block_key, "_start"), block_key, position, output_col
    )


def with_neighbours(
    ranged_df: DataFrame,
    hot_df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add the per-group row number (``place``) and lag/lead of ``value`` (``previous``/``next``).

    ``ranged_df`` and ``hot_df`` are the outputs of ``split_hot_groups``, or the same selection from
    both. ``order_by`` must have no ties and ``value`` must be non-null. Groups of any size are
    sorted one range at a time, and only ``hot_df`` is scanned for values at range boundaries.
    """
    range_key = [group_col, "_range"]
    sort_key = F.struct(*order_by)
    boundary_aggs = F.min_by(value, sort_key).alias("_first"), F.max_by(
        value, sort_key
    ).alias("_last")
    range_stats = hot_df.groupBy(*range_key).agg(
        F.count("*").alias("_rows"), *boundary_aggs
    )
    group_window = Window.partitionBy(group_col).orderBy("_range")
    # At most two rows per range, since only its first and last groups can cross a boundary.
    boundaries = range_stats.select(
        *range_key,
        _exclusive_running_total("_rows", group_window).alias("_start"),
        F.lag("_last").over(group_window).alias("_before"),
        F.lead("_first").over(group_window).alias("_after"),
    ).filter("_before is not null or _after is not null")
    local_window = range_window(group_col, order_by)
    return ranged_df.join(F.broadcast(boundaries), range_key, "left").select(
        *ranged_df.columns,
        (F.zeroifnull("_start") + F.row_number().over(local_window)).alias("place"),
        F.coalesce(F.lag(value).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(value).over(local_window), "_after").alias("next"),
    )


def range_window(group_col: str, order_by: Sequence[str]) -> WindowSpec:
    """Return an ordered window per group and range. Steps using it share one shuffle and sort."""
    return Window.partitionBy(group_col, "_range").orderBy(*order_by)


def block_offsets(
    rows: DataFrame, group_col: str, block_col: str, output_col: str
) -> DataFrame:
    """Return each block's offset: the number of rows in earlier blocks of the same group."""
    offset = _exclusive_running_total(
        "count", Window.partitionBy(group_col).orderBy(block_col)
    )
    return (
        rows.groupBy(group_col, block_col)
        .count()
        .select(group_col, block_col, offset.alias(output_col))
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _exclusive_running_total(size: str, window: WindowSpec) -> Column:
    return F.sum(size).over(_cumulative_window(window)) - F.col(size)


def _number_from_offsets(
    blocked_df: DataFrame,
    starts: DataFrame,
    block_key: list[str],
    position: str,
    output_col: str,
) -> DataFrame:
    local_row_number = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(position)
    )
    joined_df = blocked_df.join(starts.select(*block_key, "_start"), block_key)
    return joined_df.withColumn(output_col, F.col("_start") + local_row_number).drop(
        "_block", "_start"
    )
