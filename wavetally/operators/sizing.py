"""Broadcast and partitioning decisions based on optimizer size estimates or row counts."""

import math

from pyspark.sql import DataFrame

from wavetally.session import core_count, shuffle_partitions

# Typical maximum size of a Parquet row group, which can't be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 1024
# Sorting this many rows of one or two id columns takes about 100 MB of task memory.
ID_ROWS_PER_TASK = 1_000_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``; for a scan, the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input is small enough that it might run as a single task.

    Use before expensive per-row work. Larger inputs already have enough splits and aren't shuffled.
    """
    size_bytes = estimated_bytes(rows)
    num_tasks = min(size_bytes // MIN_TASK_BYTES, core_count(rows.sparkSession))
    return (
        rows.repartition(num_tasks, key)
        if num_tasks > 1 and size_bytes <= ROW_GROUP_BYTES
        else rows
    )


def partitions_for_ids(*dfs: DataFrame) -> int | None:
    """Return the partition count for joining these tables' ids, or None if any count is enough.

    Spark coalesces shuffle partitions by compressed size. Ids compress to a few bytes but take
    about a hundred in memory, so coalescing can assign over ten million of them to one task.
    """
    num_tasks = math.ceil(sum(df.count() for df in dfs) / ID_ROWS_PER_TASK)
    return (
        max(num_tasks, shuffle_partitions(dfs[0].sparkSession))
        if num_tasks > 1
        else None
    )


def repartition_by_keys(
    rows: DataFrame, partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` to a fixed count that Spark won't coalesce. None is a no-op."""
    return rows.repartition(partitions, *keys) if partitions else rows
