"""Resumable batch loads that can be safely interrupted at any point.

Files are committed in batches, in ``file_id`` order, and each commit logs its files. A restart
relies only on that log, and produces the same ids as an uninterrupted run.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.ingest.loading import FILE_LOG, check_records, load_whole_files
from wavetally.operators.joins import join_many_to_one
from wavetally.schema import DAMAGE, EVENT, TSUNAMI
from wavetally.storage.scratch import scratch_scope
from wavetally.storage.store import Snapshot, Store


def resume_load(store: Store, records: DataFrame, num_batches: int = 1) -> None:
    """Load the files of raw ``records`` that the store hasn't loaded or rejected yet.

    Using more batches reduces the work lost if the load is interrupted.
    """
    for batch_df in plan_pending_batches(store.snapshot(), records, num_batches):
        with scratch_scope(store.spark), store.change() as change:
            load_whole_files(change, check_records(batch_df))


def plan_pending_batches(
    snapshot: Snapshot, records: DataFrame, count: int
) -> list[DataFrame]:
    """Split the unprocessed files into at most ``count`` batches of roughly equal size."""
    file_id = F.col("file_id")
    processed_df = snapshot.read(FILE_LOG).select(
        file_id.try_cast("bigint").alias("file_id")
    )
    pending_df = join_many_to_one(
        records, processed_df, ["file_id"], "record_id", "left_anti"
    )

    percentiles = [i / count for i in range(count)]
    split_points, min_id, max_id = pending_df.agg(
        F.percentile_approx(file_id, percentiles), F.min(file_id), F.max(file_id)
    ).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id,
            max_id + 1,
            *(point for point in split_points if min_id < point <= max_id),
        }
    )
    return [
        pending_df.filter(file_id.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def summarize_files(snapshot: Snapshot) -> DataFrame:
    """Return each logged file's status, row count per table and Event id range."""
    id_range = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    table_aggregates = (
        (EVENT, (F.count("*").alias("events"), *id_range)),
        (TSUNAMI, (F.count("*").alias("tsunamis"),)),
        (DAMAGE, (F.count("*").alias("damages"),)),
    )
    stats_dfs = (
        snapshot.read(table, bookkeeping=True).groupBy("file_id").agg(*aggregates)
        for table, aggregates in table_aggregates
    )
    count_columns = ["events", "tsunamis", "damages"]
    summary_df = reduce(
        lambda acc, df: acc.join(df, "file_id", "left"),
        stats_dfs,
        snapshot.read(FILE_LOG),
    )
    return summary_df.fillna(0, count_columns).select(
        "file_id", "status", "records", *count_columns, "first_id", "last_id"
    )
