"""Jobs that reset, load and update the linked tables of a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, damage_chain
from wavetally.analytics.reports import row_counts
from wavetally.ingest import deleting, loading, merging, resuming
from wavetally.plans.inputs import (
    read_catalog_lines,
    read_catalog_records,
    create_store,
    restored_lines,
    with_numeric_file_id,
)
from wavetally.quality.repeats import resent_files
from wavetally.schema import CLEAN_COLUMNS, DAMAGE, EVENT, LINKED_TABLES, MODEL_TABLES
from wavetally.sources.catalog_files import archived_data_lines
from wavetally.storage.store import Store


def reset_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the four tables of a populated store, and describe their schemas."""
    store = create_store(spark, data_dir, work_dir, *MODEL_TABLES)
    before = store.snapshot()
    store.reset()
    after = store.snapshot()

    schema_df = after.describe(MODEL_TABLES)
    for snapshot, column in ((before, "rows_before"), (after, "rows_after")):
        counts_df = row_counts(map(snapshot.read, MODEL_TABLES), MODEL_TABLES)
        schema_df = schema_df.join(counts_df.toDF("table_name", column), "table_name")
    return schema_df.select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "rows_before",
        "rows_after",
        "next_id",
    )


def load_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each catalog file atomically into an empty store, and return the loaded rows."""
    store = create_store(spark, data_dir, work_dir)
    with store.change() as txn:
        loading.load_whole_files(
            txn, loading.check_files(restored_lines(spark, data_dir))
        )
    loaded_df = damage_chain(Catalog.of(store.snapshot()))
    return loaded_df.select(F.col("event_id").alias("id"), *CLEAN_COLUMNS)


def append_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append files to a populated store, continuing each id sequence, and return the new rows."""
    store = create_store(spark, data_dir, work_dir, *LINKED_TABLES)
    with store.change() as txn:
        validated = loading.check_records(read_catalog_records(spark, data_dir))
        loading.load_whole_files(txn, validated, loading.ARRIVAL_ORDER)
    before, after = txn.base, store.snapshot()
    appended_dfs = (
        after.read(t).filter(F.col("id") > before.last_id(t)) for t in LINKED_TABLES
    )
    joined_df = damage_chain(Catalog(*appended_dfs))
    return joined_df.select("event_id", "tsunami_id", "damage_id", *CLEAN_COLUMNS)


def resume_catalog_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load between table writes, resume it, then rerun it.

    Returns a per-file summary of the final table contents.
    """
    store = create_store(spark, data_dir, work_dir)
    records_df = read_catalog_records(spark, data_dir)
    batches = resuming.plan_pending_batches(store.snapshot(), records_df, count=2)
    for batch_df in batches:
        txn = store.begin()
        loading.load_whole_files(txn, loading.check_records(batch_df))
        if batch_df is batches[-1]:
            # Simulate a crash: Event rows are written, but without their child rows or a commit.
            txn.write(EVENT)
        else:
            txn.commit()

    for _ in range(2):
        resuming.resume_load(Store(spark, store.root), records_df)
    return with_numeric_file_id(resuming.summarize_files(store.snapshot()))


def load_with_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid records and quarantine invalid ones; return each record's id or errors."""
    store = create_store(spark, data_dir, work_dir)
    with store.change() as txn:
        validated = loading.check_files(restored_lines(spark, data_dir))
        loading.load_sound_records(txn, validated)
    snapshot = store.snapshot()
    loaded_df = snapshot.read(EVENT, bookkeeping=True)
    quarantined_df = snapshot.read(loading.QUARANTINE)
    results_df = with_numeric_file_id(
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
    )
    return results_df.select(
        "file_id", F.col("position").alias("line_no"), "id", "faults"
    )


def load_unseen_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only events that aren't already in the store, and return each record's outcome."""
    with create_store(spark, data_dir, work_dir, *LINKED_TABLES).change() as txn:
        return merging.load_unseen_events(txn, read_catalog_records(spark, data_dir))


def merge_damage_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge revised impact metrics into the Damage table, and return the full table."""
    store = create_store(spark, data_dir, work_dir, *LINKED_TABLES)
    with store.change() as txn:
        merging.merge_revisions(txn, read_catalog_records(spark, data_dir))
    return store.read(DAMAGE, bookkeeping=True).select(*DAMAGE.columns, "revised_by")


def withdraw_resent_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the archived files, then roll back those that duplicate an earlier file.

    Returns a per-file summary of the final table contents.
    """
    store = create_store(spark, data_dir, work_dir)
    lines_df = read_catalog_lines(spark, data_dir)
    with store.change() as txn:
        loading.load_whole_files(
            txn, loading.check_lines(archived_data_lines(lines_df))
        )
    with store.change() as txn:
        deleting.withdraw_files(
            txn, resent_files(lines_df).filter(F.col("copy_of").isNotNull())
        )
    return with_numeric_file_id(resuming.summarize_files(store.snapshot()))
