"""Streaming ingestion jobs: load catalog files, deduplicate records and register new places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.text import digest
from wavetally.ingest.cleaning import normalize_place_fields, sound_records
from wavetally.ingest.loading import check_files, load_whole_files
from wavetally.ingest.places import register_places
from wavetally.operators.thinning import reduce_duplicates
from wavetally.schema import CLEAN_COLUMNS, PLACE, Table
from wavetally.sources.catalog_files import (
    read_lines,
    read_restored_lines,
    whole_restored_files,
)
from wavetally.storage.files import escape_glob
from wavetally.storage.store import Transaction, Snapshot
from wavetally.streaming.job import FILES_PER_BATCH, StreamJob

_CONTENT_COLUMNS = {
    name: data_type for name, data_type in CLEAN_COLUMNS.items() if name != "hour"
}

DISTINCT_RECORDS = Table("DistinctRecords", {"record_id": "bigint", **_CONTENT_COLUMNS})
# One row per micro-batch and place; known_id is null in the batch that inserted the place.
PLACE_SIGHTINGS = Table(
    "PlaceSightings",
    {
        "country": "string",
        "location": "string",
        "sightings": "bigint",
        "known_id": "bigint",
        "location_id": "bigint",
    },
)

# Keep unbounded state on disk in RocksDB, and checkpoint only the changelog for each batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_catalog_folder(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    restored: bool = False,
) -> StreamJob:
    """Build a job that atomically loads each catalog file that arrives under ``folder``.

    The stream only discovers new files. Each micro-batch reads them with the batch reader so that
    large files are split. Producers must move a file into the folder only once it is complete.
    With ``restored``, the files come from ``restore_files``, and each loads with its first volume.
    """
    reader = read_restored_lines if restored else read_lines

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_paths = [row.path for row in batch_df.collect()]
        if paths := (
            whole_restored_files(new_paths)
            if restored
            else list(map(escape_glob, new_paths))
        ):
            load_whole_files(txn, check_files(reader(spark, *paths)))

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    source = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    files_df = source.load(folder, "binaryFile", schema)
    return StreamJob("CatalogFiles", files_df.select("path"), load_batch)


def distinct_records(records: DataFrame) -> StreamJob:
    """Build a job that deduplicates valid records, no matter how late a duplicate arrives.

    Without a watermark, state never expires, so only a 32-byte digest is stored per record.
    """
    # Adding zero normalizes -0.0 to 0.0, since the two serialize differently in JSON.
    content_cols = (
        (F.col(name) + 0.0).alias(name) if data_type == "double" else name
        for name, data_type in _CONTENT_COLUMNS.items()
    )
    hashed_df = sound_records(records).withColumn(
        "digest", digest(F.to_json(F.struct(*content_cols)))
    )

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(DISTINCT_RECORDS, batch_df)

    reduced_df = reduce_duplicates(
        hashed_df.select("digest", *DISTINCT_RECORDS.columns), "digest"
    )
    deduped_df = reduced_df.dropDuplicates(["digest"]).drop("digest")
    return StreamJob(
        DISTINCT_RECORDS.name,
        deduped_df,
        append_batch,
        settings=_ROCKSDB_STATE_SETTINGS,
    )


def register_streamed_places(records: DataFrame) -> StreamJob:
    """Build a job that inserts new places into Location and counts raw records per place."""

    def register_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(PLACE_SIGHTINGS, register_places(txn, batch_df, "record_id"))

    return StreamJob(
        PLACE_SIGHTINGS.name,
        normalize_place_fields(records, ["record_id"]),
        register_batch,
    )


def read_streamed_places(snapshot: Snapshot) -> DataFrame:
    """Return record counts per streamed place; ``known_id`` is set if the place already existed."""
    already_existed = F.bool_and(F.col("known_id").isNotNull())
    by_place = snapshot.read(PLACE_SIGHTINGS).groupBy(*PLACE, "location_id")
    return by_place.agg(
        F.sum("sightings").alias("records"),
        F.when(already_existed, F.col("location_id")).alias("known_id"),
    ).select(*PLACE, "records", "known_id", "location_id")
