"""Load receipts: the ingestion result for each file submitted to a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.ingest.loading import FILE_LOG, QUARANTINE
from wavetally.schema import EVENT
from wavetally.sources.catalog_files import INVALID_UTF8
from wavetally.storage.store import Snapshot


def build_file_receipts(snapshot: Snapshot) -> DataFrame:
    """Return each file log entry with the ``first_id`` and ``last_id`` of the file's events.

    ``bad_record`` is the position of the file's first invalid UTF-8 record, counting the preamble
    and blank lines. Rejected files with such a record get status 'undecodable' and null ``records``.
    """
    id_range = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    id_ranges_df = (
        snapshot.read(EVENT, bookkeeping=True).groupBy("file_id").agg(*id_range)
    )
    invalid_utf8_df = snapshot.read(QUARANTINE).filter(F.col("faults") == INVALID_UTF8)
    first_invalid_df = invalid_utf8_df.groupBy("file_id").agg(
        F.min("position").alias("bad_record")
    )
    is_undecodable = (F.col("status") == "rejected") & F.col("bad_record").isNotNull()
    return (
        snapshot.read(FILE_LOG)
        .join(first_invalid_df, "file_id", "left")
        .join(id_ranges_df, "file_id", "left")
        .withColumn("records", F.when(~is_undecodable, F.col("records")))
        .withColumn(
            "status", F.when(is_undecodable, "undecodable").otherwise(F.col("status"))
        )
        .select("file_id", "status", "bad_record", "records", "first_id", "last_id")
    )
