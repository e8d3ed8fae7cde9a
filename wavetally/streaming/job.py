"""Write a stream to a store with exactly-once semantics.

After a failure, Spark retries the in-flight micro-batch. Each batch id is committed atomically
with its rows, so the store can detect and skip batches that are already committed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavetally.schema import Table, to_ddl
from wavetally.session import session_settings
from wavetally.storage.files import listing_settings
from wavetally.storage.scratch import scratch_scope
from wavetally.storage.store import Transaction, Store

# Maximum number of files per micro-batch; a larger backlog is split across multiple batches.
FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files under ``folder`` recursively as a streaming DataFrame."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(to_ddl(table.columns)).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each micro-batch to a store."""

    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``, or ``availableNow`` if unset."""
        # Checkpoints are scoped to a store generation, so a reset also resets stream progress.
        checkpoint_path = (
            f"{store.root}/streams/{store.snapshot().manifest.generation}/{self.name}"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(store, batch_df, batch_id)
            )
        )
        with session_settings(self.stream.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, store: Store) -> None:
        """Process all available input, then stop."""
        with session_settings(store.spark, listing_settings(store.spark)):
            self.start(store).awaitTermination()

    def commit_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        if batch_id <= txn.base.manifest.batches.get(self.name, -1):
            # Already committed, but the batch must still run for stateful operators to save state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            self.apply(txn, batch_df)
            txn.record_batch(self.name, batch_id)
            txn.commit()
