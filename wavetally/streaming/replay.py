"""Replay stored tables through a streaming job to backfill its tables or test restart recovery."""

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.session import run_concurrently
from wavetally.storage.files import HadoopFileSystem
from wavetally.storage.store import Store
from wavetally.streaming.job import StreamJob


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


class Feed(NamedTuple):
    """Rows to deliver as files to an input directory. Rows sharing a ``key`` arrive together."""

    rows: DataFrame
    key: str
    inbox: str
    write: Callable[[DataFrame, str], None] = _write_parquet

    def prepare(self, index: int, num_deliveries: int) -> None:
        """Stage one delivery in an underscore-prefixed directory, which the stream ignores."""
        # Salt the hash with the directory name so each feed buckets the same key independently.
        key_hash = F.xxhash64(F.lit(self.inbox.rpartition("/")[2]), self.key)
        delivery_df = self.rows.filter(F.pmod(key_hash, F.lit(num_deliveries)) == index)
        self.write(delivery_df, f"{self.inbox}/_delivery-{index}")

    def deliver(self, index: int) -> None:
        fs = HadoopFileSystem(self.rows.sparkSession, self.inbox)
        fs.rename(f"{self.inbox}/_delivery-{index}", f"{self.inbox}/delivery-{index}")


def replay(
    store: Store,
    feeds: list[Feed],
    job_factory: Callable[[], StreamJob],
    num_deliveries: int = 2,
) -> None:
    """Replay all rows of the feeds, in arbitrary order, split across multiple deliveries.

    The job is stopped after each delivery and recreated for the next, so it must recover from
    its checkpoint alone.
    """
    tasks = product(feeds, range(num_deliveries))
    run_concurrently(
        store.spark, lambda task: Feed.prepare(*task, num_deliveries), tasks
    )
    for index in range(num_deliveries):
        for feed in feeds:
            feed.deliver(index)
        job_factory().catch_up(store)
