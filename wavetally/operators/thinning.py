"""Map-side deduplication before a shuffle, for cases where Spark doesn't apply it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def reduce_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Partially deduplicate on the non-null ``key``, keeping at least one row per value.

    Streaming ``dropDuplicates`` has no partial aggregation, so it would shuffle all duplicates of a
    row to one task. Here each task drops keys already seen in its current or previous Arrow batch.
    This uses constant memory, and each task emits a hot key only once.
    """

    # Nested so that it is serialized by value and executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = None
        for batch in batches:
            keys = batch[key].dictionary_encode()
            deduped = batch.take(np.unique(keys.indices, return_index=True)[1])
            if previous_keys is not None:
                deduped = deduped.filter(
                    pc.invert(pc.is_in(deduped[key], previous_keys))
                )
            previous_keys = keys.dictionary
            yield deduped

    return df.mapInArrow(deduplicate_batches, df.schema)
