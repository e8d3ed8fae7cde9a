"""Column and DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.arrays import batch_by_size
from wavetally.session import session_settings
from wavetally.storage.scratch import materialize

# Bytes of text per kernel call. A kernel's working memory is a few dozen times this size.
KERNEL_BATCH_BYTES = 2 * 1024 * 1024
# Text compresses well, and shuffle files are never read again once the result is written.
LOW_DISK_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(*columns: str) -> Column:
    """Hash the columns into a 128-bit key that distinguishes rows even with duplicate or null ids."""
    digests = [
        F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit("-"))
        for name in columns
    ]
    return short_digest(F.concat(*digests))


def short_digest(value: Column) -> Column:
    """Return the first 16 bytes of a value's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_texts(
    text: Column, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a kernel to size-limited batches of whole texts. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_by_size(
                pc.binary_length(texts).to_numpy(), KERNEL_BATCH_BYTES
            ):
                yield kernel(texts[batch_slice])

    return apply(text)


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage to truncate its lineage, keeping disk usage low."""
    with session_settings(df.sparkSession, LOW_DISK_WRITE_CONF):
        return materialize(df)
