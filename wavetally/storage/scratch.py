"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet instead of being cached. They then survive the
loss of any executor, can be read column by column, and tell the optimizer their true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wavetally.session import is_local
from wavetally.storage.files import HadoopFileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wavetally-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique shared path to use as a default output location. It outlives the run."""
    return f"{shared_root(spark)}/wavetally-{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the enclosing scope (or the application) exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's materialized data on exit, so long-running streams don't accumulate it."""
    root = shared_root(spark)
    with HadoopFileSystem(spark, root).temporary_folder(root) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    if root not in _application_folders:
        _application_folders[root] = HadoopFileSystem(spark, root).folder_until_exit(
            root
        )
    return _application_folders[root]
