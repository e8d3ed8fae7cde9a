"""A directory of Parquet tables with atomic multi-table commits.

Spark commits one table at a time, but loading a catalog file must update three atomically. Each
write therefore goes to a new directory, and a versioned JSON manifest lists each table's
directories for readers::

    <root>/tables/Event/<random name>/part-*.parquet
    <root>/commits/7.json

A job that fails before committing leaves no visible changes. Data files are never modified or
deleted, which gives readers snapshot isolation from concurrent writers.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.schema import MODEL_TABLES, Table, to_ddl
from wavetally.session import run_concurrently
from wavetally.storage.files import HadoopFileSystem


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first; the transaction must be retried from a new snapshot."""


@dataclass
class Manifest:
    """Table metadata and stream progress recorded by a commit."""

    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Per table, the maximum id assigned before its latest directory was written.
    earlier_ids: dict[str, int] = field(default_factory=dict)
    # Per stream, the id of the last committed micro-batch.
    batches: dict[str, int] = field(default_factory=dict)
    # The version of the latest reset.
    generation: int = 0


class Store:
    """The tables stored under ``root``. All state is persisted there; this object is stateless."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        version = self._files.count(f"{self.root}/commits", "*.json")
        content = (
            json.loads(self._files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, version, Manifest(**content))

    def read(self, table: Table, bookkeeping: bool = False) -> DataFrame:
        """Read a table's latest version. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(table, bookkeeping)

    def begin(self) -> Transaction:
        return Transaction(self, self.snapshot())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Begin a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        txn.commit()

    def reset(self, seed_paths: Mapping[str, str] | None = None) -> None:
        """Drop all tables, clear the load history, and recreate the four model tables.

        Tables start empty, with ids from 1, unless ``seed_paths`` maps the table name to a Parquet
        path. Seed data is referenced in place rather than copied, and is never modified.
        """
        version = self.snapshot().version + 1
        manifest = Manifest(
            columns={table.name: table.stored_columns for table in MODEL_TABLES},
            folders={name: [path] for name, path in (seed_paths or {}).items()},
            generation=version,
        )
        self.publish(version, manifest)

    def publish(self, version: int, manifest: Manifest) -> None:
        """Write a commit, raising ``ConcurrentChangeError`` if its version already exists."""
        try:
            self._files.create_text(
                self._commit_path(version), json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.root} already has version {version}"
            ) from error

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version}.json"


class Snapshot:
    """A read-only view of all tables in a store at one version."""

    def __init__(self, spark: SparkSession, version: int, manifest: Manifest) -> None:
        self.spark = spark
        self.version = version
        self.manifest = manifest
        self._last_ids: dict[str, int] = {}

    def read(self, table: Table, bookkeeping: bool = False) -> DataFrame:
        """Read a table, returning an empty DataFrame if it doesn't exist yet."""
        schema = self.manifest.columns.get(table.name, table.stored_columns)
        excluded = () if bookkeeping else table.bookkeeping
        columns = {
            name: dtype for name, dtype in schema.items() if name not in excluded
        }
        return self._scan(columns, self.manifest.folders.get(table.name, []))

    def tables(self) -> list[Table]:
        """Return all tables in the store, treating bookkeeping columns as regular columns."""
        return [Table(name, columns) for name, columns in self.manifest.columns.items()]

    def last_id(self, table: Table) -> int:
        """Return the maximum id ever stored in the table, or 0 if there is none.

        Ids increase monotonically, so only the latest directory is scanned at any table size.
        """
        name = table.name
        if name not in self._last_ids:
            max_ids = [self.manifest.earlier_ids.get(name)]
            if latest := self.manifest.folders.get(name, [])[-1:]:
                max_ids.append(
                    self._scan({"id": "bigint"}, latest).agg(F.max("id")).first()[0]
                )
            self._last_ids[name] = max(
                (id_ for id_ in max_ids if id_ is not None), default=0
            )
        return self._last_ids[name]

    def describe(self, tables: Iterable[Table]) -> DataFrame:
        """Return one metadata row per column of the given tables, with each table's next id."""
        columns = [
            {
                "table_name": table.name,
                "column_name": name,
                "position": position,
                "data_type": data_type,
                "next_id": self.last_id(table) + 1,
            }
            for table in tables
            for position, (name, data_type) in enumerate(
                self.read(table).dtypes, start=1
            )
        ]
        metadata_df = self.spark.createDataFrame(pa.Table.from_pylist(columns))
        return metadata_df.withColumn("position", F.col("position").cast("int"))

    def _scan(self, columns: dict[str, str], paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_exprs = (
            f"cast(null as {dtype}) as `{name}`" for name, dtype in columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


class Transaction:
    """Multi-table writes, based on one snapshot, that become visible atomically on ``commit``."""

    def __init__(self, store: Store, base: Snapshot) -> None:
        self.base = base
        self._store = store
        self._manifest = copy.deepcopy(base.manifest)
        self._unwritten: dict[str, tuple[Table, DataFrame]] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. Bookkeeping columns are optional; extra columns are ignored."""
        self._stage(table, df, self.base.manifest.folders.get(table.name, []))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self._stage(table, df, [])

    def clear(self, table: Table) -> None:
        """Truncate a table if it has any data."""
        if self.base.manifest.folders.get(table.name):
            self.replace(table, self.base.read(table).limit(0))

    def compact(self) -> None:
        """Compact each table that spans multiple directories into one, in sorted order.

        Every append adds a directory, so tables written by streams need periodic compaction.
        """
        for table in self.base.tables():
            if len(self.base.manifest.folders.get(table.name, [])) > 1:
                self.replace(table, self.base.read(table).orderBy(*table.columns))

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        """Record a stream's micro-batch id as part of this transaction."""
        self._manifest.batches[stream_name] = batch_id

    def write(self, table: Table) -> None:
        """Write a table's staged rows. They remain invisible to readers until the commit."""
        _, df = self._unwritten[table.name]
        df.write.parquet(self._manifest.folders[table.name][-1])
        if "id" in table.columns:
            self._manifest.earlier_ids[table.name] = self.base.last_id(table)
        del self._unwritten[table.name]

    def commit(self) -> None:
        tables = [table for table, _ in self._unwritten.values()]
        run_concurrently(self._store.spark, self.write, tables)
        self._store.publish(self.base.version + 1, self._manifest)

    def _stage(self, table: Table, df: DataFrame, retained_paths: list[str]) -> None:
        name = table.name
        table_paths = self._manifest.folders
        if table_paths.get(name) != self.base.manifest.folders.get(name):
            raise ValueError(f"{name} is already part of this change")
        table_paths[name] = [
            *retained_paths,
            f"{self._store.root}/tables/{name}/{uuid.uuid4().hex}",
        ]
        columns = self._manifest.columns[name] = table.stored_columns
        missing = table.bookkeeping.keys() - df.columns
        cast_exprs = (
            f"cast({'null' if column in missing else f'`{column}`'} as {dtype}) as `{column}`"
            for column, dtype in columns.items()
        )
        self._unwritten[name] = (table, df.selectExpr(*cast_exprs))
