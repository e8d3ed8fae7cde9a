"""Read and write the model tables in a relational database over JDBC.

Rows are sent as bound parameters over parallel connections; data is never interpolated into SQL.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.schema import LABELS, MAX_LABEL_LENGTH, Table, to_ddl
from wavetally.session import is_local, run_concurrently
from wavetally.storage.scratch import output_folder

SETTINGS_PREFIX = "spark.wavetally.jdbc."
WRITE_ATTEMPTS = 3

_NUMBER_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION"}
# SQL types for (label, description) columns. Derby and SQL Server measure length in UTF-16 code
# units, up to two per character. On Derby, only a CLOB accepts null strings as Spark binds them.
_DEFAULT_TEXT_TYPES = (f"VARCHAR({MAX_LABEL_LENGTH})", "TEXT")
_TEXT_TYPES = {
    "derby": (f"CLOB({2 * MAX_LABEL_LENGTH})", "CLOB"),
    "sqlserver": (f"NVARCHAR({2 * MAX_LABEL_LENGTH})", "NVARCHAR(MAX)"),
    "mysql": (f"VARCHAR({MAX_LABEL_LENGTH})", "LONGTEXT"),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a URL, connection options and a per-table connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession, or_embedded: bool = False) -> Database:
        """Create a client from ``spark.wavetally.jdbc.url``, ``.user``, ``.password`` and so on.

        With ``or_embedded``, a local session with no URL falls back to a new embedded Derby
        database. It runs in the driver process, so a cluster's executors couldn't connect to it.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            url = options.pop("url")
            connections = int(options.pop("connections", cls.connections))
            return cls(spark, url, options, connections)
        if not (or_embedded and is_local(spark)):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
            )
        shared_uri = urlsplit(output_folder(spark, "database"))
        is_local_path = shared_uri.scheme in ("", "file")
        database_dir = (
            shared_uri.path if is_local_path else f"{tempfile.mkdtemp()}/database"
        )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{database_dir}.log")
        return cls(spark, f"jdbc:derby:{database_dir};create=true")

    def replace_all(self, replacements: Iterable[tuple[Table, DataFrame]]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(self.spark, lambda entry: self.replace(*entry), replacements)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Drop and recreate a table, write ``df`` to it, and index it by id."""
        self._fill(table, df)
        self._index(table)

    @contextmanager
    def change(self) -> Iterator[DatabaseTransaction]:
        """Buffer a block's appends and commit them atomically if it exits without an error."""
        transaction = DatabaseTransaction(self)
        yield transaction
        self.append_all(transaction.additions)

    def append_all(self, additions: Iterable[tuple[Table, DataFrame]]) -> None:
        """Append rows to several tables atomically, creating any missing tables.

        Executors can't share a transaction, so they write to staging tables, which are then copied
        in a single transaction. Unique indexes reject it if another writer has used the same ids.
        """
        staged_writes = [
            (table, Table(f"{table.name}_{uuid.uuid4().hex[:12]}", table.columns), df)
            for table, df in additions
        ]
        try:
            run_concurrently(
                self.spark, lambda entry: self._fill(*entry[1:]), staged_writes
            )
            for table, _, _ in staged_writes:
                if not self._exists(table):
                    self._create(table)
                    self._index(table)
            self._execute(
                *(self._copying(staging, table) for table, staging, _ in staged_writes)
            )
        finally:
            for _, staging, _ in staged_writes:
                self._drop(staging)

    def last_id(self, table: Table) -> int:
        """Return a table's maximum id, or 0 if the table is empty or missing."""
        if not self._exists(table):
            return 0
        return self._scalar(f"SELECT MAX({self._quote('id')}) FROM {table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first bigint column (usually id)."""
        partition_column = next(
            name for name, dtype in table.columns.items() if dtype == "bigint"
        )
        lower_bound, upper_bound = (
            self._scalar(
                f"SELECT {aggregate}({self._quote(partition_column)}) FROM {table.name}"
            )
            for aggregate in ("MIN", "MAX")
        )
        reader = self.spark.read.options(
            customSchema=to_ddl(table.columns), fetchsize=10_000
        )
        return reader.jdbc(
            self.url,
            table.name,
            partition_column,
            lower_bound,
            upper_bound,
            self.connections,
            None,
            dict(self.options),
        )

    def _fill(self, table: Table, df: DataFrame) -> None:
        """Drop and recreate a table, and write ``df`` to it.

        A task that fails just after committing is retried and duplicates its rows. A row count
        check detects this and the table is rewritten. Label lengths are validated before anything
        is dropped, since some databases use wider columns and wouldn't enforce the limit.
        """
        df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in table.columns.items())
        )
        max_length_exprs = (
            F.max(F.length(name)) for name in table.columns if name in LABELS
        )
        expected_count, *max_lengths = df.agg(F.count("*"), *max_length_exprs).first()
        if any(length and length > MAX_LABEL_LENGTH for length in max_lengths):
            raise ValueError(
                f"{table.name} has a label of over {MAX_LABEL_LENGTH} characters."
            )
        for _ in range(WRITE_ATTEMPTS):
            self._drop(table)
            self._create(table)
            writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
            writer.jdbc(self.url, table.name, "append", dict(self.options))
            if self._scalar(f"SELECT COUNT(*) FROM {table.name}") == expected_count:
                return
        raise RuntimeError(
            f"{table.name} doesn't hold the {expected_count} rows written to it."
        )

    def _create(self, table: Table) -> None:
        label_type, description_type = _TEXT_TYPES.get(
            self.url.split(":")[1], _DEFAULT_TEXT_TYPES
        )
        sql_types = _NUMBER_TYPES | {"string": description_type}
        column_definitions = (
            f"{self._quote(name)} {label_type if name in LABELS else sql_types[dtype]}"
            for name, dtype in table.columns.items()
        )
        self._execute(f"CREATE TABLE {table.name} ({', '.join(column_definitions)})")

    def _drop(self, table: Table) -> None:
        # Not every database supports IF EXISTS. If the table remains, recreating it will raise.
        with suppress(Py4JJavaError):
            self._execute(f"DROP TABLE {table.name}")

    def _index(self, table: Table) -> None:
        if "id" in table.columns:
            key = self._quote("id")
            self._execute(
                f"CREATE UNIQUE INDEX {table.name}_id ON {table.name} ({key})"
            )

    def _exists(self, table: Table) -> bool:
        with self._statement() as statement, suppress(Py4JJavaError):
            statement.executeQuery(self._dialect().getTableExistsQuery(table.name))
            return True
        return False

    def _copying(self, source: Table, target: Table) -> str:
        columns = ", ".join(map(self._quote, target.columns))
        return (
            f"INSERT INTO {target.name} ({columns}) SELECT {columns} FROM {source.name}"
        )

    def _execute(self, *commands: str) -> None:
        """Run SQL commands as one transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for command in commands:
                    statement.execute(command)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _scalar(self, sql: str) -> int:
        with self._statement() as statement:
            result = statement.executeQuery(sql)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement on a connection from Spark's own connection factory."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.options))
        )
        with (
            closing(
                self._dialect().createConnectionFactory(options).apply(-1)
            ) as connection,
            closing(connection.createStatement()) as statement,
        ):
            yield statement

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )


@dataclass(frozen=True)
class DatabaseTransaction:
    """A buffer of pending database appends. Loaders use it like a store transaction."""

    base: Database
    additions: list[tuple[Table, DataFrame]] = field(default_factory=list)

    def append(self, table: Table, df: DataFrame) -> None:
        self.additions.append((table, df))
