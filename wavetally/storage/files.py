"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wavetally.session import core_count


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            core_count(spark)
        )
    }


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths in a directory whose names match a glob pattern."""
        return sorted(
            entry.getPath().toString() for entry in self._list(directory, pattern)
        )

    def count(self, directory: str, pattern: str) -> int:
        """Count the entries in a directory whose names match a glob pattern."""
        return len(self._list(directory, pattern))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a small file atomically. Raise if it already exists, unless ``replace`` is set."""
        with self.temporary_folder(path.rpartition("/")[0]) as temp_dir:
            temp_path = f"{temp_dir}/draft"
            with closing(self._fs.create(self._path(temp_path), False)) as stream:
                stream.write(text.encode())
            try:
                self.rename(temp_path, path, replace)
            except Py4JJavaError as error:
                if not replace and self.exists(path):
                    raise FileExistsError(path) from error
                raise

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a path atomically. Raise if the target exists, unless ``replace`` is set."""
        rename_enum = self._java_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._java_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it when the block exits."""
        directory = self._new_folder(parent)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def folder_until_exit(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def _new_folder(self, parent: str) -> str:
        # The underscore prefix makes Spark skip this directory when reading the parent.
        directory = f"{parent}/_wavetally-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(directory))
        return directory

    def _list(self, directory: str, pattern: str) -> list[JavaObject]:
        if not self.exists(directory):
            return []
        return self._fs.listStatus(
            self._path(directory), self._java_class("GlobFilter")(pattern)
        )

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")
