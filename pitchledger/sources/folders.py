"""Directory helpers for any file system that Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files that are more than a week older than the latest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path on the file system resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path, in the form that Spark's readers accept."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """List the names of the immediate child files and directories."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        """Return whether a child with the given name exists."""
        return self._system.exists(self._child(name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a child file or directory. The new name must not already exist."""
        if self.holds(new_name) or not self._system.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise FileExistsError(f"Cannot create {new_name} in {self.qualified()}.")

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file in this directory."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory."""
        temp_name = f".{uuid4().hex}.draft"
        with closing(self._system.create(self._child(temp_name))) as stream:
            stream.write(bytearray(content))
        self.rename(temp_name, name)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subdirectory, which is deleted recursively on exit."""
        temp_dir = self._child(prefix + uuid4().hex)
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def _child(self, name: str):
        return self._to_path(self._path, name)
