"""Directory and small text file operations on any file system configured for Spark."""

from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A Hadoop path with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Self:
        """The parent directory."""
        return type(self)(self.spark, self.uri.rpartition("/")[0])

    def absolute(self) -> Self:
        """Return the fully qualified location, with a scheme and an absolute path."""
        return type(self)(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of entries that start with `prefix`, with the prefix removed."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def rename(self, target: Self) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not create {target.uri}")

    def write_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = type(self)(self.spark, f"{self.uri}.draft")
        stream = self._files.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
