"""File system access for paths and URIs, resolved the same way Spark resolves them."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A file or folder. A path without a scheme resolves to the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        return self._system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path within the file system, without a trailing slash."""
        return self._system.makeQualified(self._path).toUri().getPath().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a single small file."""
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this folder recursively. Use only for folders created by the current job."""
        self._system.delete(self._path, True)

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return this location as an Arrow file system and path, which can be serialized to Python tasks."""
        uri = self._system.getUri()
        path = self.absolute_path()
        scheme = uri.getScheme()
        if scheme == "file":
            return fs.LocalFileSystem(), path
        filesystem, base_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{uri.getAuthority()}/"
        )
        return filesystem, base_path.rstrip("/") + path

    def read_text(self) -> str:
        """Read a small text file, such as a SQL statement."""
        filesystem, path = self.for_tasks()
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read().decode("utf-8-sig")

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write lines to a single text file, overwriting any existing content."""
        filesystem, path = self.for_tasks()
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path, compression=None) as stream:
            for line in lines:
                stream.write(f"{line}\n".encode())
