"""Filesystem operations missing from the DataFrame API, for any storage that Spark can access."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        return self._storage.getFileStatus(self._path).isDirectory()

    def qualified(self) -> str:
        """Return the path with its scheme and authority, as shown in catalogs and file listings."""
        return self._storage.makeQualified(self._path).toString()

    def child_names(self) -> Iterator[str]:
        """Lazily yield the names of this directory's immediate children."""
        statuses = self._storage.listStatusIterator(self._path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()

    def children(self) -> Iterator[tuple[str, bool, int, int]]:
        """Lazily yield `(name, is_folder, size_bytes, mtime_ms)` for each immediate child."""
        statuses = self._storage.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            yield name, status.isDirectory(), status.getLen(), status.getModificationTime()

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if the path does not exist."""
        self._storage.createNewFile(self._path)

    def delete_on_exit(self) -> None:
        self._storage.deleteOnExit(self._path)
