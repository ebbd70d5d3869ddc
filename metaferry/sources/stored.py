"""Versioned result tables that stay readable if a write is interrupted.

Each write goes to a new version directory and is committed by a `_SUCCESS` marker. Files are never
modified or deleted, so a job can read the table it is overwriting, and concurrent readers are
unaffected. Each table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metaferry.operators.keyed import latest_per_key
from metaferry.sources.filesystem import StoragePath, escape_glob

_VERSION_NAME_PATTERN = re.compile(r"\d{9}-(full|more)")


class VersionStore:
    """Numbered version directories, each a snapshot (`full`) or an incremental append (`more`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def current(self) -> list[str]:
        """Return the active committed version paths, newest first. All others may be deleted."""
        version_dirs = []
        for name in reversed(self._names()):
            if self._marker(f"{self._folder}/{name}").exists():
                version_dirs.append(f"{self._folder}/{name}")
                if name.endswith("full"):
                    break
        return version_dirs

    def add(
        self, kind: Literal["full", "more"], write_fn: Callable[[str], None]
    ) -> str:
        """Write the next version with `write_fn`, commit it and return its path."""
        next_version = 1 + max((int(name[:9]) for name in self._names()), default=0)
        folder = f"{self._folder}/{next_version:09}-{kind}"
        write_fn(folder)
        self._marker(folder).touch()
        return folder

    def _names(self) -> list[str]:
        folder = StoragePath(self._spark, self._folder)
        names = folder.child_names() if folder.exists() else []
        return sorted(filter(_VERSION_NAME_PATTERN.fullmatch, names))

    def _marker(self, folder: str) -> StoragePath:
        return StoragePath(self._spark, f"{folder}/_SUCCESS")


class StoredTable:
    """A table with atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.versions = VersionStore(spark, folder)
        self._spark = spark
        self._folder = folder
        self._file_format = file_format
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version_dirs = self.versions.current()
        if not version_dirs:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder}.")
        return self._load(version_dirs)

    def read_or_start(self, initial_df: DataFrame) -> DataFrame:
        """Read the table, initializing it with `initial_df` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._write(df, "full")

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return only the appended rows, read back from storage."""
        return self._write(df, "more")

    def _write(self, df: DataFrame, kind: Literal["full", "more"]) -> DataFrame:
        folder = self.versions.add(kind, df.write.format(self._file_format).save)
        self._schema = df.schema
        return self._load([folder])

    def _load(self, version_dirs: list[str]) -> DataFrame:
        paths = [escape_glob(folder) for folder in version_dirs]
        return self._spark.read.load(
            paths, format=self._file_format, schema=self._schema
        )


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `order` value for each key.

    Upserts write only the incoming rows, and reads deduplicate by key. Batches can therefore
    arrive out of order or be replayed, and small upserts into a large table stay cheap. Once the
    table spans `max_folders` version directories, the next upsert compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: str,
        max_folders: int = 16,
    ):
        self.stored = StoredTable(spark, folder)
        self._keys = keys
        self._order = order
        self._max_folders = max_folders

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        return self._winners(self.stored.read())

    def upsert(self, updates_df: DataFrame) -> None:
        if len(self.stored.versions.current()) < self._max_folders:
            self.stored.append(self._winners(updates_df))
        else:
            self.stored.replace(
                self._winners(updates_df.unionByName(self.stored.read()))
            )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)
