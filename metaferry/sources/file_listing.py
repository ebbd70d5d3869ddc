"""Distributed recursive file listing that never collects the full result on one node.

Executors list one directory level at a time, so a table with a million partition directories
parallelizes as well as a million tables. They access storage through PyArrow. If PyArrow cannot
open a directory, due to an unsupported scheme or missing credentials, the driver lists it in
batches using the session's Hadoop configuration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.functions.paths import strip_trailing_slashes
from metaferry.session import get_shuffle_partitions
from metaferry.sources.filesystem import StoragePath
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.workspace import materialize

FILES_PER_PAGE = 100_000

_FOLDERS_PER_TASK = 100
_ENTRY_SCHEMA = (
    "root string, folder string, name string, kind string, size_bytes long, millis long"
)


def list_files(roots_df: DataFrame) -> DataFrame:
    """Return `(root, folder, file_name, size_bytes, modified_at)` for all files under each `root`.

    Includes empty and hidden files, and never opens a file. Missing directories produce no rows.
    """
    pending_df = roots_df.select("root", strip_trailing_slashes("root").alias("folder"))
    num_pending, entry_dfs = roots_df.count(), []
    while num_pending or not entry_dfs:
        num_tasks = min(
            num_pending // _FOLDERS_PER_TASK + 1,
            get_shuffle_partitions(roots_df.sparkSession),
        )
        entries_df = materialize(
            _list_children(pending_df.repartition(num_tasks, "folder").distinct())
        )
        entry_dfs.append(entries_df)
        counts_by_kind = dict(entries_df.groupBy("kind").count().collect())
        if "Unreachable" in counts_by_kind:
            entry_dfs.extend(
                _list_files_on_driver(entries_df.where("kind = 'Unreachable'"))
            )
        subfolder = F.concat_ws("/", "folder", "name").alias("folder")
        pending_df = entries_df.where("kind = 'Directory'").select("root", subfolder)
        num_pending = counts_by_kind.get("Directory", 0)
    files_df = reduce(DataFrame.union, entry_dfs).where("kind = 'File'")
    modified_at = F.timestamp_millis("millis").alias("modified_at")
    return files_df.select(
        "root", "folder", files_df.name.alias("file_name"), "size_bytes", modified_at
    )


def _list_children(folders_df: DataFrame) -> DataFrame:
    """List the immediate children of each directory."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_cols = ("root", "folder", "name", "kind")
        long_cols = ("size_bytes", "millis")
        row_type = pa.struct(
            dict.fromkeys(string_cols, pa.string())
            | dict.fromkeys(long_cols, pa.int64())
        )
        fs_cache = {}
        for batch in batches:
            for root, folder, fs_uri, path in zip(*batch.to_pydict().values()):
                try:
                    if fs_uri not in fs_cache:
                        fs_cache[fs_uri] = fs.FileSystem.from_uri(f"{fs_uri}/")
                    filesystem, base_path = fs_cache[fs_uri]
                    selector = fs.FileSelector(base_path.rstrip("/") + path)
                    children = [
                        (
                            info.base_name,
                            info.type.name,
                            info.size,
                            (info.mtime_ns or 0) // 10**6,
                        )
                        for info in filesystem.get_file_info(selector)
                    ]
                except (OSError, pa.ArrowException):
                    children = [(None, "Unreachable", None, None)]
                for page in batched(children, FILES_PER_PAGE):
                    entries = pa.array(
                        [(root, folder, *entry) for entry in page], row_type
                    )
                    yield pa.RecordBatch.from_struct_array(entries)

    uri_pattern = r"(?s)\A(\w+:(?://[^/]*)?)?(.*)"
    default_fs_uri = (
        StoragePath(folders_df.sparkSession, "/").qualified().removesuffix("/")
    )
    explicit_fs_uri = F.nullif(F.regexp_extract("folder", uri_pattern, 1), F.lit(""))
    fs_uri = F.coalesce(explicit_fs_uri, F.lit(default_fs_uri))
    resolved_df = folders_df.withColumns(
        {
            "store": F.regexp_replace(fs_uri, r"\As3[an]:", "s3:"),
            "path": F.regexp_extract("folder", uri_pattern, 2),
        }
    )
    return resolved_df.mapInArrow(list_folders, _ENTRY_SCHEMA)


def _list_files_on_driver(folders_df: DataFrame) -> Iterator[DataFrame]:
    spark = folders_df.sparkSession

    def walk(root: str, folder: str) -> Iterator[tuple]:
        for name, is_folder, size, mtime_ms in StoragePath(spark, folder).children():
            if is_folder:
                yield from walk(root, f"{folder}/{name}")
            else:
                yield root, folder, name, "File", size, mtime_ms

    existing_folders = (
        row
        for row in folders_df.toLocalIterator()
        if StoragePath(spark, row.folder).exists()
    )
    files = (file for row in existing_folders for file in walk(row.root, row.folder))
    return (
        materialize(create_local_dataframe(spark, page, _ENTRY_SCHEMA))
        for page in batched(files, FILES_PER_PAGE)
    )
