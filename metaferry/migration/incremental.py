"""Incremental table copies that skip files already copied.

Large tables mostly grow by adding files. Each copy stores a modification-time watermark in a table
property, along with a checksum of the copied files' paths, sizes and modification times. If those
source files are unchanged, only newer files are read. Any other change triggers a full copy.
"""

import json
import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.functions.paths import path_relative_to
from metaferry.migration.copies import copy_table
from metaferry.sources.catalog import Catalog
from metaferry.sources.file_listing import list_files
from metaferry.sources.layout import TableContent
from metaferry.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

COPIED_FILES_PROPERTY = "metaferry.copied_files"

# Matches path segments that Spark's readers skip. Partition folders may start with an underscore.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))"


class _FileSnapshot(NamedTuple):
    """The latest modification time (in milliseconds) and combined checksum of a set of files."""

    until: int | None
    checksum: int | None


def copy_incrementally(
    destination: Catalog, schema: str, table: str, content: TableContent
) -> None:
    """Copy a live table's `content` into a managed table, reading only new files when possible.

    No other writer may modify the destination table between calls.
    """
    source_df = content.rows
    if not (source_df and content.folders and _has_file_metadata(source_df)):
        copy_table(destination, schema, table, content)
        return

    previous = _load_file_snapshot(destination, schema, table)
    current, checksum_at_watermark = _snapshot_files(content, previous.until)
    is_append_only = (
        previous.until is not None and checksum_at_watermark == previous.checksum
    )
    if is_append_only and current == previous:
        return

    # Files that arrive after the snapshot are picked up by the next call.
    snapshot_df = source_df.where(_is_modified_at_or_before(source_df, current.until))
    if is_append_only:
        log.info("%s takes only the new files", destination.table_id(schema, table))
        # Clear the snapshot first, so an interrupted append causes a full copy, not duplicate rows.
        _save_file_snapshot(destination, schema, table, _FileSnapshot(None, None))
        destination.append(
            schema,
            table,
            snapshot_df.where(~_is_modified_at_or_before(source_df, previous.until)),
        )
    else:
        copy_table(destination, schema, table, replace(content, parts=[snapshot_df]))
    _save_file_snapshot(destination, schema, table, current)


def _has_file_metadata(df: DataFrame) -> bool:
    """Return whether `df` exposes file metadata. Connectors and Hive readers do not provide it."""
    try:
        df.select(_file_metadata_column(df, "file_modification_time"))
    except AnalysisException:
        return False
    return True


def _file_metadata_column(df: DataFrame, name: str) -> Column:
    return df.metadataColumn("_metadata")[name]


def _is_modified_at_or_before(df: DataFrame, millis: int | None) -> Column:
    """Build a modification-time predicate that prunes files without opening them."""
    cutoff = F.timestamp_millis(F.lit(millis).cast("bigint"))
    return _file_metadata_column(df, "file_modification_time") <= cutoff


def _snapshot_files(
    content: TableContent, watermark: int | None
) -> tuple[_FileSnapshot, int | None]:
    """Snapshot all data files and checksum those modified up to `watermark`, without opening any."""
    spark = content.rows.sparkSession
    roots = create_local_dataframe(
        spark, list(content.folders().items()), "partition string, root string"
    )
    path = F.concat_ws("/", "folder", "file_name")
    files = (
        list_files(roots)
        .where(~path_relative_to(path, "root").rlike(_HIDDEN_PATH_PATTERN))
        .join(roots, "root")
        .withColumn("millis", F.unix_millis("modified_at"))
    )
    # Hash the partition and table definition too: changing either changes the rows a file yields.
    definition = F.lit(content.layout.definition())
    file_hash = F.xxhash64(path, "size_bytes", "millis", "partition", definition)
    old_file_hash = F.when(F.col("millis") <= watermark, file_hash)
    *current, checksum = files.agg(
        F.max("millis"), F.bit_xor(file_hash), F.bit_xor(old_file_hash)
    ).first()
    return _FileSnapshot(*current), checksum


def _load_file_snapshot(destination: Catalog, schema: str, table: str) -> _FileSnapshot:
    exists = destination.has_table(schema, table)
    snapshot_json = exists and destination.properties(schema, table).get(
        COPIED_FILES_PROPERTY
    )
    return (
        _FileSnapshot(**json.loads(snapshot_json))
        if snapshot_json
        else _FileSnapshot(None, None)
    )


def _save_file_snapshot(
    destination: Catalog, schema: str, table: str, snapshot: _FileSnapshot
) -> None:
    destination.set_property(
        schema, table, COPIED_FILES_PROPERTY, json.dumps(snapshot._asdict())
    )
