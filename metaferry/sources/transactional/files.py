"""Shared table format helpers for resolving file paths and batching them for Spark readers."""

from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metaferry.sources.filesystem import escape_glob

FILES_PER_PART = 20_000

SOURCE_VERSION_PROPERTY = "metaferry.source_version"

_RESERVED_PROPERTIES = ("comment", "external", "location", "owner", "path", "provider")


def iter_file_batches(files_df: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Fetch file rows in bounded batches, since readers need paths as a list on the driver."""
    return batched(files_df.toLocalIterator(), FILES_PER_PART)


def get_escaped_paths(batch: tuple[Row, ...]) -> list[str]:
    return [escape_glob(file.path) for file in batch]


def located(path: Column, folder: str, former_location: str | None) -> Column:
    """Resolve relative paths against `folder` and rebase paths under `former_location` onto it."""
    if former_location:
        former_prefix = f"{former_location.rstrip('/')}/"
        relative_path = F.substr(path, F.lit(len(former_prefix) + 1))
        path = F.when(path.startswith(former_prefix), relative_path).otherwise(path)
    return F.when(path.rlike(r"\A(?:/|\w+:/)"), path).otherwise(
        F.concat(F.lit(f"{folder}/"), path)
    )


def build_copy_properties(
    properties: Mapping[str, str], version: int | None
) -> dict[str, str]:
    """Return `properties` plus the source version, prefixing Spark-reserved keys with `source.`."""
    version_property = (
        {} if version is None else {SOURCE_VERSION_PROPERTY: str(version)}
    )
    prefixed_names = {name: f"source.{name}" for name in _RESERVED_PROPERTIES}
    return {
        prefixed_names.get(name, name): value for name, value in properties.items()
    } | version_property
