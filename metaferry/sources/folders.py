"""Read and write table directories by provider and path, without a catalog."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from metaferry.functions.names import quote
from metaferry.sources.declared import REDACTED, parse_options, parse_schema_tree
from metaferry.sources.filesystem import StoragePath, escape_glob
from metaferry.sources.layout import TableContent, TableLayout
from metaferry.sources.transactional import delta, iceberg

_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}

# With Spark's defaults, text formats lose microseconds, surrounding whitespace and line breaks.
LOSSLESS_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_FULL_PRECISION_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "csv": {
        **_FULL_PRECISION_TIMESTAMP_OPTIONS,
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text")
_TRANSACTIONAL_FORMATS = ("delta", "iceberg")


class TableFolder(NamedTuple):
    """Metadata for a table directory. Only `provider` and `location` are required.

    `schema_tree`, `partitioning` and `storage_options` are raw text from a table listing.
    `metadata_path` is the catalog's pointer to an Iceberg table's current metadata file, and
    `former_location` is the table's location when the absolute paths in its log were written.
    """

    provider: str | None
    location: str | None
    schema_tree: str | None = None
    partitioning: str | None = None
    storage_options: str | None = None
    metadata_path: str | None = None
    former_location: str | None = None


def write_folder(
    df: DataFrame, provider: str, path: str, partition_columns: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory so that it round-trips losslessly through `read_folder`."""
    writer = df.write.format(provider).options(**_options(provider))
    writer.partitionBy(list(partition_columns)).save(path)


def read_folder(
    spark: SparkSession, provider: str, path: str, schema: StructType | str
) -> DataFrame:
    """Read files in the `write_folder` format, given a schema that includes partition columns.

    CSV files must start with a header row. Use `read_folder_content` for other dialects.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.format(provider).schema(schema).options(**_options(provider))
    if provider.lower() == "csv":
        # Empty fields are always null. A unique sentinel keeps a quoted "" from becoming null too.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(escape_glob(path)).select(*map(quote, schema.names))


def infer_folder_layout(spark: SparkSession, folder: TableFolder) -> TableLayout:
    """Infer the table definition for the files in a directory.

    A declared schema is used as is. Otherwise the schemas of all files are merged, and partition
    columns are typed as strings, since type inference would conflate the partitions `01` and `1`.
    Delta and Iceberg store their own metadata, so their layout has only a provider and location.
    """
    provider, path = _provider_and_path(folder)
    location = StoragePath(spark, path).qualified()
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(location)
    if provider in _TRANSACTIONAL_FORMATS:
        return TableLayout(StructType(), provider, location=location)

    raw_options = parse_options(folder.storage_options)
    redacted_keys = tuple(
        name for name, value in raw_options.items() if value == REDACTED
    )
    options = {
        name: value
        for name, value in raw_options.items()
        if name not in ("path", *redacted_keys)
    }
    if schema := parse_schema_tree(folder.schema_tree):
        escaped_names = re.findall("`((?:[^`]|``)*)`", folder.partitioning or "")
        partition_columns = [name.replace("``", "`") for name in escaped_names]
        partition_columns = partition_columns or _discover_partition_columns(
            spark, path
        )
    elif provider == "csv" and "header" not in map(str.lower, options):
        raise ValueError(
            "[HEADER_UNKNOWN] CSV files need declared columns or the option header."
        )
    else:
        partition_columns = _discover_partition_columns(spark, path)
        reader = spark.read.options(**options).option("mergeSchema", True)
        schema = (
            reader.load(escape_glob(path), provider).drop(*partition_columns).schema
        )
    missing_fields = [
        StructField(n, StringType()) for n in partition_columns if n not in schema.names
    ]
    return TableLayout(
        StructType([*schema, *missing_fields]),
        provider,
        partition_columns,
        location=location,
        options=options,
        withheld=redacted_keys,
    )


def read_folder_content(spark: SparkSession, folder: TableFolder) -> TableContent:
    """Read the table in a directory. For Delta and Iceberg, read the current snapshot."""
    provider, path = _provider_and_path(folder)
    if provider == "delta":
        return delta.read_current_snapshot(spark, path, folder.former_location)
    if provider == "iceberg":
        return iceberg.current_version(
            spark, path, folder.metadata_path, folder.former_location
        )
    layout = infer_folder_layout(spark, folder)
    # The default PERMISSIVE mode would silently turn malformed records into nulls.
    reader = (
        spark.read.schema(layout.schema)
        .option("mode", "FAILFAST")
        .options(**layout.options)
    )
    return TableContent(layout, [reader.load(escape_glob(path), provider)])


def _provider_and_path(folder: TableFolder) -> tuple[str, str]:
    if not folder.provider or not folder.location:
        raise ValueError("A table without provider or location has no files to read.")
    if folder.provider.lower() not in _FILE_FORMATS + _TRANSACTIONAL_FORMATS:
        raise ValueError(
            f"Files of the provider {folder.provider!r} cannot be read by their path."
        )
    return folder.provider.lower(), folder.location.rstrip("/")


def _options(provider: str) -> dict[str, str]:
    if provider.lower() not in LOSSLESS_OPTIONS:
        raise ValueError(
            f"The provider {provider!r} is none of {', '.join(LOSSLESS_OPTIONS)}."
        )
    return LOSSLESS_OPTIONS[provider.lower()]


def _discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer partition columns from the first `name=value` directory chain with a data file."""

    def find_columns(path: str) -> list[str] | None:
        for child in StoragePath(spark, path).child_names():
            name, is_partition, _ = child.partition("=")
            if is_partition and StoragePath(spark, f"{path}/{child}").is_folder():
                if (
                    subpartition_columns := find_columns(f"{path}/{child}")
                ) is not None:
                    return [unquote(name), *subpartition_columns]
            elif not child.startswith(("_", ".")):
                return []
        return None

    return find_columns(folder) or []
