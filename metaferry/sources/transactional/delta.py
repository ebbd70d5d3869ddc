"""Read the current snapshot of a Delta table using the published transaction log protocol."""

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metaferry.functions.names import quote
from metaferry.operators.keyed import latest_per_key
from metaferry.sources.filesystem import StoragePath, escape_glob
from metaferry.sources.layout import TableContent, TableLayout
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.transactional.files import (
    located,
    get_escaped_paths,
    iter_file_batches,
    build_copy_properties,
)

_ACTIONS_SCHEMA = """
    add struct<path: string, partitionValues: map<string,string>,
               deletionVector: struct<storageType: string>>,
    remove struct<path: string>,
    metaData struct<description: string, schemaString: string, partitionColumns: array<string>,
                    configuration: map<string,string>>,
    protocol struct<minReaderVersion: int, minWriterVersion: int, readerFeatures: array<string>>"""

_PARTITION_VALUES_SCHEMA = "_path string, _values map<string,string>"

_COMMIT_FILE_PATTERN = re.compile(r"(\d{20})\.json")
_CHECKPOINT_FILE_PATTERN = re.compile(
    r"(\d{20})\.checkpoint(?:\.\d{10}\.(\d{10}))?\.parquet"
)

# The highest reader version and the features that still allow reading a table as plain Parquet.
_MAX_READER_VERSION = 3
_SUPPORTED_READER_FEATURES = {
    "columnMapping",
    "deletionVectors",
    "timestampNtz",
    "vacuumProtocolCheck",
}


def read_current_snapshot(
    spark: SparkSession, folder: str, former_location: str | None = None
) -> TableContent:
    """Return the latest table definition in the Delta log and the rows of the active files."""
    actions_df, version = _read_log_actions(spark, f"{folder}/_delta_log")
    latest_action_exprs = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("version")))
        for name in ("metaData", "protocol")
    ]
    summary_df = actions_df.agg(*latest_action_exprs, F.count("add.deletionVector"))
    metadata, protocol, deletion_vector_count = summary_df.first()
    unsupported_features = (
        set(protocol.readerFeatures or ()) - _SUPPORTED_READER_FEATURES
    )
    if protocol.minReaderVersion > _MAX_READER_VERSION or unsupported_features:
        raise ValueError(f"The table needs the Delta connector: {protocol}.")
    files_df = _list_active_files(actions_df, folder, former_location)
    if deletion_vector_count and not files_df.dropna(subset="deletionVector").isEmpty():
        raise ValueError(
            "The table has deletion vectors and needs the Delta connector."
        )

    protocol_properties = {
        "delta.minReaderVersion": str(protocol.minReaderVersion),
        "delta.minWriterVersion": str(protocol.minWriterVersion),
    }
    layout = TableLayout(
        StructType.fromJson(json.loads(metadata.schemaString)),
        "delta",
        metadata.partitionColumns,
        comment=metadata.description,
        properties=build_copy_properties(
            (metadata.configuration or {}) | protocol_properties, version
        ),
    )
    physical_schema = StructType.fromJson(
        json.loads(metadata.schemaString, object_hook=_physical_name)
    )
    return TableContent(
        layout,
        (
            _read_data_files(spark, batch, layout, physical_schema)
            for batch in iter_file_batches(files_df)
        ),
    )


def _read_log_actions(spark: SparkSession, log_dir: str) -> tuple[DataFrame, int]:
    """Return versioned actions from the last complete checkpoint onward, and the latest version."""
    commit_versions = set()
    checkpoints = defaultdict(list)
    for name in StoragePath(spark, log_dir).child_names():
        if match := _COMMIT_FILE_PATTERN.fullmatch(name):
            commit_versions.add(int(match[1]))
        elif match := _CHECKPOINT_FILE_PATTERN.fullmatch(name):
            checkpoints[int(match[1]), int(match[2] or 1)].append(
                escape_glob(f"{log_dir}/{name}")
            )
    complete_checkpoints = [
        (version, files)
        for (version, num_parts), files in checkpoints.items()
        if len(files) == num_parts
    ]
    checkpoint_version, checkpoint_files = max(complete_checkpoints, default=(-1, []))
    replay_versions = range(
        checkpoint_version + 1, max([0, checkpoint_version, *commit_versions]) + 1
    )
    if not commit_versions.issuperset(replay_versions):
        raise ValueError(f"Commits are missing from {log_dir}.")

    def load_actions(file_format: str, paths: list[str]) -> DataFrame:
        version = F.substring("_metadata.file_name", 1, 20).cast("bigint")
        actions_df = spark.read.load(
            paths, file_format, _ACTIONS_SCHEMA, mode="FAILFAST"
        )
        return actions_df.withColumn("version", version)

    commit_files = [
        escape_glob(f"{log_dir}/{version:020}.json") for version in replay_versions
    ]
    return (
        load_actions("parquet", checkpoint_files).unionByName(
            load_actions("json", commit_files)
        ),
        replay_versions.stop - 1,
    )


def _list_active_files(
    actions_df: DataFrame, folder: str, former_location: str | None
) -> DataFrame:
    # Updating a deletion vector removes and re-adds a file in one commit, so adds take precedence.
    action_order = F.struct("version", F.col("add").isNotNull().alias("is_add"))
    file_actions_df = actions_df.select(
        F.coalesce("add.path", "remove.path").alias("uri"),
        action_order.alias("turn"),
        "add",
    ).dropna(subset="uri")
    active_files_df = latest_per_key(file_actions_df, ["uri"], "turn").where(
        "turn.is_add"
    )
    return active_files_df.select(
        located(_decode_uri(F.col("uri")), folder, former_location).alias("path"),
        "add.partitionValues",
        "add.deletionVector",
    )


def _read_data_files(
    spark: SparkSession,
    files: tuple[Row, ...],
    layout: TableLayout,
    physical_schema: StructType,
) -> DataFrame:
    """Read files using `physical_schema` and add partition values, which only the log stores."""
    partition_values = F.coalesce(
        "_values", F.raise_error("A file's partition values were not found.")
    )
    file_schema, columns = StructType(), []
    for logical_field, physical_field in zip(
        layout.schema.toNullable(), physical_schema
    ):
        if logical_field.name in layout.partition_columns:
            value = F.nullif(partition_values[physical_field.name], F.lit(""))
        else:
            value = F.col(quote(physical_field.name))
            file_schema.add(physical_field)
        columns.append(value.cast(logical_field.dataType).alias(logical_field.name))

    df = spark.read.schema(file_schema).parquet(
        *get_escaped_paths(files), recursiveFileLookup=True
    )
    if layout.partition_columns:
        # There is one row per file in this batch, so the broadcast size is bounded.
        partition_values_df = create_local_dataframe(
            spark,
            [(file.path, file.partitionValues) for file in files],
            _PARTITION_VALUES_SCHEMA,
        )
        source_path = _decode_uri(df.metadataColumn("_metadata")["file_path"])
        df = df.join(
            F.broadcast(partition_values_df),
            _strip_scheme_and_host(source_path)
            == _strip_scheme_and_host(F.col("_path")),
            "left",
        )
    return df.select(*columns)


def _physical_name(node: dict) -> dict:
    """Replace a field's logical name with its physical name if column mapping defines one."""
    name = node.get("metadata", {}).get("delta.columnMapping.physicalName")
    return node | {"name": name} if name else node


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _strip_scheme_and_host(path: Column) -> Column:
    """Strip the URI scheme and host, which the log and the reader may format differently."""
    return F.regexp_replace(path, r"\A\w+:(?://[^/]*)?", "")
