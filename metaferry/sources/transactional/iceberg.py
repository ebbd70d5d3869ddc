"""Read the current snapshot of an Iceberg table using versions 1 and 2 of the published spec."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from metaferry.functions.names import quote
from metaferry.session import clone_session
from metaferry.sources.filesystem import StoragePath, escape_glob
from metaferry.sources.layout import TableContent, TableLayout
from metaferry.sources.transactional.files import (
    located,
    get_escaped_paths,
    iter_file_batches,
    build_copy_properties,
)
from metaferry.sources.workspace import materialize

# Spark ships this reader, but only the optional Avro package registers the short name `avro`.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_MANIFEST_ENTRY_SCHEMA = (
    "status int, data_file struct<content: int, file_path: string, file_format: string>"
)
_DELETED_STATUS = 2

# Match columns by field ID so that renamed columns still resolve in older files.
_FIELD_ID_READ_CONF = "spark.sql.parquet.fieldId.read.enabled"

# Iceberg primitive types, excluding decimals, mapped to the types Spark reads from Parquet.
_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "timestamptz": TimestampType(),
    "string": StringType(),
    "binary": BinaryType(),
}


def current_version(
    spark: SparkSession,
    folder: str,
    metadata_path: str | None = None,
    former_location: str | None = None,
) -> TableContent:
    """Return the current table definition and the rows of the current snapshot.

    The newest metadata file may come from a failed commit, so the current one must be identified
    by the catalog's `metadata_path` or, for a table without a catalog, by `version-hint.text`.
    """
    resolve_path = partial(located, folder=folder, former_location=former_location)
    metadata_path_expr = resolve_path(
        F.lit(metadata_path or _resolve_version_hint(spark, folder))
    )
    metadata = json.loads(
        _read_text_file(
            spark, spark.sql("SELECT 1").select(metadata_path_expr).first()[0]
        )
    )
    if metadata["format-version"] > 2:
        raise ValueError("Format versions after 2 need the Iceberg connector.")
    schema = (
        _get_current_entry(metadata, "schemas", "schema-id", "current-schema-id")
        or metadata["schema"]
    )
    spec = _get_current_entry(metadata, "partition-specs", "spec-id", "default-spec-id")
    snapshot = _get_current_entry(
        metadata, "snapshots", "snapshot-id", "current-snapshot-id"
    )

    names_by_id = {column["id"]: column["name"] for column in schema["fields"]}
    partition_columns = [
        names_by_id[field["source-id"]]
        for field in (spec["fields"] if spec else metadata["partition-spec"])
        if field["transform"] == "identity" and field["source-id"] in names_by_id
    ]
    properties = metadata.get("properties", {})
    properties["format-version"] = str(metadata["format-version"])
    layout = TableLayout(
        _to_spark_type(schema),
        "iceberg",
        partition_columns,
        comment=properties.get("comment"),
        properties=build_copy_properties(
            properties, snapshot and snapshot["snapshot-id"]
        ),
    )
    file_dfs = (
        _list_active_files(spark, snapshot["manifest-list"], resolve_path)
        if snapshot
        else []
    )
    return TableContent(layout, _read_file_batches(spark, file_dfs, layout))


def _resolve_version_hint(spark: SparkSession, folder: str) -> str:
    hint_path = f"{folder}/metadata/version-hint.text"
    if not StoragePath(spark, hint_path).exists():
        raise ValueError(
            "[NO_METADATA_PATH] Only the table's catalog knows its current version."
        )
    return f"metadata/v{int(_read_text_file(spark, hint_path))}.metadata.json"


def _read_text_file(spark: SparkSession, path: str) -> str:
    return spark.read.text(escape_glob(path), wholetext=True).first().value


def _get_current_entry(
    metadata: dict, list_key: str, id_key: str, current_id_key: str
) -> dict | None:
    current_id = metadata.get(current_id_key)
    return next(
        (entry for entry in metadata.get(list_key, []) if entry[id_key] == current_id),
        None,
    )


def _list_active_files(
    spark: SparkSession, manifest_list: str, resolve_path: Callable[[Column], Column]
) -> list[DataFrame]:
    """Return a snapshot's data file paths, validating all active entries before reading data."""
    manifest_list_path = (
        spark.sql("SELECT 1").select(resolve_path(F.lit(manifest_list))).first()[0]
    )
    manifests_df = spark.read.load(
        escape_glob(manifest_list_path), AVRO, "manifest_path string"
    )
    file_dfs = []
    for manifest_batch in iter_file_batches(
        manifests_df.select(resolve_path(F.col("manifest_path")).alias("path"))
    ):
        entries_df = spark.read.load(
            get_escaped_paths(manifest_batch), AVRO, _MANIFEST_ENTRY_SCHEMA
        )
        active_files_df = materialize(
            entries_df.where(entries_df.status != _DELETED_STATUS).select("data_file.*")
        )
        if not active_files_df.where(
            "content != 0 OR upper(file_format) != 'PARQUET'"
        ).isEmpty():
            raise ValueError(
                "Delete files and non-Parquet data need the Iceberg connector."
            )
        file_dfs.append(
            active_files_df.select(
                resolve_path(active_files_df.file_path).alias("path")
            )
        )
    return file_dfs


def _read_file_batches(
    spark: SparkSession, file_dfs: list[DataFrame], layout: TableLayout
) -> Iterator[DataFrame]:
    reader = clone_session(spark, {_FIELD_ID_READ_CONF: "true"}).read.schema(
        layout.schema
    )
    string_partition_columns = [
        n for n in layout.partition_columns if layout.schema[n].dataType == StringType()
    ]
    empty_value_error = F.raise_error(
        "A partition folder cannot tell empty text from null."
    )
    validated_columns = {
        n: F.when(F.col(quote(n)) == "", empty_value_error).otherwise(F.col(quote(n)))
        for n in string_partition_columns
    }
    for files in (
        batch for files_df in file_dfs for batch in iter_file_batches(files_df)
    ):
        yield reader.parquet(
            *get_escaped_paths(files), recursiveFileLookup=True
        ).withColumns(validated_columns)


def _to_spark_type(iceberg_type: dict | str) -> DataType:
    match iceberg_type:
        case {"type": "struct", "fields": fields}:
            return StructType([_to_spark_field(field) for field in fields])
        case {"type": "list", "element": element}:
            return ArrayType(_to_spark_type(element))
        case {"type": "map", "key": key, "value": value}:
            return MapType(_to_spark_type(key), _to_spark_type(value))
        case str() if iceberg_type.startswith("decimal"):
            return DecimalType(*map(int, re.findall(r"\d+", iceberg_type)))
        case str() if iceberg_type in _PRIMITIVE_TYPES:
            return _PRIMITIVE_TYPES[iceberg_type]
    raise ValueError(f"The type {iceberg_type} needs the Iceberg connector.")


def _to_spark_field(field: dict) -> StructField:
    metadata = {"parquet.field.id": field["id"]}
    if "doc" in field:
        metadata["comment"] = field["doc"]
    return StructField(field["name"], _to_spark_type(field["type"]), metadata=metadata)
