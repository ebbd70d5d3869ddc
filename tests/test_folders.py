"""Tests for reading table folders by provider and path, using synthetic logs and manifests."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from metaferry.sources.declared import parse_schema_tree
from metaferry.sources.exports import Exports
from metaferry.sources.file_listing import list_files
from metaferry.sources.folders import (
    LOSSLESS_OPTIONS,
    TableFolder,
    read_folder_content,
    read_folder,
    write_folder,
)
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.transactional import files
from metaferry.sources.transactional.iceberg import AVRO
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import assert_matches_sql, assert_rows_equal, rows


def write_file(
    path: Path, columns: dict[str, list], field_ids: tuple[int, ...] = ()
) -> str:
    table = pa.table(columns)
    if field_ids:
        field_metadata = [{"PARQUET:field_id": str(field_id)} for field_id in field_ids]
        table = table.cast(
            pa.schema(map(pa.Field.with_metadata, table.schema, field_metadata))
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def read_folder_rows(
    spark, provider: str, folder: Path, **folder_kwargs: str
) -> list[tuple]:
    parts = read_folder_content(
        spark, TableFolder(provider, str(folder), **folder_kwargs)
    ).parts
    return sorted(row for part in parts for row in rows(part).elements())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("provider", LOSSLESS_OPTIONS)
def test_round_trip_preserves_all_values(spark, exports, output_dir, provider):
    data_dir = exports(
        table_rows=EdgeCaseEstateGenerator(seed=9).exports()["table_rows"]
    )
    data_columns = ["row_id", "column_a", "column_b", "amount", "updated_at"]
    source_df = Exports(spark, data_dir)["table_rows"].select(
        *data_columns, "batch_code"
    )
    write_folder(source_df, provider, output_dir, ["batch_code"])
    expected_sql = f"SELECT {', '.join(data_columns)}, nullif(batch_code, '') AS batch_code FROM table_rows"
    assert_matches_sql(
        read_folder(spark, provider, output_dir, source_df.schema),
        expected_sql,
        data_dir,
    )


def test_merges_file_schemas_and_reads_partition_values_as_strings(spark, tmp_path):
    write_file(tmp_path / "day=01" / "zone=a%2Fb" / "old.parquet", {"id": [1]})
    write_file(
        tmp_path / "day=1" / "zone=c" / "new.parquet", {"id": [2], "note": ["x"]}
    )
    (tmp_path / "day=0").mkdir()
    assert read_folder_rows(spark, "parquet", tmp_path) == [
        (1, None, "01", "a/b"),
        (2, "x", "1", "c"),
    ]


def test_headerless_csv_preserves_all_rows(spark, tmp_path):
    for start in (0, 5):
        (tmp_path / f"{start}.csv").write_text(
            "".join(f"{n};x\n" for n in range(start, start + 5))
        )
    with pytest.raises(ValueError, match="HEADER_UNKNOWN"):
        read_folder_rows(spark, "csv", tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_folder(spark, "csv", str(tmp_path), "line string").collect()

    schema_kwargs = {
        "schema_tree": StructType.fromDDL("id int, note string").treeString()
    }
    actual = read_folder_rows(
        spark, "csv", tmp_path, storage_options="[sep=;]", **schema_kwargs
    )
    assert actual == [(n, "x") for n in range(10)]
    assert (
        len(read_folder_rows(spark, "csv", tmp_path, storage_options="[header=false]"))
        == 10
    )


def test_schema_tree_is_parsed_unless_truncated(spark):
    schema = StructType.fromDDL(
        """`a: b` bigint, key decimal(9,2), s struct<`x``y`: smallint, e: struct<>>,
        m map<struct<k: int>, array<map<string, timestamp_ntz>>>, `größe` varchar(3)"""
    )
    assert (
        parse_schema_tree(f"Schema: {schema.treeString()}".replace("\n", "\r\n"))
        == schema
    )
    assert parse_schema_tree(f"Schema: {schema.treeString()[:-9]}") is None


def test_list_files_includes_empty_hidden_and_nested_files(spark, tmp_path):
    sizes = {
        "t/_SUCCESS": 0,
        "t/.hidden": 1,
        "t/p=a%2Fb c/[1]/empty": 0,
        "t/p=1/data": 3,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    # The mount is only in the session's Hadoop configuration, so the executors cannot list it.
    mount_key = "fs.viewfs.mounttable.listed.link./lake"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    base_paths = [str(tmp_path), "viewfs://listed/lake"]
    roots = [(f"{base_path}/t/",) for base_path in base_paths] + [
        (f"{tmp_path}/missing",)
    ]
    files_df = list_files(create_local_dataframe(spark, roots, "root string"))
    expected = [
        (f"{base_path}/{name}", size)
        for base_path in base_paths
        for name, size in sizes.items()
    ]
    assert_rows_equal(
        files_df.selectExpr("folder || '/' || file_name", "size_bytes"), expected
    )


def make_delta_column(name: str, data_type: str, **column_mapping: str) -> dict:
    metadata = {
        f"delta.columnMapping.{key}": value for key, value in column_mapping.items()
    }
    return {"name": name, "type": data_type, "nullable": True, "metadata": metadata}


def make_initial_delta_actions(*columns: dict, **protocol) -> list[dict]:
    metadata = {
        "schemaString": json.dumps({"type": "struct", "fields": columns}),
        "partitionColumns": [column["name"] for column in columns[1:]],
        "configuration": {"team": "shop"},
    }
    versions = {"minReaderVersion": 1, "minWriterVersion": 2}
    return [{"protocol": versions | protocol}, {"metaData": metadata}]


def write_delta_commit(folder: Path, version: int, *actions: dict) -> None:
    (folder / "_delta_log").mkdir(parents=True, exist_ok=True)
    (folder / "_delta_log" / f"{version:020}.json").write_text(
        "\n".join(map(json.dumps, actions))
    )


def add(path: str, **partition_values: str | None) -> dict:
    return {"add": {"path": path, "partitionValues": partition_values}}


def test_delta_reads_only_active_files_from_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "FILES_PER_PART", 2)
    for row_id, name in enumerate(
        ["removed", "back again", "x%2Fy/a+b", "null", "never logged"]
    ):
        write_file(tmp_path / name, {"id": [row_id]})
    initial_actions = make_initial_delta_actions(
        make_delta_column("id", "long"), make_delta_column("part", "string")
    )
    write_delta_commit(
        tmp_path,
        0,
        *initial_actions,
        add("removed", part="0"),
        add("back%20again", part="01"),
    )
    write_delta_commit(
        tmp_path,
        1,
        {"remove": {"path": "removed"}},
        {"remove": {"path": "back%20again"}},
    )
    write_delta_commit(
        tmp_path, 2, add("back%20again", part="01"), add("x%252Fy/a+b", part="x/y")
    )
    write_delta_commit(tmp_path, 3, add((tmp_path / "null").as_uri(), part=None))

    assert read_folder_rows(spark, "DELTA", tmp_path) == [
        (1, "01"),
        (2, "x/y"),
        (3, None),
    ]
    layout = read_folder_content(spark, TableFolder("delta", str(tmp_path))).layout
    versions = {"delta.minReaderVersion": "1", "delta.minWriterVersion": "2"}
    versions[files.SOURCE_VERSION_PROPERTY] = "3"
    assert (layout.partition_columns, layout.properties) == (
        ["part"],
        {"team": "shop"} | versions,
    )


def test_delta_supports_checkpoints_and_column_mapping(spark, tmp_path):
    for row_id in range(3):
        write_file(tmp_path / f"f{row_id}", {"col-7": [row_id]})
    protocol, metadata = make_initial_delta_actions(
        make_delta_column("id", "long", physicalName="col-7")
    )
    string_map_type = pa.map_(pa.string(), pa.string())
    metadata_fields = {
        "schemaString": pa.string(),
        "partitionColumns": pa.list_(pa.string()),
    }
    protocol_type = pa.struct(dict.fromkeys(protocol["protocol"], pa.int32()))
    checkpoint = {
        "protocol": pa.array([protocol["protocol"], None], protocol_type),
        "metaData": pa.array(
            [None, metadata["metaData"]],
            pa.struct(metadata_fields | {"configuration": string_map_type}),
        ),
        "add": [{"path": "f0"}, {"path": "f1"}],
    }
    write_file(tmp_path / "_delta_log" / f"{10:020}.checkpoint.parquet", checkpoint)
    write_delta_commit(tmp_path, 11, {"remove": {"path": "f0"}}, add("f2"))
    assert read_folder_rows(spark, "delta", tmp_path) == [(1,), (2,)]
    assert read_folder_content(
        spark, TableFolder("delta", str(tmp_path))
    ).layout.schema.names == ["id"]


@pytest.mark.parametrize(
    ("version", "action", "reason"),
    [
        (2, add("f"), "Commits are missing"),
        (
            1,
            {"add": {"path": "f", "deletionVector": {"storageType": "u"}}},
            "deletion vectors",
        ),
        (
            1,
            {"protocol": {"minReaderVersion": 3, "readerFeatures": ["future"]}},
            "connector",
        ),
    ],
)
def test_delta_rejects_missing_commits_and_unsupported_features(
    spark, tmp_path, version, action, reason
):
    write_delta_commit(
        tmp_path, 0, *make_initial_delta_actions(make_delta_column("id", "long"))
    )
    write_delta_commit(tmp_path, version, action)
    with pytest.raises(ValueError, match=reason):
        read_folder_rows(spark, "delta", tmp_path)


def write_snapshot(spark, folder: Path, version: int, entries: list[tuple]) -> None:
    """Write an Iceberg snapshot with one manifest of `(status, (content, path, format))` entries."""

    def write_avro(name: str, records: list[tuple], schema: str) -> str:
        path = folder / "metadata" / f"{name}-{version}"
        create_local_dataframe(spark, records, schema).coalesce(1).write.save(
            str(path), AVRO
        )
        return str(next(path.glob("part-*")))

    entry_schema = "status int, data_file struct<content: int, file_path: string, file_format: string>"
    manifest = write_avro("manifest", entries, entry_schema)
    manifest_list = write_avro("snap", [(manifest,)], "manifest_path string")
    columns = [
        {"id": 1, "name": "id", "type": "long"},
        {"id": 2, "name": "zone", "type": "string"},
    ]
    partition_fields = [
        {"source-id": 2, "transform": "identity"},
        {"source-id": 1, "transform": "void"},
    ]
    metadata = {
        "format-version": 2,
        "current-schema-id": 0,
        "schemas": [{"schema-id": 0, "type": "struct", "fields": columns}],
        "default-spec-id": 0,
        "partition-specs": [{"spec-id": 0, "fields": partition_fields}],
        "properties": {"team": "shop"},
        "current-snapshot-id": version,
        "snapshots": [{"snapshot-id": version, "manifest-list": manifest_list}],
    }
    (folder / "metadata" / f"v{version}.metadata.json").write_text(json.dumps(metadata))
    (folder / "metadata" / "version-hint.text").write_text(f"{version}\n")


def test_iceberg_reads_current_snapshot_and_resolves_columns_by_field_id(
    spark, tmp_path
):
    def write_data_file(row_id: int, id_column: str) -> tuple:
        columns = {id_column: [row_id], "zone": ["01"]}
        return (
            0,
            write_file(tmp_path / "data" / f"f{row_id}", columns, (1, 2)),
            "PARQUET",
        )

    deleted = write_data_file(0, "id")
    existing = write_data_file(1, "former_name")
    added = write_data_file(2, "id")
    write_snapshot(spark, tmp_path, 9, [(1, deleted), (1, existing)])
    write_snapshot(spark, tmp_path, 10, [(2, deleted), (0, existing), (1, added)])
    assert read_folder_rows(spark, "iceberg", tmp_path) == [(1, "01"), (2, "01")]
    layout = read_folder_content(spark, TableFolder("iceberg", str(tmp_path))).layout
    assert layout.partition_columns == ["zone"]
    versions = {"format-version": "2", files.SOURCE_VERSION_PROPERTY: "10"}
    assert layout.properties == {"team": "shop"} | versions
    assert spark.conf.get("spark.sql.parquet.fieldId.read.enabled") == "false"

    metadata_path = "metadata/v9.metadata.json"
    assert read_folder_rows(
        spark, "iceberg", tmp_path, metadata_path=metadata_path
    ) == [(0, "01"), (1, "01")]
    (tmp_path / "metadata" / "version-hint.text").unlink()
    with pytest.raises(ValueError, match="NO_METADATA_PATH"):
        read_folder_rows(spark, "iceberg", tmp_path)


def test_iceberg_rejects_tables_with_delete_files(spark, tmp_path):
    write_snapshot(spark, tmp_path, 1, [(1, (2, f"{tmp_path}/deletes", "PARQUET"))])
    with pytest.raises(ValueError, match="connector"):
        read_folder_rows(spark, "iceberg", tmp_path)
