"""Listings and logs exported from a metastore, each stored as `<data_dir>/<name>.parquet`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from metaferry.sources.filesystem import StoragePath, escape_glob
from metaferry.sources.local import create_local_dataframe

_TABLE_LISTING_SCHEMA = (
    "database_name string, table_name string, is_temporary boolean, information string"
)

# Declared rather than inferred, so that empty exports and all-null columns keep their types.
SCHEMAS = {
    "schema_listing": """
        database_name string, catalog_name string, description string, location_uri string""",
    "source_tables": _TABLE_LISTING_SCHEMA,
    "target_tables": _TABLE_LISTING_SCHEMA,
    "table_changes": """
        change_id bigint, changed_at timestamp, change_kind string, database_name string,
        table_name string, information string""",
    "storage_files": "folder string, file_name string, size_bytes bigint, modified_at timestamp",
    "table_rows": """
        row_id bigint, catalog_name string, database_name string, table_name string, column_a int,
        column_b string, amount decimal(18,2), updated_at timestamp, tags array<string>,
        detail struct<origin:string,retries:int>, batch_code string""",
    "outcome_log": """
        attempt_id bigint, started_at timestamp, run_id bigint, step_name string,
        database_name string, table_name string, duration_ms bigint, message string""",
    "securables": """
        securable_id bigint, securable_type string, full_name string, catalog_id bigint,
        schema_id bigint, created_by string, storage_url string""",
    "principal_directory": """
        principal_name string, principal_type string, is_admin boolean, is_active boolean,
        member_of array<string>""",
    "grant_log": """
        seq bigint, issued_at timestamp, verb string, privilege_list string, securable_id bigint,
        grantee string, grantor string""",
    "access_log": """
        access_id bigint, accessed_at timestamp, principal_name string, verb string,
        typed_name string, default_catalog string, default_schema string""",
    "sql_statements": """
        statement_id bigint, issued_at timestamp, session_id bigint, principal_name string,
        statement_text string""",
    "view_definitions": """
        view_id bigint, database_name string, table_name string, default_schema string,
        column_names array<string>, view_text string, namespace string""",
    "table_folders": "root string",
    "scan_failures": "database_name string, table_name string, error string",
}


@dataclass(frozen=True)
class Exports:
    """Read and write the exports under `data_dir`. Each is a Parquet file or directory."""

    spark: SparkSession
    data_dir: str
    schemas: Mapping[str, str] = field(default_factory=SCHEMAS.copy)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            escape_glob(self._path(name))
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the export, or return an empty DataFrame if it does not exist yet."""
        exists = StoragePath(self.spark, self._path(name)).exists()
        return (
            self[name]
            if exists
            else create_local_dataframe(self.spark, [], self.schemas[name])
        )

    def create(self, name: str) -> None:
        """Create a new, empty export."""
        export_dir = StoragePath(self.spark, self._path(name))
        if export_dir.exists():
            raise FileExistsError(self._path(name))
        export_dir.make_folder()

    def append(self, name: str, data: DataFrame | Sequence[tuple]) -> None:
        """Append a DataFrame, or a few tuples as a single file, to an export directory."""
        if not isinstance(data, DataFrame):
            data = create_local_dataframe(
                self.spark, data, self.schemas[name]
            ).coalesce(1)
        data.write.mode("append").parquet(self._path(name))

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read the export as a streaming DataFrame that picks up new files as they arrive."""
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        pattern = f"{escape_glob(str(self.data_dir))}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(self.schemas[name])
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
