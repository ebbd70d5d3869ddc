"""Inventory jobs over a folder of metastore exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import DESTINATION_CATALOG, SOURCE_CATALOG, TABLE_KEY
from metaferry.inventory import changes, columns, listing, quality, snapshot
from metaferry.sources.exports import Exports
from metaferry.sources.stored import StoredTable
from metaferry.sources.workspace import resolve_output_folder


def inventory_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    allow_list: Sequence[str] = (),
    save: bool = False,
    save_location: str = snapshot.DEFAULT_SAVE_LOCATION,
    output_dir: str | None = None,
) -> DataFrame:
    """List the source catalog's schemas, and optionally save them as `database_metadata`."""
    output_schema = (
        snapshot.prepare_save_location(spark, save_location, output_dir)
        if save
        else None
    )
    schema_listing = Exports(spark, data_dir)["schema_listing"]
    return snapshot.snapshot_schemas(schema_listing, source, allow_list, output_schema)


def inventory_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    save: bool = False,
    save_location: str = snapshot.DEFAULT_SAVE_LOCATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract seven metadata fields per table, and optionally save them as `table_metadata`.

    The saved table keeps the raw `information` column; the returned DataFrame omits it.
    """
    output_schema = (
        snapshot.prepare_save_location(spark, save_location, output_dir)
        if save
        else None
    )
    tables = listing.filter_by_allow_list(
        Exports(spark, data_dir)["source_tables"], allow_list
    )
    return snapshot.snapshot_tables(tables, output_schema).drop("information")


def inventory_table_details(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    save: bool = False,
    save_location: str = snapshot.DEFAULT_SAVE_LOCATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure each stored table, and on request save the figures as `table_detail_metadata`."""
    output_schema = (
        snapshot.prepare_save_location(spark, save_location, output_dir)
        if save
        else None
    )
    exports = Exports(spark, data_dir)
    tables = listing.filter_by_allow_list(exports["source_tables"], allow_list)
    return snapshot.snapshot_table_details(
        tables, exports["storage_files"], output_schema
    )


def inventory_allow_list(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    allow_list: Sequence[str] = (),
) -> DataFrame:
    """List the tables in scope for a migration limited to the allow-listed schemas."""
    exports = Exports(spark, data_dir)
    schemas = listing.filter_by_allow_list(
        listing.get_catalog_schemas(exports["schema_listing"], source), allow_list
    )
    return listing.get_tables_in_schemas(
        listing.filter_by_allow_list(exports["source_tables"], allow_list), schemas
    )


def match_table_names(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """Find tables across all schemas by patterns such as `invoices*|*_bak`."""
    return listing.match_tables(Exports(spark, data_dir)["source_tables"], patterns)


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source entries, tables and schemas by table type and provider, with a grand total."""
    return listing.count_by_type_and_provider(Exports(spark, data_dir)["source_tables"])


def inventory_preview(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG, size: int = 4
) -> DataFrame:
    """Show the first few schemas and tables by name, as a check that the right export was read."""
    exports = Exports(spark, data_dir)
    schemas = listing.get_catalog_schemas(exports["schema_listing"], source)
    return listing.build_preview(schemas, exports["source_tables"], size)


def union_inventories(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
) -> DataFrame:
    """Union both catalogs' entries into one inventory, with quoted SQL identifiers."""
    exports = Exports(spark, data_dir)
    return listing.union_listings(
        {source: exports["source_tables"], destination: exports["target_tables"]}
    )


def parse_fields_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each table's metadata with line-anchored matching, converting times to timestamps."""
    return listing.parse_metadata_strict(Exports(spark, data_dir)["source_tables"])


def strip_schema_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the schema section from each entry's metadata text, keeping only the header."""
    return listing.extract_headers(Exports(spark, data_dir)["source_tables"])


def misparsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inventory fields that were incorrectly parsed from a comment, property or column."""
    return quality.find_misparsed_fields(Exports(spark, data_dir)["source_tables"])


def mislabelled_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Hive tables that would be unreadable if they were registered as Parquet."""
    return quality.find_mislabelled_hive_tables(
        Exports(spark, data_dir)["source_tables"]
    )


def validate_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Split source tables into `clean_inventory` and `quarantine`, and list validation errors."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    schemas = listing.get_catalog_schemas(exports["schema_listing"], source)
    invalid_df = quality.find_invalid_entries(exports["source_tables"], schemas)
    quarantine_df = StoredTable(spark, f"{folder}/quarantine").replace(invalid_df)
    valid_df = quality.get_valid_entries(exports["source_tables"], quarantine_df)
    StoredTable(spark, f"{folder}/clean_inventory").replace(valid_df)
    return quarantine_df.select(*TABLE_KEY, F.explode("problems").alias("problem"))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level columns of all source tables, with type, nullability and partitioning."""
    return columns.parse_columns(Exports(spark, data_dir)["source_tables"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that were added, removed or changed type since a table was migrated."""
    exports = Exports(spark, data_dir)
    return columns.detect_column_drift(
        exports["source_tables"], exports["target_tables"]
    )


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties of all source tables, such as the protocol versions that copies need."""
    return columns.parse_properties(Exports(spark, data_dir)["source_tables"])


def merge_table_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the persisted `tracked_inventory`, avoiding a full rescan."""
    exports = Exports(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    inventory = changes.TrackedListing(spark, f"{folder}/tracked_inventory")
    inventory.start_from(exports["source_tables"])
    inventory.apply(exports["table_changes"])
    return inventory.read()


def table_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of table type, provider and location to `table_history`."""
    history = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/table_history"
    )
    return history.replace(changes.versions(Exports(spark, data_dir)["table_changes"]))
