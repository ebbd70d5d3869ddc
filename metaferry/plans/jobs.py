"""Planning jobs that read a directory of metastore exports.

Jobs that create or sync objects persist the destination registries under `output_dir`. Pass the
same directory to each job so that it sees the changes made by the others.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metaferry.conventions import DESTINATION_CATALOG, SOURCE_CATALOG, TABLE_KEY
from metaferry.inventory.listing import filter_by_allow_list, get_catalog_schemas
from metaferry.plans import batches, routes, statements, sync
from metaferry.plans.registry import Registry, location_outcomes, registered_locations
from metaferry.sources.exports import Exports
from metaferry.sources.stored import StoredTable
from metaferry.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def classify_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    workspace_prefix: str = routes.WORKSPACE_PREFIX,
) -> DataFrame:
    """List the migration routes available for each source table, or the reason none applies."""
    listing = filter_by_allow_list(
        Exports(spark, data_dir)["source_tables"], allow_list
    )
    return routes.assign_routes(listing, workspace_prefix)


def convert_managed_to_external(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    workspace_prefix: str = routes.WORKSPACE_PREFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a `converted_inventory` where managed tables outside workspace storage are external.

    Such tables can then be synced where they lie instead of being copied.
    """
    listing = Exports(spark, data_dir)["source_tables"]
    output_path = resolve_output_folder(spark, output_dir)
    converted_listing = routes.convert_to_external(
        filter_by_allow_list(listing, allow_list), workspace_prefix
    )
    inventory = StoredTable(spark, f"{output_path}/converted_inventory").replace(
        converted_listing
    )
    log.info("%d tables were converted", inventory.where("converted").count())
    return inventory.select(*TABLE_KEY, "location", "old_type", "new_type", "converted")


def migration_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Write `schema_statements` and `table_statements` scripts for review without running them."""
    listing = filter_by_allow_list(
        Exports(spark, data_dir)["source_tables"], allow_list
    )
    output_path = resolve_output_folder(spark, output_dir)
    schema_statements_df = statements.schema_statements(listing, destination)
    table_statements_df = materialize(
        statements.table_statements(listing, source, destination)
    )
    statements.write_script(schema_statements_df, f"{output_path}/schema_statements")
    statements.write_script(table_statements_df, f"{output_path}/table_statements")
    return schema_statements_df.unionByName(table_statements_df)


def sync_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    dry_run: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Write schema-level and table-level sync scripts without running them.

    By default the scripts perform a dry run and are written under `rehearsal`. With
    `dry_run=False`, they apply the sync and are written under `real_run`.
    """
    exports = Exports(spark, data_dir)
    output_path = f"{resolve_output_folder(spark, output_dir)}/{'rehearsal' if dry_run else 'real_run'}"

    def write_sync_script(script_name: str, listing: DataFrame) -> DataFrame:
        statements_df = statements.sync_statements(
            filter_by_allow_list(listing, allow_list), source, destination, dry_run
        )
        statements.write_script(statements_df, f"{output_path}/{script_name}")
        return statements_df

    schema_statements_df = write_sync_script(
        "sync_schema_statements", get_catalog_schemas(exports["schema_listing"], source)
    )
    table_statements_df = write_sync_script(
        "sync_table_statements", exports["source_tables"].where("NOT is_temporary")
    )
    return schema_statements_df.union(table_statements_df)


def path_clone_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `path_clone_statements` script, which clones tables from their storage paths."""
    listing = filter_by_allow_list(
        Exports(spark, data_dir)["source_tables"], allow_list
    )
    statements_df = materialize(statements.path_clone_statements(listing, destination))
    script_path = f"{resolve_output_folder(spark, output_dir)}/path_clone_statements"
    statements.write_script(statements_df.dropna(subset="statement_text"), script_path)
    return statements_df


def schema_owner_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    owner: str | None = None,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `schema_owner_statements` script if an `owner` is given for the new schemas."""
    exports = Exports(spark, data_dir)
    listing = filter_by_allow_list(exports["source_tables"], allow_list)
    existing_schemas = get_catalog_schemas(exports["schema_listing"], destination)
    statements_df = statements.schema_owner_statements(
        listing, existing_schemas, destination, owner
    )
    if owner:
        output_path = resolve_output_folder(spark, output_dir)
        statements.write_script(statements_df, f"{output_path}/schema_owner_statements")
    return statements_df


def external_location_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    credential: str = "migration_credential",
    owner: str | None = None,
) -> DataFrame:
    """Return SQL that creates missing external locations and optionally transfers ownership."""
    exports = Exports(spark, data_dir)
    schemas = get_catalog_schemas(exports["schema_listing"], source)
    outcomes = location_outcomes(schemas, registered_locations(exports["securables"]))
    return statements.location_statements(outcomes, credential, owner)


def clone_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    batch_bytes: int = 10_000_000_000,
) -> DataFrame:
    """Group managed tables that have not been copied yet into batches of about `batch_bytes`."""
    exports = Exports(spark, data_dir)
    listing = filter_by_allow_list(exports["source_tables"], allow_list)
    return batches.assign_copy_batches(
        listing, exports["target_tables"], exports["storage_files"], batch_bytes
    )


def create_external_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Create an external location named after each source schema, unless it already exists."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    schemas = filter_by_allow_list(
        get_catalog_schemas(exports["schema_listing"], source), allow_list
    )
    return registry.create_locations(schemas, exports["securables"])


def create_missing_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Create each schema that has source tables but is missing from the destination."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    listing = filter_by_allow_list(exports["source_tables"], allow_list)
    return registry.create_schemas(listing, exports["schema_listing"], destination)


def register_external_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str = DESTINATION_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Register source tables as external tables in the destination, skipping existing names."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    listing = filter_by_allow_list(exports["source_tables"], allow_list)
    return registry.register_tables(listing, exports["target_tables"], destination)


def sync_tables_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the planned sync action for each table without applying any changes."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    return registry.sync_tables(
        exports["source_tables"], exports["target_tables"], allow_list
    )


def sync_schemas_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Count the planned sync actions per source schema without applying any changes."""
    schemas = filter_by_allow_list(
        get_catalog_schemas(Exports(spark, data_dir)["schema_listing"], source),
        allow_list,
    )
    plan = sync_tables_dry_run(
        spark, data_dir, allow_list=allow_list, output_dir=output_dir
    )
    return sync.count_actions_per_schema(plan, schemas)


def sync_tables_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Sync every eligible table to the destination registry and return the resulting entries."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    listings = exports["source_tables"], exports["target_tables"]
    sync_results = registry.sync_tables(*listings, allow_list, dry_run=False)
    return sync.summarize_synced_entries(registry.tables.read(), sync_results)


def sync_schemas_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    allow_list: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the listed source schemas to the destination registry and count actions per schema."""
    exports = Exports(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, output_dir))
    schemas = filter_by_allow_list(
        get_catalog_schemas(exports["schema_listing"], source), allow_list
    )
    listings = exports["source_tables"], exports["target_tables"]
    sync_results = registry.sync_tables(*listings, allow_list, schemas, dry_run=False)
    return sync.count_actions_per_schema(sync_results, schemas)
