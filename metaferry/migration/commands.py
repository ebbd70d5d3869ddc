"""Migration commands that run against a live destination catalog.

Each command builds a plan first. In dry-run mode (the default) it returns the plan. Otherwise it
executes the plan and returns one outcome per object.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import STORED_TYPES, TABLE_KEY
from metaferry.functions.information import (
    column_trees,
    field,
    normalised_provider,
    schema_section,
    serde_format,
)
from metaferry.functions.names import matches_pattern
from metaferry.functions.text import first_matching_label
from metaferry.inventory.listing import filter_by_allow_list, get_table_definitions
from metaferry.migration.journal import MigrationRun
from metaferry.migration.options import MigrationOptions, RunOptions
from metaferry.migration.sides import CatalogPair
from metaferry.migration.steps import MigrationSteps
from metaferry.operators.joins import mark_matches
from metaferry.operators.keyed import deduplicate_tables
from metaferry.plans.sync import WRITE_ACTIONS, build_sync_plan
from metaferry.session import side_by_side
from metaferry.sources.catalog import Catalog
from metaferry.sources.workspace import materialize, resolve_output_folder
from metaferry.storage.files import table_root

# Matches the metastore table property that points to an Iceberg table's current metadata file.
_METADATA_LOCATION_PATTERN = r"(?:\[|, )metadata_location=(.*?\.json)"


def migrate(
    source: Catalog,
    destination: Catalog,
    options: MigrationOptions = MigrationOptions(),
) -> DataFrame:
    """Inventory the source, create its schemas, register external tables and copy managed tables."""
    catalogs = CatalogPair(source, destination, options, options.save_location)
    listing_df = catalogs.source_listing()
    build_inventory = partial(catalogs.take_stock, listing_df, options.save_inventory)
    if options.dry_run:
        build_inventory()
        return _build_migration_plan(listing_df, options)

    def get_tables_for_step(step_name: str) -> DataFrame:
        return get_table_definitions(listing_df.where(_step_name(options) == step_name))

    def migrate_tables() -> None:
        steps.create_schemas(catalogs.schemas_with(listing_df))
        steps.register_tables(source, get_tables_for_step("register_table"))
        steps.clone_tables(
            source, get_tables_for_step("clone_managed"), options.incremental
        )

    views_df = catalogs.view_plan(listing_df) if options.views else None
    steps = catalogs.start()
    # Listing every file for the inventory can be slow, so run it concurrently with the migration.
    scan_failures, _ = side_by_side(source.spark, build_inventory, migrate_tables)
    steps.run.record_failures("scan_files", scan_failures)
    if views_df:
        steps.create_views(views_df)
    if options.verify:
        steps.verify_tables(source, filter_by_table_type(listing_df, *STORED_TYPES))
    return steps.run.outcomes()


def migrate_views(
    source: Catalog, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Recreate the source views over the migrated tables, in dependency order."""
    catalogs = CatalogPair(source, destination, options)
    views_df = catalogs.view_plan(catalogs.source_listing())
    if options.dry_run:
        return views_df

    steps = catalogs.start()
    steps.create_schemas(catalogs.schemas_with(views_df))
    steps.create_views(views_df)
    return steps.run.outcomes()


def clone_managed(
    source: Catalog, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Copy the source's managed tables in full, overwriting existing copies."""
    catalogs = CatalogPair(source, destination, options)
    tables_df = filter_by_table_type(catalogs.source_listing(), "MANAGED")
    if options.dry_run:
        return tables_df

    steps = catalogs.start()
    steps.create_schemas(catalogs.schemas_with(tables_df))
    steps.clone_tables(source, tables_df)
    return steps.run.outcomes()


def sync(
    source: Catalog, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Sync source tables to the destination as external tables over the same files.

    Missing tables are registered, and tables whose format, location or columns have changed are
    re-registered. For all others, only partitions are synced. No files are copied or deleted, so
    managed tables in the destination are never replaced.
    """
    catalogs = CatalogPair(source, destination, options)
    source_df, destination_df = catalogs.both_listings()
    plan_df = build_sync_plan(source_df, destination_df, nested=True)
    if options.dry_run:
        return plan_df

    tables_df = materialize(
        _filter_needs_sync(plan_df, source_df).join(
            get_table_definitions(source_df), TABLE_KEY
        )
    )
    steps = catalogs.start()
    steps.create_schemas(catalogs.schemas_with(tables_df))
    steps.sync_tables(source, tables_df)
    return steps.run.outcomes()


def rebuild_drifted(
    source: Catalog, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Re-register external tables with schema drift from the source, including nested fields."""
    catalogs = CatalogPair(source, destination, options)
    drifted_df = find_schema_drift(*catalogs.both_listings())
    if options.dry_run:
        return drifted_df

    steps = catalogs.start()
    steps.rebuild_registrations(source, drifted_df)
    return steps.run.outcomes()


def verify(
    source: Catalog, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Compare source and destination tables row by row. Missing tables fail verification."""
    catalogs = CatalogPair(source, destination, options)
    tables_df = filter_by_table_type(catalogs.source_listing(), *STORED_TYPES)
    if options.dry_run:
        return tables_df

    steps = catalogs.start()
    steps.verify_tables(source, tables_df)
    return steps.run.outcomes()


def clone_folders(
    folders: DataFrame, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Copy data into managed tables by `provider` and `location`, without the source catalog."""
    return _migrate_folders(MigrationSteps.clone_folders, folders, destination, options)


def register_folders(
    folders: DataFrame, destination: Catalog, options: RunOptions = RunOptions()
) -> DataFrame:
    """Register external tables by `provider` and `location`, without the source catalog."""
    return _migrate_folders(
        MigrationSteps.register_folders, folders, destination, options
    )


def filter_by_table_type(listing_df: DataFrame, *table_types: str) -> DataFrame:
    """Return a work list of the tables of the given types, with their `provider` and `location`."""
    return get_table_definitions(listing_df.where(field("Type").isin(*table_types)))


def list_table_folders(listing_df: DataFrame) -> DataFrame:
    """Build the work list for `clone_folders` and `register_folders` from the listing's metadata.

    Hive tables use their file format as the provider, or stay `hive` if Spark has no provider for it.
    """
    is_hive = F.lower(field("Provider")) == "hive"
    file_format = serde_format(field("Serde Library"))
    provider = (
        F.when(is_hive & file_format.isin("parquet", "avro"), file_format)
        .when(is_hive & (file_format != "orc"), "hive")
        .otherwise(normalised_provider(field))
    )
    return deduplicate_tables(
        listing_df.where(~F.col("is_temporary") & ~field("Type").eqNullSafe("VIEW")),
        provider=provider,
        location=field("Location"),
        schema_tree=schema_section(),
        partitioning=field("Partition Columns"),
        storage_options=field("Storage Properties"),
        metadata_path=F.regexp_extract(
            field("Table Properties"), _METADATA_LOCATION_PATTERN, 1
        ),
    )


def find_schema_drift(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find external destination tables with their source table's location but a different schema."""
    external_df = destination.where(field("Type") == "EXTERNAL")
    joined_df = deduplicate_tables(
        external_df, root=table_root(), found=column_trees()
    ).join(
        deduplicate_tables(source, root=table_root(), wanted=column_trees()),
        [*TABLE_KEY, "root"],
    )
    return joined_df.where(F.col("found") != F.col("wanted")).select(*TABLE_KEY)


def _step_name(options: MigrationOptions) -> Column:
    is_managed = field("Type") == "MANAGED"
    is_external = field("Type") == "EXTERNAL"
    return first_matching_label(
        {
            "clone_managed": is_managed | (is_external & options.copy_external),
            "register_table": is_external,
            "create_view": (field("Type") == "VIEW") & options.views,
        }
    )


def _build_migration_plan(
    listing_df: DataFrame, options: MigrationOptions
) -> DataFrame:
    tables_df = listing_df.select(
        _step_name(options).alias("step_name"), *TABLE_KEY
    ).dropna()
    schemas_df = listing_df.select(
        F.lit("create_schema").alias("step_name"), "database_name"
    ).distinct()
    return tables_df.unionByName(schemas_df, allowMissingColumns=True)


def _filter_needs_sync(plan_df: DataFrame, source: DataFrame) -> DataFrame:
    """Keep tables with a write action, plus partitioned tables marked as unchanged.

    Listings do not include partitions, so those tables may still be out of sync.
    """
    partitioned_df = source.where(field("Partition Columns").isNotNull())
    action = F.col("sync_action")
    return mark_matches(plan_df, partitioned_df, TABLE_KEY, "is_partitioned").where(
        action.isin(WRITE_ACTIONS) | ((action == "UNCHANGED") & F.col("is_partitioned"))
    )


def _migrate_folders(
    step: Callable[[MigrationSteps, DataFrame], None],
    folders: DataFrame,
    destination: Catalog,
    options: RunOptions,
) -> DataFrame:
    name_matches = matches_pattern(F.col("table_name"), options.pattern)
    tables_df = filter_by_allow_list(folders, options.allow_list).where(name_matches)
    if options.dry_run:
        return tables_df

    output_dir = resolve_output_folder(destination.spark, options.output_dir)
    steps = MigrationSteps(
        MigrationRun(destination.spark, output_dir, options.workers, options.resume),
        destination,
    )
    steps.create_schemas(tables_df)
    step(steps, tables_df)
    return steps.run.outcomes()
