"""Example presets that demonstrate the full behaviour of jobs with conservative defaults."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.inventory import jobs as inventory
from metaferry.plans import jobs as plans
from metaferry.sources.workspace import resolve_output_folder


def inventory_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the schema inventory."""
    return inventory.inventory_schemas(spark, data_dir, save=True)


def inventory_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table inventory."""
    return inventory.inventory_tables(spark, data_dir, save=True)


def inventory_table_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table size inventory."""
    return inventory.inventory_table_details(spark, data_dir, save=True)


def inventory_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a case-sensitive allow-list that includes unknown schemas."""
    allow_list = ("default", "core_ledger", "Core_Crm", "no_such_schema")
    return inventory.inventory_allow_list(spark, data_dir, allow_list=allow_list)


def match_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match table names against case-insensitive patterns with `|` alternatives."""
    return inventory.match_table_names(
        spark, data_dir, patterns=("*", "invoices*|*_BAK")
    )


def sync_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dry-run and live sync scripts to the same folder."""
    folder = resolve_output_folder(spark, None)
    dry_run_df = plans.sync_statements(spark, data_dir, output_dir=folder)
    return dry_run_df.union(
        plans.sync_statements(spark, data_dir, dry_run=False, output_dir=folder)
    )


def schema_owner_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate statements that transfer ownership of the new schemas to the metastore admins."""
    return plans.schema_owner_statements(spark, data_dir, owner="metastore admins")
