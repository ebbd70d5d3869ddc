"""Usage jobs over a directory of metastore exports."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.conventions import DESTINATION_CATALOG, SOURCE_CATALOG
from metaferry.operators.joins import lookup_join
from metaferry.plans.statements import grant_statements, write_script
from metaferry.sources.exports import Exports
from metaferry.sources.workspace import materialize, resolve_output_folder
from metaferry.usage import activity, audit, names


def resolve_names(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """Resolve each logged table name using its session defaults and check whether it exists."""
    exports = Exports(spark, data_dir)
    return names.resolve_accesses(
        exports["access_log"], exports["source_tables"], exports["securables"], source
    )


def source_table_usage(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """Count reads, writes and users per source table to prioritize migration or retirement."""
    exports = Exports(spark, data_dir)
    return activity.usage_per_table(
        exports["source_tables"], exports["access_log"], source
    )


def legacy_use_after_migration(
    spark: SparkSession, data_dir: str, *, source: str = SOURCE_CATALOG
) -> DataFrame:
    """List principals who used a source table after its migration and need to be redirected."""
    exports = Exports(spark, data_dir)
    return activity.usage_after_migration(
        exports["access_log"], exports["outcome_log"], source
    )


def approx_schema_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users and tables each schema's cutover will affect."""
    return activity.estimate_usage_per_schema(Exports(spark, data_dir)["access_log"])


def audit_reads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged read of a governed table against the grants active at read time."""
    return audit.audit_reads(*_load_audit_inputs(spark, data_dir))


def unused_select_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SELECT grants not used by any logged read, as candidates for revocation."""
    return audit.find_unused_select_grants(*_load_audit_inputs(spark, data_dir))


def cutover_access_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
) -> DataFrame:
    """List source table readers who would lose access after the cutover."""
    gaps = audit.find_access_gaps(
        *_load_audit_inputs(spark, data_dir), source, destination
    )
    return gaps.select("principal_name", "securable_id", "full_name", "read_count")


def cutover_grant_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `grant_statements` script with least-privilege grants that preserve read access.

    Principals who are inactive or missing from the directory are assumed to have left and skipped.
    """
    gaps = audit.find_access_gaps(
        *_load_audit_inputs(spark, data_dir), source, destination
    )
    active_principals = Exports(spark, data_dir)["principal_directory"].where(
        "is_active"
    )
    statements = materialize(
        grant_statements(
            lookup_join(gaps, active_principals, ["principal_name"], "semi")
        )
    )
    write_script(
        statements, f"{resolve_output_folder(spark, output_dir)}/grant_statements"
    )
    return statements


def _load_audit_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    export_names = ("access_log", "grant_log", "securables", "principal_directory")
    return [Exports(spark, data_dir)[name] for name in export_names]
