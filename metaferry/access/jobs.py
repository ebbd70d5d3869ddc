"""Access audits over a folder of metastore exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metaferry.access import (
    effective,
    grants,
    hierarchy,
    ownership,
    principals,
    scripts,
)
from metaferry.conventions import DESTINATION_CATALOG
from metaferry.plans.statements import write_script
from metaferry.session import side_by_side
from metaferry.sources.exports import Exports
from metaferry.sources.stored import StoredTable
from metaferry.sources.workspace import materialize, resolve_output_folder


def live_grants(
    spark: SparkSession, data_dir: str, *, on: Sequence[str] = ()
) -> DataFrame:
    """List active grants, optionally filtered to the securables whose full names are in `on`."""
    exports = Exports(spark, data_dir)
    active_grants = grants.get_active_grant_details(
        exports["grant_log"], exports["securables"]
    )
    return (
        active_grants.where(active_grants["full_name"].isin(*on))
        if on
        else active_grants
    )


def grant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods during which each grantee held each privilege on each securable."""
    return grants.get_grant_periods(Exports(spark, data_dir)["grant_log"])


def invalid_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants with an unknown privilege, an unknown securable or the wrong securable type."""
    exports = Exports(spark, data_dir)
    return grants.find_invalid_grants(exports["grant_log"], exports["securables"])


def namespace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalogs and schemas with their object counts by type."""
    return hierarchy.count_objects_by_namespace(Exports(spark, data_dir)["securables"])


def inherited_grants(
    spark: SparkSession,
    data_dir: str,
    *,
    privileges: Sequence[str] = ("SELECT", "MODIFY"),
) -> DataFrame:
    """List who holds data privileges on each table and view, and at which level each is granted."""
    exports = Exports(spark, data_dir)
    return hierarchy.resolve_table_grants(
        exports["grant_log"], exports["securables"], privileges
    )


def schema_privilege_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    privileges: Sequence[str] = ("USE SCHEMA", "CREATE TABLE", "CREATE VIEW"),
) -> DataFrame:
    """Count grantees per schema and privilege, both direct and inherited from the catalog."""
    exports = Exports(spark, data_dir)
    return hierarchy.count_grantees_per_schema(
        exports["grant_log"], exports["securables"], privileges
    )


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants that are already covered by the same grant on a parent schema or catalog."""
    exports = Exports(spark, data_dir)
    return hierarchy.find_redundant_grants(exports["grant_log"], exports["securables"])


def group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each principal's direct and transitive groups, with the shortest distance to each."""
    return principals.resolve_group_memberships(
        Exports(spark, data_dir)["principal_directory"]
    )


def current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the owner of each securable, and whether that owner is still active."""
    return ownership.get_current_owners(*_load_access_exports(spark, data_dir))


def ownership_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str = DESTINATION_CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `owner_statements` script, which restores the source owners of migrated tables."""
    source_tables = Exports(spark, data_dir)["source_tables"]
    output_folder = resolve_output_folder(spark, output_dir)
    grant_log, securables, directory = _load_access_exports(spark, data_dir)
    owners = ownership.get_current_owners(grant_log, securables, directory)
    statements = materialize(
        ownership.build_ownership_transfers(
            source_tables, owners, directory, destination
        )
    )
    write_script(statements, f"{output_folder}/owner_statements")
    return statements


def unauthorised_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants and revokes whose grantor was neither the owner at the time nor an admin."""
    return ownership.find_unauthorised_statements(
        *_load_access_exports(spark, data_dir)
    )


def grantee_read_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views each grantee can read, ignoring group membership."""
    exports = Exports(spark, data_dir)
    return effective.get_grantee_read_access(
        exports["grant_log"], exports["securables"]
    )


def user_read_access(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the tables and views each active user or service can read to `read_access`."""
    access_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/read_access"
    )
    return access_table.replace(
        effective.get_user_read_access(*_load_access_exports(spark, data_dir))
    )


def blocked_select_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who hold SELECT on a table but lack USE SCHEMA or USE CATALOG."""
    return effective.find_blocked_select_grants(*_load_access_exports(spark, data_dir))


def ineffective_revokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revokes where the grantee still has the privilege through inheritance or a group."""
    return effective.find_ineffective_revokes(*_load_access_exports(spark, data_dir))


def file_access_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who can bypass a table's permissions by reading its files."""
    return effective.find_file_access_bypasses(*_load_access_exports(spark, data_dir))


def replay_grant_script(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the grants that remain active after replaying raw SQL sessions.

    Grants and revokes that cannot be parsed are written to `unreadable_statements`.
    """
    statements = Exports(spark, data_dir)["sql_statements"]
    quarantine_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/unreadable_statements"
    )
    _, active_grants = side_by_side(
        spark,
        lambda: quarantine_table.replace(
            scripts.find_unparseable_permissions(statements)
        ),
        lambda: scripts.parse_active_grants(statements),
    )
    return active_grants


def replay_created_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogs, schemas and tables created in raw SQL sessions, with initial owners."""
    return scripts.parse_created_objects(Exports(spark, data_dir)["sql_statements"])


def _load_access_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    exports = Exports(spark, data_dir)
    return exports["grant_log"], exports["securables"], exports["principal_directory"]
