"""Effective privileges of principals, after resolving group membership and inheritance.

Reading a table requires three privileges, each of which may come from a different group: SELECT on
the table or an ancestor, USE SCHEMA on its schema or catalog, and USE CATALOG on its catalog.

The USE privileges are granted widely, often to all users, so expanding them per user and table
would produce far more rows than any result. Only SELECT is expanded, and the USE privileges are
looked up for the resulting candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.access.grants import GRANT_KEY, get_latest_events, get_active_grants
from metaferry.access.hierarchy import (
    HIERARCHY_COLUMNS,
    SCOPE,
    key_by_scope,
    get_tables_and_views,
    explode_scopes,
)
from metaferry.access.principals import get_active_users, identities, explode_grantees
from metaferry.functions.paths import strip_trailing_slashes
from metaferry.operators.containment import ROOT, join_ancestor_roots
from metaferry.operators.joins import fan_out_join, lookup_join
from metaferry.session import side_by_side
from metaferry.sources.workspace import materialize
from metaferry.storage.locations import external_locations

READ_PRIVILEGES = ["SELECT", "USE SCHEMA", "USE CATALOG"]


def read_requirement_aggregates() -> list[Column]:
    """Return aggregates that flag which read requirements a request's matching grants meet."""
    privilege = F.col("privilege")
    scope = F.col(SCOPE)
    on_schema = scope == F.col("schema_id")
    on_catalog = scope == F.col("catalog_id")
    requirements = {
        "has_select": privilege == "SELECT",
        "has_use_schema": (privilege == "USE SCHEMA") & (on_schema | on_catalog),
        "has_use_catalog": (privilege == "USE CATALOG") & on_catalog,
    }
    return [
        F.bool_or(is_met.eqNullSafe(True)).alias(name)
        for name, is_met in requirements.items()
    ]


def can_traverse() -> Column:
    """Check that both USE flags from `read_requirement_aggregates` are set, ignoring SELECT."""
    return F.col("has_use_schema") & F.col("has_use_catalog")


def can_read() -> Column:
    return F.col("has_select") & can_traverse()


@dataclass(frozen=True)
class Privileges:
    """Grants and the principal-to-grantee mapping. Both should be materialized."""

    grants: DataFrame
    identities: DataFrame

    def in_reach(self, requests: DataFrame, keep_all: bool = False) -> DataFrame:
        """Join each request to its principal's grants on the securable or its ancestors.

        A request has a `principal_name`, the `HIERARCHY_COLUMNS` of a securable and optionally a
        `privilege`. It costs a few lookups per group, regardless of how many grants the group has.
        With `keep_all`, rows where the grantee is the principal itself are kept even if no grant
        matches, so that no request is dropped.
        """
        join_keys = [SCOPE, "grantee", *{"privilege"}.intersection(requests.columns)]
        probes = explode_scopes(explode_grantees(requests, self.identities))
        if not keep_all:
            return lookup_join(probes, key_by_scope(self.grants), join_keys)
        should_keep = F.col("privilege").isNotNull() | (
            F.col("grantee") == F.col("principal_name")
        )
        return lookup_join(probes, key_by_scope(self.grants), join_keys, "left").where(
            should_keep
        )

    def with_requirements(self, requests: DataFrame) -> DataFrame:
        """Add a flag for each of the three read requirements to distinct requests."""
        matched_grants = self.in_reach(requests, keep_all=True)
        return matched_grants.groupBy(*requests.columns).agg(
            *read_requirement_aggregates()
        )


def get_grantee_read_access(grant_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Return the tables and views each grantee can read, ignoring group membership."""
    grants, targets = _get_grants_and_select_targets(grant_log, securables)
    self_identities = grants.selectExpr(
        "grantee AS principal_name", "grantee"
    ).distinct()
    principal_targets = targets.withColumnRenamed("grantee", "principal_name")
    readable = _expand_targets_to_tables(
        principal_targets,
        Privileges(grants, self_identities),
        securables,
        can_traverse(),
    )
    return readable.selectExpr("principal_name AS grantee", "securable_id", "full_name")


def get_user_read_access(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return the tables and views each active user or service can read."""
    readable = _get_user_select_access(
        grant_log, securables, directory, where=can_traverse()
    )
    return readable.select("principal_name", "securable_id", "full_name")


def find_blocked_select_grants(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find where an active user or service has SELECT but lacks USE SCHEMA or USE CATALOG."""
    blocked = _get_user_select_access(
        grant_log, securables, directory, where=~can_traverse()
    )
    return blocked.selectExpr(
        "principal_name",
        "securable_id",
        "NOT has_use_schema AS lacks_use_schema",
        "NOT has_use_catalog AS lacks_use_catalog",
    )


def find_ineffective_revokes(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find revoked privileges that the grantee still inherits from an ancestor or a group."""
    latest_events, all_identities = side_by_side(
        grant_log.sparkSession,
        lambda: materialize(
            get_latest_events(grant_log).select(*GRANT_KEY, "seq", "is_grant")
        ),
        lambda: identities(directory, grant_log),
    )
    revoked = lookup_join(
        latest_events.where("NOT is_grant"), securables, ["securable_id"]
    ).selectExpr(
        "grantee AS principal_name",
        "privilege",
        "seq AS revoke_seq",
        *HIERARCHY_COLUMNS
    )
    grantee = F.col("principal_name").alias("grantee")
    return (
        Privileges(latest_events.where("is_grant").select(*GRANT_KEY), all_identities)
        .in_reach(revoked)
        .groupBy("securable_id", grantee, "privilege", "revoke_seq")
        .agg(F.count("*").alias("remaining_grants"))
    )


def find_file_access_bypasses(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find tables whose files a user can read through an external location without SELECT."""
    locations = external_locations(securables)
    tables = securables.where(F.col("securable_type") == "TABLE").select(
        *HIERARCHY_COLUMNS, strip_trailing_slashes("storage_url").alias("url")
    )
    file_grants = lookup_join(
        get_active_grants(grant_log, ["READ FILES"]), locations, ["securable_id"]
    )
    user_identities, granted_roots, tables_by_root = side_by_side(
        grant_log.sparkSession,
        lambda: identities(directory, grant_log, get_active_users(directory)),
        lambda: materialize(file_grants),
        lambda: materialize(
            join_ancestor_roots(tables, "url", locations.select(ROOT).distinct())
        ),
    )
    file_readers = materialize(
        fan_out_join(user_identities, granted_roots, ["grantee"])
        .groupBy("principal_name", ROOT)
        .agg(F.min("securable_id").alias("location_id"))
    )
    exposed_tables = fan_out_join(
        file_readers, tables_by_root.drop("url"), [ROOT]
    ).drop(ROOT)
    select_counts = (
        Privileges(get_active_grants(grant_log, ["SELECT"]), user_identities)
        .in_reach(exposed_tables, keep_all=True)
        .groupBy("principal_name", "securable_id")
        .agg(
            F.min("location_id").alias("location_id"),
            F.count("privilege").alias("selects"),
        )
    )
    return select_counts.where(F.col("selects") == 0).drop("selects")


def _get_user_select_access(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame, where: Column
) -> DataFrame:
    (grants, targets), user_identities = side_by_side(
        grant_log.sparkSession,
        lambda: _get_grants_and_select_targets(grant_log, securables),
        lambda: identities(directory, grant_log, get_active_users(directory)),
    )
    principal_targets = fan_out_join(user_identities, targets, ["grantee"]).drop(
        "grantee"
    )
    return _expand_targets_to_tables(
        principal_targets, Privileges(grants, user_identities), securables, where
    )


def _get_tables_with_namespace(securables: DataFrame) -> DataFrame:
    """Return tables and views with their namespace as `home`, a struct so joins are null-safe."""
    namespace = F.struct("schema_id", "catalog_id").alias("home")
    return get_tables_and_views(securables).select(
        namespace, "securable_id", "full_name"
    )


def _get_grants_and_select_targets(
    grant_log: DataFrame, securables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the active read-related grants and each grantee's SELECT targets, both materialized.

    A target is a single table or, if `securable_id` is null, the entire namespace in `home`.
    """
    grants = materialize(get_active_grants(grant_log, READ_PRIVILEGES))
    tables = _get_tables_with_namespace(securables)
    namespaces = explode_scopes(
        tables.select("home").distinct(), ["home.schema_id", "home.catalog_id"]
    )
    targets = explode_scopes(tables, ["securable_id"]).unionByName(
        namespaces, allowMissingColumns=True
    )
    select_grants = key_by_scope(grants.where(F.col("privilege") == "SELECT"))
    grantee_targets = fan_out_join(select_grants, targets, [SCOPE]).select(
        "grantee", *tables.columns
    )
    return grants, materialize(grantee_targets)


def _expand_targets_to_tables(
    principal_targets: DataFrame,
    privileges: Privileges,
    securables: DataFrame,
    where: Column,
) -> DataFrame:
    """Expand SELECT targets to one row per principal and table or view.

    The rows include `has_use_schema` and `has_use_catalog`, which `where` filters on. Both flags
    are computed and filtered per principal and namespace before namespaces are expanded to tables,
    so the expansion only produces rows that belong in the result.
    """
    namespace_requests = (
        principal_targets.groupBy("principal_name", "home")
        .agg(F.bool_or(F.col("securable_id").isNull()).alias("is_whole"))
        .select("*", "home.*", F.lit(None).cast("bigint").alias("securable_id"))
    )
    filtered_requests = privileges.with_requirements(namespace_requests).where(where)
    filtered_requests = materialize(
        filtered_requests.drop(*HIERARCHY_COLUMNS, "has_select")
    )

    inherited_access = fan_out_join(
        filtered_requests.where("is_whole"),
        _get_tables_with_namespace(securables),
        ["home"],
    )
    direct_access = lookup_join(
        principal_targets.dropna(),
        filtered_requests.where("NOT is_whole"),
        ["principal_name", "home"],
    )
    return inherited_access.unionByName(direct_access.distinct()).drop(
        "home", "is_whole"
    )
