"""Current and point-in-time ownership of securables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.access.principals import resolve_group_memberships
from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import field
from metaferry.functions.names import quote_identifier
from metaferry.functions.text import concat_parts
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import latest_per_key, deduplicate_tables
from metaferry.operators.ordered import with_running_aggregates
from metaferry.session import side_by_side


def get_current_owners(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return each securable's owner from its latest transfer, falling back to its creator."""
    transfers = grant_log.where(F.col("verb") == "SET OWNER")
    latest_transfers = latest_per_key(
        transfers.select("securable_id", "seq", "grantee").distinct(),
        ["securable_id"],
        "seq",
        F.count("*").alias("transfers"),
    )
    owners = securables.join(latest_transfers, "securable_id", "left").select(
        "securable_id",
        "securable_type",
        "full_name",
        F.coalesce("grantee", "created_by").alias("owner_name"),
        F.zeroifnull("transfers").alias("transfers"),
    )
    status = (
        F.when(F.col("owner_name").isNull(), "NONE")
        .when(F.col("is_active").isNull(), "UNKNOWN")
        .when(F.col("is_active"), "ACTIVE")
        .otherwise("INACTIVE")
    )
    principals = directory.withColumnRenamed("principal_name", "owner_name")
    enriched_owners = lookup_join(owners, principals, ["owner_name"], "left")
    return enriched_owners.select(*owners.columns, status.alias("owner_status"))


def build_ownership_transfers(
    source_tables: DataFrame,
    current_owners: DataFrame,
    directory: DataFrame,
    destination: str,
) -> DataFrame:
    """Build an ALTER statement per migrated table or view not owned by its active source owner.

    An object is owned by its creator, so the account that runs a migration initially owns them all.
    """
    full_name = F.lower(F.concat_ws(".", F.lit(destination), *TABLE_KEY))
    tables = deduplicate_tables(
        source_tables, full_name=full_name, principal_name=field("Owner")
    )
    with_active_owner = lookup_join(
        tables, directory.where("is_active"), ["principal_name"], "left_semi"
    )
    migrated = current_owners.where(F.col("securable_type").isin("TABLE", "VIEW"))
    pending_transfers = lookup_join(with_active_owner, migrated, ["full_name"]).where(
        ~F.col("owner_name").eqNullSafe(F.col("principal_name"))
    )
    alter_target = concat_parts(
        F.col("securable_type"), " ", quote_identifier(F.lit(destination), *TABLE_KEY)
    )
    return pending_transfers.select(
        "securable_id",
        "full_name",
        "owner_name",
        F.col("principal_name").alias("source_owner"),
        concat_parts(
            "ALTER ", alter_target, " OWNER TO ", quote_identifier("principal_name")
        ).alias("statement_text"),
    )


def with_point_in_time_owner(grant_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Return grants and revokes on existing securables, with `owner_name` as of each statement."""
    statements = grant_log.select(
        "seq", "verb", "securable_id", "grantee", "grantor"
    ).distinct()
    transfer = F.when(F.col("verb") == "SET OWNER", F.struct("seq", "grantee"))
    with_last_transfer = with_running_aggregates(
        statements, ["securable_id"], ["seq"], maxima={"handover": transfer}
    )
    permissions = with_last_transfer.where(F.col("verb").isin("GRANT", "REVOKE"))
    owner = F.coalesce("handover.grantee", "created_by").alias("owner_name")
    return lookup_join(permissions, securables, ["securable_id"]).select(
        *statements.columns, owner
    )


def find_unauthorised_statements(
    grant_log: DataFrame, securables: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find statements whose grantor was neither owner nor admin, directly or through a group."""
    statements, memberships = side_by_side(
        grant_log.sparkSession,
        lambda: with_point_in_time_owner(grant_log, securables),
        lambda: resolve_group_memberships(directory).selectExpr(
            "principal_name AS grantor", "group_name"
        ),
    )
    admins = directory.where("is_admin").select("principal_name")
    admin_members = memberships.join(admins.toDF("group_name"), "group_name").select(
        "grantor"
    )

    candidates = statements.where(
        ~(F.col("grantor") == F.col("owner_name")).eqNullSafe(True)
    )
    candidates = lookup_join(
        candidates, admin_members.union(admins), ["grantor"], "left_anti"
    )
    owner_memberships = memberships.toDF("grantor", "owner_name")
    candidates = lookup_join(
        candidates, owner_memberships, owner_memberships.columns, "left_anti"
    )
    return candidates.select(*statements.columns)
