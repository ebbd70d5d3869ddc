"""Users, service principals and their group memberships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.operators.graph import transitive_closure
from metaferry.operators.joins import lookup_join
from metaferry.sources.workspace import materialize

# The group that every principal implicitly belongs to.
ALL_USERS = "account users"


def get_active_users(directory: DataFrame) -> DataFrame:
    """Return the active users and service principals."""
    return directory.where(F.col("is_active") & (F.col("principal_type") != "GROUP"))


def resolve_group_memberships(
    directory: DataFrame,
    members: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the transitive closure of `member_of` as `(principal_name, group_name, distance)`."""
    edges = directory.select("principal_name", F.explode("member_of")).toDF(
        "src", "dst"
    )
    closure = transitive_closure(edges.dropna(), members, groups)
    return closure.toDF("principal_name", "group_name", "distance")


def identities(
    directory: DataFrame, grant_log: DataFrame, principals: DataFrame | None = None
) -> DataFrame:
    """Return `(principal_name, grantee)` for each grantee a principal can receive grants through.

    These are the principal itself, the all-users group and any of its groups in the grant log.
    The result is materialized and covers `principals`, which defaults to the whole directory.
    """
    logged_grantees = (
        grant_log.select("grantee").where(F.col("grantee") != ALL_USERS).distinct()
    )
    members = None if principals is None else principals.select("principal_name")
    memberships = resolve_group_memberships(directory, members, logged_grantees)
    memberships = memberships.selectExpr("principal_name", "group_name AS grantee")
    implicit_grantee = F.explode(_implicit_grantees()).alias("grantee")
    implicit_identities = (directory if principals is None else principals).select(
        "principal_name", implicit_grantee
    )
    return materialize(implicit_identities.unionByName(memberships))


def explode_grantees(df: DataFrame, known_identities: DataFrame) -> DataFrame:
    """Explode each row into one row per `grantee` that its `principal_name` maps to.

    A principal that is missing from the directory still maps to itself and the all-users group.
    """
    grantee = F.col("grantee")
    grantees = F.when(grantee.isNotNull(), F.array(grantee)).otherwise(
        _implicit_grantees()
    )
    joined = lookup_join(df, known_identities, ["principal_name"], "left")
    return joined.withColumn("grantee", F.explode(grantees))


def _implicit_grantees() -> Column:
    return F.array_distinct(F.array("principal_name", F.lit(ALL_USERS)))
