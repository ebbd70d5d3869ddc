"""Derive individual grants, current and historical, from a log of permission statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.functions.text import first_matching_label
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import latest_per_key
from metaferry.operators.ordered import with_running_aggregates

GRANT_KEY = ["securable_id", "grantee", "privilege"]

# Securable types each privilege can be granted on: the type it applies to and its ancestors.
GRANTABLE_ON = {
    "CREATE CATALOG": ["METASTORE"],
    "CREATE EXTERNAL LOCATION": ["METASTORE", "STORAGE CREDENTIAL"],
    "CREATE FUNCTION": ["CATALOG"],
    "CREATE SCHEMA": ["CATALOG"],
    "CREATE TABLE": ["CATALOG", "SCHEMA"],
    "CREATE VIEW": ["CATALOG", "SCHEMA"],
    "EXECUTE": ["CATALOG", "SCHEMA", "FUNCTION"],
    "MODIFY": ["CATALOG", "SCHEMA", "TABLE"],
    "SELECT": ["CATALOG", "SCHEMA", "TABLE", "VIEW"],
    "USE CATALOG": ["CATALOG"],
    "USE SCHEMA": ["CATALOG", "SCHEMA"],
    "CREATE EXTERNAL TABLE": ["EXTERNAL LOCATION"],
    "READ FILES": ["EXTERNAL LOCATION"],
    "WRITE FILES": ["EXTERNAL LOCATION"],
}


def explode_privileges(statements: DataFrame) -> DataFrame:
    """Explode the raw, comma-separated `privilege_list` into one row per uppercase `privilege`."""
    return (
        statements.withColumn(
            "privilege", F.explode(F.split(F.upper("privilege_list"), ","))
        )
        .withColumn("privilege", F.trim("privilege"))
        .where(F.col("privilege") != "")
        .drop("privilege_list")
    )


def grant_events(grant_log: DataFrame, privileges: Sequence[str] = ()) -> DataFrame:
    """Return one row per privilege granted or revoked, optionally filtered to `privileges`."""
    events = explode_privileges(
        grant_log.where(F.col("verb").isin("GRANT", "REVOKE"))
    ).select(
        *GRANT_KEY,
        "seq",
        "issued_at",
        "grantor",
        (F.col("verb") == "GRANT").alias("is_grant"),
    )
    return events.where(F.col("privilege").isin(*privileges)) if privileges else events


def get_latest_events(
    grant_log: DataFrame, privileges: Sequence[str] = ()
) -> DataFrame:
    """Return the latest event for each securable, grantee and privilege."""
    return latest_per_key(grant_events(grant_log, privileges), GRANT_KEY, "seq")


def get_active_grants(
    grant_log: DataFrame, privileges: Sequence[str] = ()
) -> DataFrame:
    """Return `(securable_id, grantee, privilege)` for each grant that has not been revoked."""
    return get_latest_events(grant_log, privileges).where("is_grant").select(*GRANT_KEY)


def get_active_grant_details(grant_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Return active grants with grantor, grant time and the securable's name if it still exists."""
    grants = (
        get_latest_events(grant_log)
        .where("is_grant")
        .withColumnRenamed("issued_at", "granted_at")
    )
    return lookup_join(grants, securables, ["securable_id"], "left").select(
        *GRANT_KEY, "securable_type", "full_name", "seq", "granted_at", "grantor"
    )


def get_grant_periods(grant_log: DataFrame) -> DataFrame:
    """Return the validity periods of each grant, as sequence numbers and timestamps.

    The events for each grant key are split into segments at every revoke, and each segment is
    identified by the preceding revoke. A segment that contains a grant yields one period, from its
    first grant to the revoke that ends it.
    """
    seq, is_grant = F.col("seq"), F.col("is_grant")
    grant_seq = F.when(is_grant, seq)
    revoke_seq = F.when(~is_grant, seq)
    events = grant_events(grant_log).drop("grantor").distinct()
    segmented_events = with_running_aggregates(
        events, GRANT_KEY, [seq], maxima={"after": revoke_seq}
    )
    return (
        segmented_events.groupBy(*GRANT_KEY, "after")
        .agg(
            F.min(grant_seq).alias("from_seq"),
            F.min_by("issued_at", grant_seq).alias("valid_from"),
            F.max(revoke_seq).alias("to_seq"),
            F.max_by("issued_at", revoke_seq).alias("valid_to"),
        )
        .where(F.col("from_seq").isNotNull())
        .drop("after")
    )


def find_invalid_grants(grant_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Find grants, even revoked ones, with an unknown privilege or securable or a type mismatch."""
    grants = lookup_join(
        grant_events(grant_log).where("is_grant"), securables, ["securable_id"], "left"
    )
    valid_pairs = [
        f"{privilege} ON {kind}"
        for privilege, kinds in GRANTABLE_ON.items()
        for kind in kinds
    ]
    problem = first_matching_label(
        {
            "UNKNOWN_PRIVILEGE": ~F.col("privilege").isin(*GRANTABLE_ON),
            "UNKNOWN_SECURABLE": F.col("securable_type").isNull(),
            "WRONG_TYPE": ~F.concat_ws(" ON ", "privilege", "securable_type").isin(
                valid_pairs
            ),
        }
    )
    validation_results = grants.select(
        "seq",
        "privilege",
        "securable_id",
        "securable_type",
        "grantee",
        problem.alias("problem"),
    )
    return validation_results.where(F.col("problem").isNotNull()).distinct()
