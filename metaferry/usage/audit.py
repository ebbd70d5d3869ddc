"""Audit logged reads against the privilege model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.access.effective import (
    READ_PRIVILEGES,
    Privileges,
    can_read,
    read_requirement_aggregates,
)
from metaferry.access.grants import GRANT_KEY, grant_events, get_active_grants
from metaferry.access.hierarchy import (
    HIERARCHY_COLUMNS,
    SCOPE,
    key_by_scope,
    get_tables_and_views,
)
from metaferry.access.principals import identities
from metaferry.operators.joins import lookup_join
from metaferry.operators.ordered import with_running_aggregates
from metaferry.session import side_by_side
from metaferry.sources.workspace import materialize
from metaferry.usage.activity import filter_reads_and_writes
from metaferry.usage.names import full_name, with_qualified_name


def audit_reads(
    access_log: DataFrame,
    grant_log: DataFrame,
    securables: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """Check each read of a governed table or view against the grants active at read time.

    The principal directory has no history, so current group memberships apply to all reads.
    """
    events = grant_events(grant_log, READ_PRIVILEGES)
    reads, grant_history, principal_identities = side_by_side(
        access_log.sparkSession,
        lambda: materialize(_governed_reads(access_log, securables).distinct()),
        lambda: materialize(_summarize_grant_history(events)),
        lambda: identities(directory, grant_log),
    )
    grants_at_read_time = _join_grants_as_of_read(
        reads, events, Privileges(grant_history, principal_identities)
    )
    read_key = ["access_id", "securable_id", "principal_name"]
    return (
        grants_at_read_time.unionByName(reads, allowMissingColumns=True)
        .groupBy(*read_key)
        .agg(*read_requirement_aggregates())
        .select(*read_key, can_read().alias("was_allowed"))
    )


def _governed_reads(access_log: DataFrame, securables: DataFrame) -> DataFrame:
    """Return logged reads of metastore tables and views, with their `HIERARCHY_COLUMNS`."""
    qualified_reads = with_qualified_name(access_log.where(F.col("verb") == "SELECT"))
    qualified_reads = qualified_reads.withColumn(
        "full_name", full_name(F.col("catalog_name"))
    )
    matched_reads = lookup_join(
        qualified_reads, get_tables_and_views(securables), ["full_name"]
    )
    return matched_reads.select(
        "access_id", "accessed_at", "principal_name", *HIERARCHY_COLUMNS
    )


def _summarize_grant_history(events: DataFrame) -> DataFrame:
    """Return every grant ever issued, with its event history summarized in the `course` struct."""
    is_grant = F.col("is_grant")
    issued_at = F.col("issued_at")
    history = F.struct(
        F.min(F.when(is_grant, issued_at)).alias("first_granted_at"),
        F.min(F.when(~is_grant, issued_at)).alias("first_revoked_at"),
        F.max_by(issued_at, "seq").alias("settled_at"),
        F.max_by(is_grant, "seq").alias("ends_granted"),
    )
    summaries = events.groupBy(*GRANT_KEY).agg(history.alias("course"))
    return summaries.where(F.col("course.first_granted_at").isNotNull())


def _join_grants_as_of_read(
    reads: DataFrame, events: DataFrame, historical_privileges: Privileges
) -> DataFrame:
    """Join each read to the applicable grants that were active at read time.

    Most reads precede a grant's first revoke or follow its last event, so the history summary is
    enough to resolve them. Only the remaining reads need an as-of lookup against the events.
    """
    accessed_at = F.col("accessed_at")
    history = F.col("course")
    was_active = (
        F.when(accessed_at < history.first_granted_at, False)
        .when(
            history.first_revoked_at.isNull()
            | (accessed_at < history.first_revoked_at),
            True,
        )
        .when(accessed_at >= history.settled_at, history.ends_granted)
    )
    requests = (
        reads.select("principal_name", *HIERARCHY_COLUMNS)
        .dropna(subset="principal_name")
        .distinct()
    )
    applicable_grants = historical_privileges.in_reach(requests).drop(
        "schema_id", "catalog_id"
    )
    read_grants = lookup_join(
        reads, applicable_grants, ["principal_name", "securable_id"]
    ).withColumn("stood", was_active)
    read_grants = materialize(read_grants.where("stood IS NOT FALSE").drop("course"))
    resolved_grants = _resolve_grant_state_as_of(
        read_grants.where("stood IS NULL"), events
    )
    return read_grants.unionByName(resolved_grants).where("stood")


def _resolve_grant_state_as_of(read_grants: DataFrame, events: DataFrame) -> DataFrame:
    """Set `stood` for each read-grant pair from the highest-`seq` grant event as of read time.

    Reads and events are sorted into one timeline to avoid comparing each read with every event.
    """
    grant_key = [SCOPE, "grantee", "privilege"]
    is_read = F.col("access_id").isNotNull()
    relevant_events = lookup_join(
        key_by_scope(events),
        read_grants.select(*grant_key).distinct(),
        grant_key,
        "left_semi",
    )
    state_changes = relevant_events.select(
        *grant_key,
        F.col("issued_at").alias("accessed_at"),
        F.struct("seq", "is_grant").alias("said")
    )
    timeline = with_running_aggregates(
        read_grants.unionByName(state_changes.distinct(), allowMissingColumns=True),
        grant_key,
        ["accessed_at", is_read],
        maxima={"last_said": F.col("said")},
    )
    resolved_grants = timeline.where(is_read).withColumn(
        "stood", F.col("last_said.is_grant")
    )
    return resolved_grants.select(*read_grants.columns)


def find_unused_select_grants(
    access_log: DataFrame,
    grant_log: DataFrame,
    securables: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """Return active SELECT grants that none of their holders has used for a logged read."""
    reads = _governed_reads(access_log, securables).select(
        "principal_name", *HIERARCHY_COLUMNS
    )
    requests, grants, principal_identities = side_by_side(
        access_log.sparkSession,
        lambda: materialize(reads.dropna(subset="principal_name").distinct()),
        lambda: materialize(get_active_grants(grant_log, ["SELECT"])),
        lambda: identities(directory, grant_log),
    )
    used_grants = (
        Privileges(grants, principal_identities)
        .in_reach(requests)
        .select(SCOPE, "grantee")
        .distinct()
    )
    join_key = ["securable_id", "grantee"]
    unused_grants = grants.join(used_grants.toDF(*join_key), join_key, "left_anti")
    return lookup_join(unused_grants, securables, ["securable_id"]).select(
        *join_key, "securable_type", "full_name"
    )


def find_access_gaps(
    access_log: DataFrame,
    grant_log: DataFrame,
    securables: DataFrame,
    directory: DataFrame,
    source: str,
    destination: str,
) -> DataFrame:
    """Return source table readers who cannot read the destination table, with privilege flags."""
    read_counts = (
        filter_reads_and_writes(access_log, source)
        .where((F.col("verb") == "SELECT") & F.col("principal_name").isNotNull())
        .groupBy("principal_name", full_name(destination).alias("full_name"))
        .agg(F.count_distinct("access_id").alias("read_count"))
    )
    readers, grants, principal_identities = side_by_side(
        access_log.sparkSession,
        lambda: materialize(
            lookup_join(read_counts, get_tables_and_views(securables), ["full_name"])
        ),
        lambda: materialize(get_active_grants(grant_log, READ_PRIVILEGES)),
        lambda: identities(directory, grant_log),
    )
    return (
        Privileges(grants, principal_identities)
        .with_requirements(readers)
        .where(~can_read())
    )
