"""Usage metrics for tables and schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.outcomes import is_completed
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import deduplicate_tables
from metaferry.usage.names import NAME_PARTS, with_qualified_name

# A sketch retains 2^14 hashes. It is exact up to that count, with a 0.8% standard error above it.
_SKETCH_SIZE_LOG2 = 14


def filter_reads_and_writes(access_log: DataFrame, catalog: str) -> DataFrame:
    """Return SELECT and INSERT events for tables in `catalog`, without deduplicating them."""
    qualified_accesses = with_qualified_name(
        access_log.where(F.col("verb").isin("SELECT", "INSERT"))
    )
    return qualified_accesses.where(F.col("catalog_name") == catalog).select(
        "access_id", "accessed_at", "principal_name", "verb", *TABLE_KEY
    )


def usage_per_table(
    listing: DataFrame, access_log: DataFrame, catalog: str
) -> DataFrame:
    """Return read, write and user counts and last access per permanent table, even if unused."""
    table_usage = (
        _aggregate_by_table_and_user(filter_reads_and_writes(access_log, catalog))
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("read_count").alias("read_count"),
            F.sum("write_count").alias("write_count"),
            F.count("principal_name").alias("user_count"),
            F.max("last_used").alias("last_used"),
        )
    )
    return (
        deduplicate_tables(listing.where(~F.col("is_temporary")))
        .join(table_usage, TABLE_KEY, "left")
        .fillna(0)
    )


def usage_after_migration(
    access_log: DataFrame, outcome_log: DataFrame, catalog: str
) -> DataFrame:
    """Count reads and writes per table and user since the table was first migrated."""
    migration_times = (
        outcome_log.where(is_completed())
        .groupBy(*TABLE_KEY)
        .agg(F.min("started_at").alias("migrated_at"))
    )
    accesses = lookup_join(
        filter_reads_and_writes(access_log, catalog), migration_times, TABLE_KEY
    )
    post_migration_accesses = accesses.where(
        F.col("accessed_at") > F.col("migrated_at")
    )
    return _aggregate_by_table_and_user(post_migration_accesses, "migrated_at")


def estimate_usage_per_schema(access_log: DataFrame) -> DataFrame:
    """Estimate distinct user and table counts per schema in a single pass over the log.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values
    and is unaffected by row order, duplicates or partitioning.
    """

    def estimate_distinct_count(column_name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_SIZE_LOG2))

    qualified_accesses = with_qualified_name(access_log).where(
        F.least(*NAME_PARTS) != ""
    )
    return qualified_accesses.groupBy("catalog_name", "database_name").agg(
        estimate_distinct_count("principal_name").alias("approx_users"),
        estimate_distinct_count("table_name").alias("approx_tables"),
    )


def _aggregate_by_table_and_user(
    accesses: DataFrame, *extra_group_columns: str
) -> DataFrame:
    return (
        accesses.distinct()
        .groupBy(*TABLE_KEY, "principal_name", *extra_group_columns)
        .agg(
            F.count_if(F.col("verb") == "SELECT").alias("read_count"),
            F.count_if(F.col("verb") == "INSERT").alias("write_count"),
            F.max("accessed_at").alias("last_used"),
        )
    )
