"""Reconciliation of the destination against the source and the outcome log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import STORED_TYPES, TABLE_KEY
from metaferry.functions.information import field
from metaferry.functions.outcomes import CLONE_STEPS, is_completed
from metaferry.functions.text import first_matching_label
from metaferry.operators.difference import count_differences
from metaferry.operators.keyed import deduplicate_tables
from metaferry.storage.files import files_changed_since, table_root, with_sizes


def summarize_progress(
    source: DataFrame, target: DataFrame, outcome_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Summarize stored table counts and sizes by migration status for each schema."""
    in_target = F.col("in_target")
    table_references = target.select(
        *TABLE_KEY, F.lit(True).alias("in_target")
    ).unionByName(outcome_log.select(*TABLE_KEY, F.lit(False).alias("in_target")))
    migration_status = table_references.groupBy(*TABLE_KEY).agg(
        F.bool_or(in_target).alias("in_target")
    )
    stored_tables = deduplicate_tables(
        source.where(field("Type").isin(STORED_TYPES)), root=table_root()
    )
    # Both sides are still partitioned by table key, so this join needs no additional shuffle.
    tables_with_status = stored_tables.join(migration_status, TABLE_KEY, "left").drop(
        "table_name"
    )
    tables_with_sizes = with_sizes(tables_with_status, files)
    schema_progress = tables_with_sizes.groupBy("database_name").agg(
        F.count_if(in_target).alias("migrated"),
        F.count_if(~in_target).alias("attempted"),
        F.count_if(in_target.isNull()).alias("untouched"),
        F.sum("size_in_bytes").alias("total_bytes"),
        F.sum(F.when(in_target, F.col("size_in_bytes")).otherwise(0)).alias(
            "migrated_bytes"
        ),
    )
    return schema_progress.withColumn(
        "migrated_share", F.try_divide("migrated_bytes", "total_bytes")
    )


def count_copy_differences(source_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Count missing and extra rows in each table's copy. Input rows must include the table key."""
    status = (
        F.when(F.col("target_rows") == 0, "NOT_COPIED")
        .when(F.col("source_rows") == 0, "DEST_ONLY")
        .when(F.col("missing_rows") + F.col("extra_rows") == 0, "EQUAL")
        .otherwise("DIFFERENT")
    )
    return count_differences(source_rows, target_rows, TABLE_KEY).withColumn(
        "status", status
    )


def find_log_mismatches(outcome_log: DataFrame, target: DataFrame) -> DataFrame:
    """Return tables logged as completed but missing, or present but not logged as completed."""
    log_summary = (
        outcome_log.where(F.col("table_name").isNotNull())
        .groupBy(*TABLE_KEY)
        .agg(
            F.bool_or(is_completed()).alias("is_confirmed"),
            F.count_distinct("attempt_id").alias("attempts"),
            F.max("attempt_id").alias("last_attempt_id"),
        )
    )
    is_confirmed = F.col("is_confirmed")
    in_target = F.col("in_target").isNotNull()
    finding = first_matching_label(
        {
            "LOST": is_confirmed & ~in_target,
            "UNCONFIRMED": ~is_confirmed & in_target,
            "UNLOGGED": is_confirmed.isNull(),
        }
    )
    comparison = log_summary.join(
        deduplicate_tables(target, in_target=F.lit(True)), TABLE_KEY, "full"
    ).select(*TABLE_KEY, finding.alias("finding"), "attempts", "last_attempt_id")
    return comparison.where(F.col("finding").isNotNull()).fillna(0, ["attempts"])


def find_stale_copies(
    source: DataFrame, files: DataFrame, outcome_log: DataFrame
) -> DataFrame:
    """Return tables with data files modified after their last successful clone started."""
    successful_clones = outcome_log.where(
        F.col("step_name").isin(CLONE_STEPS) & is_completed()
    )
    last_clone_times = successful_clones.groupBy(*TABLE_KEY).agg(
        F.max("started_at").alias("moment")
    )
    return files_changed_since(source, files, last_clone_times).withColumnRenamed(
        "moment", "cloned_at"
    )
