"""Post-migration reporting and reconciliation jobs that read a directory of metastore exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import DESTINATION_CATALOG, SOURCE_CATALOG
from metaferry.outcomes import attempts, reconcile
from metaferry.sources.exports import Exports
from metaferry.sources.stored import StoredTable
from metaferry.sources.workspace import resolve_output_folder


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by result and sum their duration for each run and step."""
    return attempts.summarize_by_run_and_step(Exports(spark, data_dir)["outcome_log"])


def outcome_retry_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write tasks whose last attempt failed or was interrupted to `retry_list` for the next run."""
    retry_list = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/retry_list"
    )
    return retry_list.replace(
        attempts.find_incomplete_tasks(Exports(spark, data_dir)["outcome_log"])
    )


def outcome_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected objects by error class to help prioritize fixes."""
    return attempts.count_by_error_class(Exports(spark, data_dir)["outcome_log"])


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrated, attempted and untouched tables per schema, with total and migrated bytes."""
    exports = Exports(spark, data_dir)
    return reconcile.summarize_progress(
        exports["source_tables"],
        exports["target_tables"],
        exports["outcome_log"],
        exports["storage_files"],
    )


def reconcile_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    destination: str = DESTINATION_CATALOG,
) -> DataFrame:
    """Compare every table with its copy, row by row, and count the missing and extra rows."""
    table_rows = Exports(spark, data_dir)["table_rows"]
    source_rows, target_rows = (
        table_rows.where(F.col("catalog_name") == catalog).drop("catalog_name")
        for catalog in (source, destination)
    )
    return reconcile.count_copy_differences(source_rows, target_rows)


def reconcile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables whose logged outcome is inconsistent with the destination."""
    exports = Exports(spark, data_dir)
    return reconcile.find_log_mismatches(
        exports["outcome_log"], exports["target_tables"]
    )


def stale_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables that have new files since their last clone and must be cloned again."""
    exports = Exports(spark, data_dir)
    return reconcile.find_stale_copies(
        exports["source_tables"], exports["storage_files"], exports["outcome_log"]
    )
