"""Streaming jobs over a directory of metastore exports.

Each job processes the files added since its last run with the same `output_dir`, then stops and
returns its table. If `every` sets a trigger interval, such as `1 minute`, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import SOURCE_CATALOG, TABLE_KEY
from metaferry.sources.exports import Exports
from metaferry.sources.workspace import resolve_output_folder
from metaferry.streaming import feeds


def stream_inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the source change feed into `current_inventory`."""
    sink = feeds.InventorySink(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_inventory"
    )
    sink.follow(
        Exports(spark, data_dir).stream("table_changes"), every
    ).awaitTermination()
    return sink.read()


def stream_outcome_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `hourly_progress` from the outcome log to monitor active runs."""
    sink = feeds.ProgressSink(
        spark, f"{resolve_output_folder(spark, output_dir)}/hourly_progress"
    )
    sink.follow(
        Exports(spark, data_dir).stream("outcome_log"), every
    ).awaitTermination()
    return sink.read()


def stream_live_grants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `current_grants` from the grant log."""
    sink = feeds.GrantSink(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_grants"
    )
    sink.follow(Exports(spark, data_dir).stream("grant_log"), every).awaitTermination()
    return sink.read()


def stream_table_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_CATALOG,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new source rows to `table_copies` and return summary statistics per partition."""
    source_stream = (
        Exports(spark, data_dir)
        .stream("table_rows")
        .where(F.col("catalog_name") == source)
    )
    output_path = f"{resolve_output_folder(spark, output_dir)}/table_copies"
    sink = feeds.CopySink(spark, output_path, source_stream.schema)
    sink.follow(source_stream, every).awaitTermination()
    return (
        sink.read()
        .groupBy(*TABLE_KEY, "batch_code")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("updated_at").alias("last_updated"),
        )
    )
