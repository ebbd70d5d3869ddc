"""Forecasting jobs that run on a folder of metastore exports.

The two `predict` jobs train on attempts before `cutoff`, save their model and return predictions
for the remaining attempts, so the reported error is measured on held-out data.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.conventions import STORED_TYPES, TABLE_KEY
from metaferry.forecast import durations, failures
from metaferry.forecast.models import load_model, save_model
from metaferry.functions.information import field
from metaferry.operators.keyed import deduplicate_tables
from metaferry.session import side_by_side
from metaferry.sources.exports import Exports
from metaferry.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2025-03-01T00:00:00Z"


def predict_attempt_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a failure classifier, save it as `failure_model` and score the held-out attempts."""
    exports = Exports(spark, data_dir)
    listing = exports["source_tables"]
    attempts = failures.get_finished_attempts(exports["outcome_log"])
    model = failures.fit(attempts.where(_is_before(cutoff)), listing)

    holdout = failures.with_failure_probability(
        model, attempts.where(~_is_before(cutoff)), listing
    )
    predictions, _ = side_by_side(
        spark,
        lambda: materialize(holdout.drop("started_at", *TABLE_KEY)),
        lambda: save_model(
            spark, model, f"{resolve_output_folder(spark, output_dir)}/failure_model"
        ),
    )
    error = F.col("failure_probability") - F.col("failed").cast("int")
    log.info(
        "Mean squared error since %s: %s", cutoff, _mean(predictions, error * error)
    )
    return predictions


def predict_clone_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a copy duration model, save it as `duration_model` and score the held-out copies."""
    exports = Exports(spark, data_dir)
    size_stats = durations.get_table_size_stats(
        exports["source_tables"], exports["storage_files"]
    )
    copies = durations.get_completed_copies(exports["outcome_log"])
    copies = materialize(durations.with_size_stats(copies, size_stats))
    model = durations.fit(copies.where(_is_before(cutoff)))
    save_model(
        spark, model, f"{resolve_output_folder(spark, output_dir)}/duration_model"
    )

    predictions = durations.with_predicted_ms(model, copies.where(~_is_before(cutoff)))
    abs_log_error = F.abs(F.log(F.col("predicted_ms") / F.col("duration_ms")))
    log.info(
        "Mean absolute log error since %s: %s",
        cutoff,
        _mean(predictions, abs_log_error),
    )
    return predictions.select("attempt_id", "duration_ms", "predicted_ms")


def forecast_remaining_work(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Predict the failure probability and copy duration of each table not yet migrated.

    `models_dir` is the `output_dir` of the two `predict` jobs. If omitted, the models are first
    trained on the full outcome log.
    """
    exports = Exports(spark, data_dir)
    listing = exports["source_tables"]
    attempts = exports["outcome_log"]

    def get_failure_model() -> PipelineModel:
        if models_dir:
            return load_model(spark, f"{models_dir}/failure_model")
        return failures.fit(failures.get_finished_attempts(attempts), listing)

    def get_stats_and_duration_model() -> tuple[DataFrame, PipelineModel]:
        size_stats = materialize(
            durations.get_table_size_stats(listing, exports["storage_files"])
        )
        if models_dir:
            return size_stats, load_model(spark, f"{models_dir}/duration_model")
        copies = durations.with_size_stats(
            durations.get_completed_copies(attempts), size_stats
        )
        return size_stats, durations.fit(copies)

    failure_model, (size_stats, duration_model) = side_by_side(
        spark, get_failure_model, get_stats_and_duration_model
    )

    step_name = F.when(field("Type") == "MANAGED", "clone_managed").otherwise(
        "register_table"
    )
    source_tables = deduplicate_tables(
        listing.where(field("Type").isin(STORED_TYPES)), step_name=step_name
    )
    pending_tables = source_tables.join(
        deduplicate_tables(exports["target_tables"]), TABLE_KEY, "left_anti"
    )
    predictions = durations.with_predicted_ms(
        duration_model, durations.with_size_stats(pending_tables, size_stats)
    )
    copy_duration = F.when(F.col("step_name") == "clone_managed", F.col("predicted_ms"))
    predictions = predictions.withColumn("predicted_ms", copy_duration)
    return failures.with_failure_probability(failure_model, predictions, listing)


def _is_before(cutoff: str) -> Column:
    return F.col("started_at") < F.lit(cutoff).cast("timestamp")


def _mean(df: DataFrame, column: Column) -> float | None:
    return df.agg(F.avg(column)).first()[0]
