"""Regression model that predicts a table's copy duration from its file count and total size.

Durations span several orders of magnitude, so the model fits log duration with single-pass least
squares. Each feature is `log(1 + x / scale)`: flat below its scale, where fixed costs dominate, and
a power law above it. A table with no known files may still be large, so a separate indicator
feature marks that case.
"""

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.outcomes import CLONE_STEPS, is_completed
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import deduplicate_tables
from metaferry.storage.files import table_root, with_sizes

_FEATURE_SCALES = {"num_files": [1, 30, 1000], "size_in_bytes": [10**6, 10**8, 10**10]}
_FEATURES = {
    f"{name}_{scale}": (name, scale)
    for name in _FEATURE_SCALES
    for scale in _FEATURE_SCALES[name]
}
_RIDGE_PENALTY = 0.001

# A synthetic one-second copy with near-zero weight keeps the fit well-defined for an empty log.
_PRIOR = "SELECT 0L AS num_files, 0L AS size_in_bytes, 1000L AS duration_ms, 0.001D AS weight"


def get_completed_copies(outcome_log: DataFrame) -> DataFrame:
    """Return the distinct completed copy attempts that have a positive duration."""
    is_timed_copy = F.col("step_name").isin(CLONE_STEPS) & (F.col("duration_ms") > 0)
    copies = outcome_log.where(is_timed_copy & is_completed())
    return copies.select(
        "attempt_id", "started_at", *TABLE_KEY, "duration_ms"
    ).distinct()


def get_table_size_stats(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Return `num_files` and `size_in_bytes` for each table in the listing."""
    return with_sizes(deduplicate_tables(listing, root=table_root()), files).select(
        *TABLE_KEY, *_FEATURE_SCALES
    )


def with_size_stats(tasks: DataFrame, size_stats: DataFrame) -> DataFrame:
    """Left join the output of `get_table_size_stats`, filling in 0 for unmatched tables."""
    return lookup_join(tasks, size_stats, TABLE_KEY, "left").fillna(
        0, list(_FEATURE_SCALES)
    )


def fit(copies: DataFrame) -> PipelineModel:
    """Train the model on rows with `num_files`, `size_in_bytes` and `duration_ms`."""
    training_data = copies.select(
        *_FEATURE_SCALES, "duration_ms", F.lit(1.0).alias("weight")
    )
    training_data = _with_features(
        training_data.unionByName(copies.sparkSession.sql(_PRIOR))
    )
    stages = [
        VectorAssembler(inputCols=[*_FEATURES, "is_unmeasured"], outputCol="features"),
        GeneralizedLinearRegression(
            family="gaussian", weightCol="weight", regParam=_RIDGE_PENALTY
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_data.withColumn("label", F.log("duration_ms"))
    )


def with_predicted_ms(model: PipelineModel, copies: DataFrame) -> DataFrame:
    """Add `predicted_ms` to rows with `num_files` and `size_in_bytes`."""
    estimate = F.least(F.exp("prediction"), F.lit(sys.float_info.max))
    # Round to whole milliseconds to mask noise from floating-point summation order in training.
    predicted_ms = F.greatest(F.round(estimate), F.lit(1.0)).alias("predicted_ms")
    return model.transform(_with_features(copies)).select(*copies.columns, predicted_ms)


def _with_features(copies: DataFrame) -> DataFrame:
    features = {
        name: F.log1p(F.greatest(input_col, F.lit(0)) / scale)
        for name, (input_col, scale) in _FEATURES.items()
    }
    return copies.withColumns(features | {"is_unmeasured": F.col("num_files") == 0})
