"""Persist fitted models between runs."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from metaferry.sources.stored import VersionStore


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model as a new version in `folder`, retaining earlier versions."""
    VersionStore(spark, folder).add("full", model.save)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest fully saved model version."""
    version_paths = VersionStore(spark, folder).current()
    if not version_paths:
        raise FileNotFoundError(f"No model has been saved in {folder}.")
    return PipelineModel.load(version_paths[0])
