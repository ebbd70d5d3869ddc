"""Pipeline that converts raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("pii", stages.pseudonymise),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pseudonymise the documents in `sf_dir`, and return packed chunks."""
    return stages.run_stages(spark, STAGES, sf_dir)
