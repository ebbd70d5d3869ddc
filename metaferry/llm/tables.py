"""Read corpus tables stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from metaferry.sources.filesystem import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of these tables from a Parquet file or directory. Extra columns are allowed.

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `labels`: `doc_id`, `quality`, `toxic`, for a subset of the documents
    - `embeddings`: `vec_id`, `embedding`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    """
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
