"""Utilities for validating and converting embedding vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `(id, vector, dims)` for rows with a non-null ID and a finite, non-zero vector."""
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    vectors_df = (
        df.select(F.col(id_col).cast("long"), vector).toDF("id", "vector").dropna()
    )
    # Spark orders NaN above infinity, so one check on the max absolute value excludes both.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~F.exists("vector", F.isnull)
    return vectors_df.where(is_valid).withColumn("dims", F.size("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
