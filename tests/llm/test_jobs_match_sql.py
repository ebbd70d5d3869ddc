"""Tests comparing the near-duplicate jobs with their reference SQL queries."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from metaferry.llm import jobs, sql
from tests.llm.test_embeddings import INVALID_VECTORS, rotate_vectors
from tests.support import assert_matches_sql


def test_document_clusters_match_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    result = jobs.near_duplicate_classes(spark, data_dir).toArrow()
    assert len(result["component_id"].unique()) < result.num_rows
    assert_matches_sql(result, sql.NEAR_DUPLICATE_CLASSES, data_dir)


def test_embedding_clusters_match_sql_with_injected_duplicates(
    spark, sample_data, tmp_path
):
    sample_table = pq.read_table(sample_data / "sf0.01/embeddings.parquet")
    rng = np.random.default_rng(1)
    base_vectors = np.array(sample_table["embedding"].to_pylist())
    near_duplicates = rotate_vectors(
        rng, base_vectors[rng.integers(40, size=120)], rng.uniform(0.93, 0.99, 120)
    )
    vectors = (
        np.vstack([base_vectors, near_duplicates, base_vectors[35:45]]).tolist()
        + INVALID_VECTORS
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors})
    pq.write_table(
        pa.concat_tables([table, table[:3]]), tmp_path / "embeddings.parquet"
    )

    result = jobs.embedding_duplicate_classes(spark, str(tmp_path)).toArrow()
    assert len(result["component_id"].unique()) < len(vectors) - 50
    assert_matches_sql(result, sql.EMBEDDING_DUPLICATE_CLASSES, str(tmp_path))
