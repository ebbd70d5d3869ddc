"""Approximate nearest neighbour search using collision-counting LSH.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
identical vectors do not cause task skew. A task indexes one shard and runs one query block against
it. Only each shard's top-k results are shuffled for the final ranking.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaferry.llm.collision_index import CollisionIndex, LSHConfig, euclidean_distances
from metaferry.llm.frames import hash_bucket
from metaferry.llm.vectors import to_matrix, filter_valid_vectors
from metaferry.session import get_shuffle_partitions

SHARD_ROWS, BLOCK_ROWS = 8192, 8192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    hashing: LSHConfig = LSHConfig(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the `k` nearest vectors found per query.

    `score` is the Euclidean distance in double precision, and ties go to the smaller id. Every
    vector is indexed. A query never matches its own id or a vector of another dimension, and gets
    all other vectors if there are `k` or fewer. Rows with a null id, or a null, empty, zero or
    non-finite vector, are excluded. Duplicate rows count once, other columns are ignored, and empty
    input gives empty output.
    """
    inputs = [filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)]
    bucket_counts = vectors.count() // shard_rows + 1, queries.count() // block_rows + 1
    return _search(*inputs, *bucket_counts, k, partial(CollisionIndex, hashing=hashing))


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall of `results` against the exact, brute-force neighbours of `queries`."""
    inputs = [filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)]
    bucket_counts = vectors.count() // SHARD_ROWS + 1, queries.count() // BLOCK_ROWS + 1
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = _search(*inputs, *bucket_counts, k, _BruteForceIndex).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class _BruteForceIndex:
    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(self._vectors)), euclidean_distances(self._vectors, query)


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    n_shards: int,
    n_blocks: int,
    k: int,
    make_index: Callable,
) -> DataFrame:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(shard, block, k, make_index)

    shard_id = hash_bucket(n_shards, "id")
    block_id = hash_bucket(n_blocks, "id")
    shard_tiles = F.sequence(shard_id * n_blocks, shard_id * n_blocks + n_blocks - 1)
    block_tiles = F.sequence(block_id, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks))
    # A fixed partition count stops Spark from coalescing small but compute-heavy tiles.
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    left, right = (
        df.withColumn("tile", F.explode(tile_ids)).repartition(
            n_partitions, "tile", "dims"
        )
        for df, tile_ids in ((vectors, shard_tiles), (queries, block_tiles))
    )
    tiles = left.groupBy("tile", "dims").cogroup(right.groupBy("tile", "dims"))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search_block(
    shard: pa.Table, block: pa.Table, k: int, make_index: Callable
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if shard.num_rows and block.num_rows:
        ids, vectors = _deduplicate_by_id(shard)
        index = make_index(vectors)
        for query_id, query in zip(*_deduplicate_by_id(block)):
            rows, scores = index.search(query, k + (query_id in ids))
            is_not_self = ids[rows] != query_id
            rows = rows[is_not_self]
            scores = scores[is_not_self]
            candidates = np.flatnonzero(scores <= np.sort(scores)[:k].max(initial=0))
            top_k = candidates[scores[candidates].argsort(kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    return ids, to_matrix(table["vector"].take(first_indices))
