"""Cluster near-duplicate embeddings using binary code filtering and exact verification.

Identical vectors are deduplicated and counted. LSH banding then hashes their codes into cells
(buckets), so that near duplicates share at least one with high probability. Within a cell,
similarity estimates and their confidence bounds select the candidate pairs that need an exact
cosine. This step shuffles only codes; full vectors are fetched only for candidates. Oversized cells
are split into tiles of bounded size, each pair is counted only in its first shared band, and tiles
emit per-vector rows, never pairs. Very similar vectors in an oversized cell form a clique, whose
members do not need to be compared with each other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.llm.arrays import (
    matrix_to_binary,
    from_binary,
    to_list_array,
    reduce_to_star_edges,
)
from metaferry.llm.binary_codes import Codes, Quantizer, rescale_vectors
from metaferry.llm.cliques import find_cliques
from metaferry.llm.frames import hash_bucket, materialize_and_free_shuffles
from metaferry.llm.pairs import Pairs
from metaferry.llm.vectors import to_matrix, filter_valid_vectors
from metaferry.operators.graph import connected_components
from metaferry.operators.joins import lookup_join
from metaferry.session import get_shuffle_partitions

_CELL = ["dims", "band", "cell"]
_TILE = [*_CELL, "low", "high"]
_SEAT = [*_TILE, "slice", "id", "key"]


def embedding_components(
    df: DataFrame,
    *,
    cosine: float = 0.95,
    miss_rate: float = 1e-5,
    cell_rows: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` per row; `kept` marks a component's lowest id.

    Two vectors are linked if their double-precision cosine similarity is at least `cosine`. There
    are no false positives. Banding and the confidence bounds each miss a pair exactly at the
    threshold with probability about `miss_rate`, and more similar pairs far less often. Cells hold
    at most `cell_rows` rows on average.

    Null, empty and zero vectors are never linked, nor are those with any element that is not a
    finite number. Vectors of different lengths do not link to each other. Duplicate rows are
    retained and count as copies of each other. Rows with a null id are dropped, other columns are
    ignored, and empty input yields empty output.
    """
    if not 0 < cosine < 1:
        raise ValueError("The cosine must lie between 0 and 1.")
    screen = _Screen.sized(df.count() / cell_rows, cosine, miss_rate, seed)
    hash_key = F.struct(
        *[F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("one", "two")]
    )
    vectors = filter_valid_vectors(df, id_col, vector_col).withColumn("key", hash_key)
    distinct = vectors.groupBy("key", "dims").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    encoded_schema = (
        f"{distinct.schema.toDDL()}, signs binary, factors binary, cells array<long>"
    )
    encoded = materialize_and_free_shuffles(
        distinct.mapInArrow(screen.add_codes, encoded_schema)
    )

    encoded, tile_assignments = _assign_cliques_and_cells(
        encoded, 2 * cell_rows, cosine
    )
    candidates = _per_tile(
        tile_assignments,
        screen.suspects,
        tile_assignments.select(*_SEAT).schema.toDDL(),
    )
    candidate_vectors = lookup_join(
        candidates, encoded.drop("dims", "cells"), ["id", "key"]
    )
    verified = _per_tile(
        candidate_vectors, screen.verify, "id long, root long, links long"
    )
    link_counts = materialize_and_free_shuffles(
        verified.union(_count_clique_links(encoded))
    )

    components = connected_components(
        link_counts.select("id", "root").toDF("src", "dst")
    )
    totals = (
        encoded.select(
            "id", F.col("id").alias("root"), (F.col("copies") - 1).alias("links")
        )
        .union(link_counts)
        .union(components.withColumn("links", F.lit(0)))
        .groupBy("id")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    totals_by_key = encoded.select("id", "key").join(totals, "id").drop("id")
    linked = lookup_join(
        vectors.select("id", "key"), totals_by_key.where("links > 0"), ["key"]
    )
    totals_by_id = linked.groupBy("id").agg(
        F.min("root").alias("root"), F.max("links").alias("links")
    )
    all_ids = df.select(F.col(id_col).cast("long").alias("id")).dropna()
    component_id = F.coalesce("root", "id")
    return all_ids.join(totals_by_id, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _per_tile(
    seats: DataFrame, work: Callable[[pa.Table], pa.Table], columns: str
) -> DataFrame:
    # A fixed partition count stops Spark from coalescing small but compute-heavy tiles.
    repartitioned = seats.repartition(
        get_shuffle_partitions(seats.sparkSession), *_TILE
    )
    return repartitioned.groupBy(*_TILE).applyInArrow(lambda tile: work(tile), columns)


def _assign_cliques_and_cells(
    encoded: DataFrame, slice_rows: int, cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded vectors with a nullable `clique` column, and their tile assignments.

    Only oversized cells produce cliques.
    """
    cell_aggs = F.count("*").alias("count"), F.min("key.one").alias("leader")
    oversized_cells = materialize_and_free_shuffles(
        _entries(encoded)
        .groupBy(*_CELL)
        .agg(*cell_aggs)
        .where(F.col("count") > slice_rows)
    )
    if oversized_cells.isEmpty():
        encoded = encoded.withColumn("clique", F.lit(None).cast("long"))
        single_tile_cols = dict.fromkeys(["slice", "low", "high"], F.lit(0))
        tile_assignments = _entries(encoded).withColumns(single_tile_cols)
    else:
        leader_candidates = lookup_join(
            _entries(encoded), oversized_cells, _CELL
        ).select("key", "leader")
        named_vectors = encoded.select("key", F.col("key.one").alias("name"), "vector")
        cliques = find_cliques(named_vectors, leader_candidates, cosine)
        encoded = lookup_join(encoded, cliques, ["key"], "left")
        tile_assignments = _assign_tiles(_entries(encoded), slice_rows)
    return encoded, tile_assignments.select(*_SEAT, "clique", "signs", "factors")


def _entries(encoded: DataFrame) -> DataFrame:
    return encoded.select("*", F.posexplode("cells").alias("band", "cell"))


def _assign_tiles(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Split each oversized cell into slices and assign a tile to each pair of slices.

    The cell's largest clique occupies the last slices, which pair only with non-member slices.
    """
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    clique_sizes = entries.groupBy(*_CELL, "clique").count()
    cell_stats = clique_sizes.groupBy(*_CELL).agg(
        F.sum("count").alias("count"), largest_clique.alias("largest")
    )
    with_stats = lookup_join(
        entries,
        materialize_and_free_shuffles(cell_stats.where(F.col("count") > slice_rows)),
        _CELL,
        "left",
    )

    n_members = F.zeroifnull("largest.count")
    n_clique_slices = F.ceil(n_members / slice_rows)
    n_other_slices = F.coalesce(
        F.ceil((F.col("count") - n_members) / slice_rows), F.lit(1)
    )
    is_member = F.col("clique") == F.col("largest.clique")
    slice_id = F.when(
        is_member, n_other_slices + hash_bucket(n_clique_slices, "key")
    ).otherwise(hash_bucket(n_other_slices, "key"))
    n_paired_slices = F.when(is_member, n_other_slices).otherwise(
        n_other_slices + n_clique_slices
    )
    paired = with_stats.where(n_paired_slices > 0).withColumns(
        {
            "slice": slice_id,
            "other": F.explode(F.sequence(F.lit(0), n_paired_slices - 1)),
        }
    )
    tile_cols = {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    return paired.withColumns(tile_cols)


def _count_clique_links(encoded: DataFrame) -> DataFrame:
    """Return `(id, root, links)` per clique member, counting a link to each other member's rows."""
    members = encoded.where(F.col("clique").isNotNull()).select(
        "clique", "id", "copies"
    )
    clique_stats = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("rows")
    )
    return lookup_join(members, clique_stats, ["clique"]).select(
        "id", "root", F.col("rows") - F.col("copies")
    )


@dataclass(frozen=True)
class _Screen:
    """Executor-side encoding, candidate filtering and exact verification."""

    quantizer: Quantizer
    cosine: float
    deviations: float
    bands: int
    bits: int

    @classmethod
    def sized(
        cls, n_cells: float, cosine: float, miss_rate: float, seed: int
    ) -> "_Screen":
        bits = math.ceil(math.log2(max(n_cells, 1)))
        collision_prob = (1 - math.acos(cosine) / math.pi) ** bits
        bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)) if bits else 1
        )
        return cls(
            Quantizer(seed), cosine, -NormalDist().inv_cdf(miss_rate), bands, bits
        )

    def add_codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique().to_pylist():
                sub_batch = batch.filter(batch["dims"].to_numpy() == dims)
                codes = self.quantizer.encode(to_matrix(sub_batch["vector"]))
                cells = self.quantizer.cells(codes, self.bands, self.bits)
                cell_lists = to_list_array(
                    cells.ravel(), np.arange(len(cells) + 1) * self.bands
                )
                code_cols = [
                    matrix_to_binary(codes.signs),
                    matrix_to_binary(codes.factors),
                    cell_lists,
                ]
                names = [*sub_batch.column_names, "signs", "factors", "cells"]
                yield pa.record_batch(sub_batch.columns + code_cols, names)

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of vectors in pairs the confidence bounds cannot rule out."""
        pairs = self._pairs_in_doubt(tile)
        return tile.select(_SEAT).take(np.union1d(pairs.left, pairs.right))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each vector's count of verified links and smallest reachable id in this tile."""
        pairs = self._pairs_in_doubt(tile)
        vectors = rescale_vectors(to_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        cosines = pairs.products(vectors)
        cosines /= np.outer(norms[pairs.left], norms[pairs.right])
        linked = pairs.where(cosines >= self.cosine)

        ids, (left, right) = tile["id"].to_numpy(), linked.spanning()
        leaves, roots = reduce_to_star_edges(ids[left], ids[right])
        link_counts = np.pad(
            linked.partner_totals(tile["copies"].to_numpy()), (0, len(leaves))
        )
        return pa.table(
            {"id": np.r_[ids, leaves], "root": np.r_[ids, roots], "links": link_counts}
        )

    def _pairs_in_doubt(self, tile: pa.Table) -> Pairs:
        """Return the candidate pairs not already covered by a clique or an earlier band."""
        dims, band, _, low, high = (tile[name][0].as_py() for name in _TILE)
        signs = from_binary(tile["signs"])[0].reshape(tile.num_rows, -1)
        codes = Codes(
            signs, from_binary(tile["factors"], np.float32)[0].reshape(-1, 2), dims
        )
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (low, high)
        )
        if not len(left) or not len(right):
            return Pairs(left[:0], right[:0], np.zeros((0, 0), bool))
        rows, columns, mask = self.quantizer.may_reach(
            codes.take(left), codes.take(right), self.cosine, self.deviations
        )
        pairs = Pairs(left[rows], right[columns], mask)
        if low == high:
            ids = tile["id"].to_numpy()
            pairs = pairs.where(ids[pairs.left, None] < ids[pairs.right])
        singleton_ids = pa.array(np.arange(tile.num_rows))
        pairs = pairs.differing_in(
            pc.coalesce(tile["clique"], singleton_ids).to_numpy()
        )
        if pairs.mask.size:
            for cells in self.quantizer.cells(codes, self.bands, self.bits).T[:band]:
                pairs = pairs.differing_in(cells)
        return pairs
