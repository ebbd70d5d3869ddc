"""Find cliques of mutually similar embeddings without pairwise comparisons.

Angles obey the triangle inequality, so all vectors within half the threshold angle of a centroid
match each other. A near-duplicate cluster may contain a third of all rows. Treating it as a clique
takes a few cosine computations per member instead of one per pair.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.llm.frames import let, materialize_and_free_shuffles
from metaferry.operators.joins import lookup_join

# An unrelated vector may lead a cluster's cell by chance, but this many rarely precede all members.
_MAX_LEADER_CANDIDATES = 3

# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def find_cliques(
    vectors: DataFrame, leader_candidates: DataFrame, cosine: float
) -> DataFrame:
    """Return `(key, clique)` for the `(key, name, vector)` rows that are assigned to a clique.

    Every pair in a clique has a similarity of at least `cosine`. `leader_candidates` holds
    `(key, leader)`: the names of a few possible neighbours of each vector. A vector is assigned to
    the smallest leader that meets the threshold, and each group's centroid is the mean of its
    vectors. Poor candidates make the cliques smaller, but never cause false positives.
    """
    top_candidates = F.slice(
        F.sort_array(F.collect_set("leader")), 1, _MAX_LEADER_CANDIDATES
    ).alias("tried")
    with_candidates = lookup_join(
        vectors, leader_candidates.groupBy("key").agg(top_candidates), ["key"]
    )
    unit_vectors = materialize_and_free_shuffles(
        with_candidates.select(
            "key", "name", "tried", _l2_normalise(F.col("vector")).alias("unit")
        )
    )

    leaders = unit_vectors.select(
        F.col("name").alias("leader"), F.col("unit").alias("lead")
    )
    candidate_pairs = lookup_join(
        unit_vectors.withColumn("leader", F.explode("tried")), leaders, ["leader"]
    )
    matches_by_key = candidate_pairs.where(_dot("unit", "lead") >= cosine).groupBy(
        "key"
    )
    assignments = matches_by_key.agg(F.min("leader").alias("clique"))
    members = lookup_join(
        unit_vectors.select("key", "unit"),
        materialize_and_free_shuffles(assignments),
        ["key"],
    )

    # Materialize, since a retried task could sum in another order and get a different centroid.
    centroids = materialize_and_free_shuffles(_compute_centroids(members))
    is_within_radius = (
        _dot("unit", "centre") >= math.cos(math.acos(cosine) / 2) + _MARGIN
    )
    return materialize_and_free_shuffles(
        lookup_join(members, centroids, ["clique"])
        .where(is_within_radius)
        .select("key", "clique")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    coordinates = members.select("clique", F.posexplode("unit").alias("axis", "number"))
    axis_sums = coordinates.groupBy("clique", "axis").agg(
        F.sum("number").alias("total")
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    vector_sums = axis_sums.groupBy("clique").agg(ordered_sums.alias("total"))
    return vector_sums.select("clique", _l2_normalise(F.col("total")).alias("centre"))


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalise(vector: Column) -> Column:
    """Scale to unit length. Max-abs scaling first avoids overflow and underflow in the squares."""

    def divide(values: Column, scale: Column) -> Column:
        return let(scale, lambda divisor: F.transform(values, lambda x: x / divisor))

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))
