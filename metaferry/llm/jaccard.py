"""Near-duplicate clustering by exact Jaccard similarity of word shingles, via a grouped prefix join.

Identical sets are deduplicated. Sets with the same size and prefix form a group. The prefix, size
and position filters are applied to group pairs, and only the remaining candidates are expanded and
their members verified.

One near-duplicate cluster may be a third of the corpus, so its pairs are never enumerated. The join
runs in two passes. The first compares each group only with its leader, the most typical set that
shares a prefix shingle with it, which builds initial clusters in linear work. The second covers all
group pairs whose members are not already known to be connected. The resulting components are the
same as if every pair had been verified.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    reduce_to_star_edges,
)
from metaferry.llm.frames import (
    hash_bucket,
    materialize_and_free_shuffles,
    sanitise_utf8,
)
from metaferry.llm.prefixes import build_prefix_sets
from metaferry.operators.graph import connected_components
from metaferry.operators.joins import fan_out_join, lookup_join

# A large group is verified in parts of about this many members, or fewer if their sets are large.
_PART_MEMBERS, _PART_SHINGLES = 64, 1 << 16

_EDGE_SCHEMA = "src long, dst long"


def jaccard_components(
    docs: DataFrame,
    *,
    words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` per row, labelling components by smallest id.

    Text is split on ASCII whitespace, and A to Z are lower-cased. A document's shingle set is its
    distinct n-grams of `words` words, compared by 64-bit hashes; a shorter text is one shingle. Two
    documents match if their Jaccard similarity is at least `similarity`, in exact arithmetic.

    Null or blank text has no shingles and matches nothing. Long texts are not truncated. Rows with
    the same id are kept and treated as one document with all of their matches. Rows with a null id
    are dropped, other columns are ignored, and empty input gives empty output.
    """
    sets, join = _prepare_similarity_join(docs, words, similarity, id_col, text_col)
    initial_clusters = connected_components(join.links_to_leaders())
    edges = (
        join.links_between(initial_clusters)
        .union(initial_clusters)
        .union(join.links_to_equals())
    )
    components = connected_components(edges).toDF("id", "component")
    return lookup_join(sets.select("id", "size"), components, ["id"], "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **kwargs
) -> DataFrame:
    """Keep only the smallest id in each `jaccard_components` cluster, plus rows with a null id."""
    components = jaccard_components(docs, id_col=id_col, **kwargs)
    duplicates = components.where("doc_id != component_id").select(
        F.col("doc_id").alias(id_col)
    )
    return docs.join(duplicates, docs[id_col] == duplicates[id_col], "left_anti")


class SimilarPairs(NamedTuple):
    """All matches in a corpus, without expanding exact duplicates into pairs.

    `members` has `(doc_id, n_shingles, representative_id)` for every row, where the smallest id
    represents all documents with the same set. `pairs` has `(left_id, right_id, similarity)` for
    each matching pair of representatives, with the smaller id first.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `(doc_id, n_links)`: how many other rows each matches, exact duplicates included."""
        non_empty = self.members.where("n_shingles > 0")
        member_counts = non_empty.groupBy(
            F.col("representative_id").alias("other")
        ).count()
        edges = self.pairs.select("left_id", "right_id")
        symmetric_edges = edges.union(edges.select("right_id", "left_id")).toDF(
            "own", "other"
        )
        neighbour_counts = lookup_join(
            symmetric_edges, member_counts, ["other"]
        ).select("own", "count")
        grouped = neighbour_counts.union(
            member_counts.select("other", F.col("count") - 1)
        ).groupBy("own")
        totals = grouped.sum("count").toDF("representative_id", "n_links")
        with_counts = lookup_join(self.members, totals, ["representative_id"], "left")
        return with_counts.select("doc_id", F.zeroifnull("n_links").alias("n_links"))


def jaccard_pairs(
    docs: DataFrame,
    *,
    words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return the pairs behind `jaccard_components`, with the same text and null id handling.

    A cluster of `n` near duplicates has up to `n` squared pairs, so prefer components when they
    suffice. Repeated rows are exact duplicates, and different texts with one id share matches.
    """
    sets, join = _prepare_similarity_join(docs, words, similarity, id_col, text_col)
    members = lookup_join(sets, join.representatives(), ["set_key"], "left")
    members = members.select("id", "size", F.coalesce("dst", "id"))
    pair_keys = F.least("src", "dst").alias("left_id"), F.greatest("src", "dst").alias(
        "right_id"
    )
    grouped_edges = join.all_links().where("src != dst").groupBy(*pair_keys)
    return SimilarPairs(
        members.toDF("doc_id", "n_shingles", "representative_id"),
        materialize_and_free_shuffles(
            grouped_edges.agg(F.max("similarity").alias("similarity"))
        ),
    )


def _prepare_similarity_join(
    docs: DataFrame, words: int, similarity: float, id_col: str, text_col: str
) -> tuple[DataFrame, "_GroupedJoin"]:
    """Return all materialized shingle sets and a join over those that may have a match."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and words at least 1."
        )
    texts = docs.select(F.col(id_col).cast("long"), sanitise_utf8(text_col)).toDF(
        "id", "text"
    )
    sets = materialize_and_free_shuffles(
        build_prefix_sets(texts.dropna(subset="id"), words, threshold)
    )
    return sets, _GroupedJoin(sets.where(F.col("set_key").isNotNull()), threshold)


class _GroupedJoin:
    """Similarity join passes over the candidate sets. Each returns edges as `(src, dst)`."""

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        group_cols = ("set_key", "group_key", "size", "private", "commonness")
        self._distinct = materialize_and_free_shuffles(
            sets.groupBy(*group_cols, "prefix").agg(F.min("id").alias("id"))
        )

    def representatives(self) -> DataFrame:
        """Return `(set_key, dst)`, where `dst` is the smallest id with that set."""
        return self._distinct.select("set_key", F.col("id").alias("dst"))

    def links_to_equals(self) -> DataFrame:
        members = self._sets.select("set_key", F.col("id").alias("src"))
        return lookup_join(members, self.representatives(), ["set_key"]).select(
            "src", "dst"
        )

    def links_to_leaders(self) -> DataFrame:
        """Verify each group's members against its leader, the most typical candidate set."""
        leader_order = F.struct(
            "private", (-F.col("commonness")).alias("rarity"), "id", "set_key"
        )
        groups = self._distinct.groupBy("group_key", "size", "private", "prefix").agg(
            F.min(leader_order).alias("best")
        )
        postings = _build_postings(groups, "best", "group_key")
        shingle_leaders = postings.groupBy("shingle").agg(F.min("own").alias("other"))
        group_leaders = (
            lookup_join(postings, shingle_leaders, ["shingle"])
            .groupBy("own.group_key")
            .agg(
                F.min(
                    F.when(self._may_match(), F.col("other.best")).otherwise(
                        F.col("own.best")
                    )
                )
            )
            .toDF("group_key", "leader")
        )
        members = lookup_join(
            self._distinct.select("group_key", "id", "set_key"),
            group_leaders,
            ["group_key"],
        )
        pair = F.array(
            F.struct("id", "set_key"), F.struct("leader.id", "leader.set_key")
        )
        candidates = members.where(F.col("set_key") != F.col("leader.set_key")).select(
            F.col("set_key").alias("meeting"),
            F.posexplode(pair).alias("side", "member"),
        )
        return self._verify(
            candidates.select("meeting", "side", "member.*"),
            _find_spanning_edges,
            _EDGE_SCHEMA,
        )

    def links_between(self, clusters: DataFrame) -> DataFrame:
        """Verify all pairs of parts that pass the filters, unless both are in the same cluster."""
        return self._verify(
            self._seats_between(clusters), _find_spanning_edges, _EDGE_SCHEMA
        )

    def all_links(self) -> DataFrame:
        """Return every edge between representatives, in either direction, with its `similarity`."""
        candidates = self._seats_between(self._distinct.select("id", "id").limit(0))
        return self._verify(
            candidates, _find_verified_edges, f"{_EDGE_SCHEMA}, similarity double"
        )

    def _seats_between(self, clusters: DataFrame) -> DataFrame:
        members = materialize_and_free_shuffles(self._in_parts(clusters))
        is_single_cluster = F.min("family") == F.max("family")
        parts = members.groupBy("part", "size", "private", "prefix").agg(
            F.when(is_single_cluster, F.min("family")).alias("family")
        )
        postings = _build_postings(parts, "part", "family")

        # For each shingle, join the parts outside its largest cluster to all of its parts.
        cluster_counts = postings.groupBy("shingle", "own.family").count()
        shingle_stats = cluster_counts.groupBy("shingle").agg(
            F.max(F.struct("count", "family"))["family"].alias("largest"),
            ((F.count("*") > 1) | (F.count("family") == 0)).alias("is_contested"),
        )
        postings = materialize_and_free_shuffles(
            lookup_join(postings, shingle_stats.where("is_contested"), ["shingle"])
        )
        minority_postings = postings.where(
            _families_differ("own.family", "largest")
        ).select("shingle", "own")
        all_postings = postings.select("shingle", F.col("own").alias("other"))
        candidate_pairs = (
            fan_out_join(minority_postings, all_postings, ["shingle"])
            .where(_families_differ("own.family", "other.family") & self._may_match())
            .select(F.sort_array(F.array("own.part", "other.part")).alias("meeting"))
            .distinct()
        )
        sides = candidate_pairs.select(
            "meeting", F.posexplode("meeting").alias("side", "part")
        )
        return lookup_join(sides, members.select("part", "id", "set_key"), ["part"])

    def _in_parts(self, clusters: DataFrame) -> DataFrame:
        """Split each group by cluster into parts of bounded size; unclustered sets share parts."""
        members = lookup_join(
            self._distinct, clusters.toDF("id", "family"), ["id"], "left"
        )
        members = members.withColumn("kin", F.struct("group_key", "family"))
        part_size = F.least(
            F.lit(_PART_MEMBERS), F.ceil(_PART_SHINGLES / F.col("size"))
        )
        bucket = hash_bucket(F.ceil(F.col("count") / part_size), "set_key")
        return lookup_join(members, members.groupBy("kin").count(), ["kin"]).select(
            *("id", "set_key", "size", "private", "prefix"),
            F.coalesce("family", "id").alias("family"),
            F.xxhash64("kin", bucket).alias("part"),
        )

    def _may_match(self) -> Column:
        """Combine the size and position filters: the maximum overlap must meet the threshold."""
        max_overlap = F.least("own.rest", "other.rest")
        return _meets_threshold(
            max_overlap, F.col("own.size") + F.col("other.size"), self._threshold
        )

    def _verify(
        self, candidates: DataFrame, find_edges: Callable, schema: str
    ) -> DataFrame:
        """Compare members `(id, set_key)` on sides 0 and 1 of each candidate pair (`meeting`)."""
        threshold = self._threshold

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (find_edges(batch["members"], threshold) for batch in batches)

        shingle_sets = self._sets.select("id", "set_key", "size", "shared")
        members = F.collect_list(F.struct("side", "id", "size", "shared")).alias(
            "members"
        )
        candidate_pairs = (
            lookup_join(candidates, shingle_sets, ["id", "set_key"])
            .groupBy("meeting")
            .agg(members)
        )
        return candidate_pairs.select("members").mapInArrow(verify_batches, schema)


def _build_postings(groups: DataFrame, *cols: str) -> DataFrame:
    """Return `(shingle, own)` per prefix shingle. `own.rest` counts shingles from it onward."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = F.col("size") - F.col("private") - F.col("place")
    return exploded.select(
        "shingle", F.struct(*cols, "size", remaining.alias("rest")).alias("own")
    )


def _families_differ(left_col: str, right_col: str) -> Column:
    """Check whether two cluster ids differ. Null means mixed clusters and always differs."""
    return F.coalesce(F.col(left_col) != F.col(right_col), F.lit(True))


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _find_spanning_edges(meetings: pa.ListArray, threshold: Fraction) -> pa.RecordBatch:
    """Return at most one edge per member, preserving the connectivity of the verified pairs."""
    edges = _find_verified_edges(meetings, threshold)
    star_edges = reduce_to_star_edges(edges["src"].to_numpy(), edges["dst"].to_numpy())
    return pa.record_batch(list(star_edges), ["src", "dst"])


def _find_verified_edges(meetings: pa.ListArray, threshold: Fraction) -> pa.RecordBatch:
    members = meetings.values
    sides, ids, sizes = (
        members.field(name).to_numpy() for name in ("side", "id", "size")
    )
    shingles, offsets = from_binary(members.field("shared"), np.uint64)
    edges = [(ids[:0], ids[:0], np.zeros(0))]
    for start, end in pairwise(meetings.offsets.to_pylist()):
        left, right = (
            start + np.flatnonzero(sides[start:end] == side) for side in (0, 1)
        )
        distinct, columns = np.unique(
            shingles[offsets[start] : offsets[end]], return_inverse=True
        )
        bitsets = np.zeros((end - start, len(distinct)), bool)
        bitsets[offsets_to_row_indices(offsets[start : end + 1]), columns] = True
        bitsets = np.packbits(bitsets, axis=1)
        overlaps = np.bitwise_count(
            bitsets[left - start, None] & bitsets[right - start]
        ).sum(2, np.int64)
        rows, columns = _meets_threshold(
            overlaps, sizes[left, None] + sizes[right], threshold
        ).nonzero()
        left = left[rows]
        right = right[columns]
        overlap = overlaps[rows, columns]
        edges.append(
            (ids[left], ids[right], overlap / (sizes[left] + sizes[right] - overlap))
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*edges))), ["src", "dst", "similarity"]
    )
