"""Tests comparing the grouped prefix join with brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metaferry.llm import jaccard, rarity
from metaferry.llm.jobs import near_duplicate_classes
from metaferry.llm.prefixes import build_prefix_sets, hash_shingles
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    brute_force_jaccard_clusters,
    build_shingle_sets,
    prose,
)
from tests.support import assert_rows_equal, get_executed_plan, rows


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus of deduplication edge cases.

    Includes clusters near the similarity threshold, a transitive chain, a shared passage, large
    duplicate clusters, and null, blank and non-ASCII texts.
    """
    rng = random.Random(5)
    shared_passage = prose(0, 60)
    texts = [
        apply_random_edits(prose(n % 12, 40 + 15 * (n % 12)), n, n % 5)
        for n in range(180)
    ]
    texts += [f"{shared_passage} {prose(100 + n, n % 14)}" for n in range(90)]
    texts += [f"{prose(50, 100)} only{n}" for n in range(150)] + [prose(51)] * 70
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(120)]
    chain_words = prose(52, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    numbered_words = [f"w{n}" for n in range(12)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:-1]),
        prose(53, 40_000),
        prose(53, 39_000),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0b WORDS",
        "É",
        "é",
        "a\xa0b",
        "a b\x00",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_clusters_match_brute_force(spark, as_on_a_cluster, words, percent):
    texts = make_edge_case_corpus()
    docs_df = documents(spark, texts).withColumns(
        {"id": F.lit(0), "component_id": F.lit("clash")}
    )
    result_df = jaccard.jaccard_components(
        docs_df, words=words, similarity=percent / 100
    )
    assert_rows_equal(result_df, brute_force_jaccard_clusters(texts, words, percent))


def test_pairs_and_link_counts_match_brute_force(spark, as_on_a_cluster):
    texts = make_edge_case_corpus()
    sets = build_shingle_sets(texts, 5)
    canonical_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    edges = [
        (a, b, overlap / union_size)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 5 * overlap >= 4 * (union_size := len(sets[a]) + len(sets[b]) - overlap)
    ]
    degrees = Counter(node for *endpoints, _ in edges for node in endpoints)

    result = jaccard.jaccard_pairs(
        documents(spark, texts).withColumn("similarity", F.lit("clash"))
    )
    assert_rows_equal(
        result.members,
        [(n, len(shingles), canonical_ids[n]) for n, shingles in enumerate(sets)],
    )
    assert_rows_equal(
        result.pairs,
        [
            (a, b, s)
            for a, b, s in edges
            if (a, b) == (canonical_ids[a], canonical_ids[b])
        ],
    )
    assert_rows_equal(result.link_counts(), [(n, degrees[n]) for n in range(len(sets))])


def test_jaccard_pairs_handles_duplicate_rows_and_empty_input(spark):
    docs_df = create_local_dataframe(
        spark, [(1, "a"), (None, "a"), (2, None)] * 2, "doc_id long, text string"
    )
    assert_rows_equal(
        jaccard.jaccard_pairs(docs_df).link_counts(), [(1, 1), (2, 0)] * 2
    )
    assert all(df.isEmpty() for df in jaccard.jaccard_pairs(docs_df.limit(0)))


def test_shingle_counts_match_for_direct_and_multi_stage_shuffles(spark, monkeypatch):
    texts = make_edge_case_corpus()
    sets = [shingles.tolist() for shingles in hash_shingles(pa.array(texts), 3)]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    singleton_counts = [
        sum(doc_freq[shingle] == 1 for shingle in shingles) for shingles in sets
    ]

    docs_df = documents(spark, texts).toDF("id", "text")
    direct_df = build_prefix_sets(docs_df, 3, Fraction(9, 10))
    assert_rows_equal(direct_df.select("id", "private"), enumerate(singleton_counts))
    monkeypatch.setattr(rarity, "MAX_FAN", 2)
    multi_stage_df = build_prefix_sets(docs_df, 3, Fraction(9, 10))
    assert_rows_equal(multi_stage_df, rows(direct_df))
    assert get_executed_plan(multi_stage_df).count(") ReusedExchange") == 3


def test_near_duplicate_job_matches_brute_force_on_sample_data(spark, sample_data):
    docs_table = pq.read_table(sample_data / "sf0.001/documents.parquet").sort_by(
        "doc_id"
    )
    expected = brute_force_jaccard_clusters(docs_table["text"].to_pylist(), 3, 90)
    assert_rows_equal(
        near_duplicate_classes(spark, str(sample_data / "sf0.001")), expected
    )


def test_deduplication_keeps_all_rows_and_columns_of_one_id_per_cluster(spark):
    expected = [
        (1, prose(1), "a"),
        (1, prose(1), "a"),
        (None, prose(1), None),
        (3, None, "c"),
    ]
    near_duplicates = [(2, apply_random_edits(prose(1), 1, 1), "b")]
    docs_df = create_local_dataframe(
        spark,
        expected + near_duplicates,
        "doc_id long, text string, component_id string",
    )
    assert_rows_equal(jaccard.drop_near_duplicates(docs_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_components(documents(spark, [])).isEmpty()


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        jaccard.jaccard_components(documents(spark, []), similarity=0)
