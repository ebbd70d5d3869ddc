"""Tests comparing the distributed operators with brute-force results on skewed inputs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from metaferry.operators.containment import join_ancestor_roots, prefilter_by_roots
from metaferry.operators.difference import count_differences
from metaferry.operators.graph import (
    connected_components,
    dependency_levels,
    transitive_closure,
)
from metaferry.operators.joins import fan_out_join, lookup_join, mark_matches
from metaferry.operators.keyed import latest_per_key
from metaferry.operators.ordered import with_running_aggregates
from metaferry.operators.quantiles import weighted_quantiles
from metaferry.sources.local import create_local_dataframe
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def compute_bfs_distances(start, edges) -> dict:
    """Return the BFS distance to each reachable node. Includes `start` only if it is in a cycle."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def make_random_edges(
    num_nodes: int, num_edges: int, seed: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "none": [],
    "shuffled chain": list(pairwise(random.Random(0).sample(range(70), 70))),
    "ring with a tail and a loop": [*pairwise([*range(12), 4]), (20, 20), (0, 1)],
    "sparse": make_random_edges(60, 55, seed=1),
    "dense without cycles": [
        (a, b) for a, b in make_random_edges(25, 300, seed=2) if a > b
    ],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_returns_shortest_distances(spark, edges):
    expected = [
        (src, dst, distance)
        for src in {src for src, _ in edges}
        for dst, distance in compute_bfs_distances(src, edges).items()
        if dst != src
    ]
    assert_rows_equal(
        transitive_closure(create_local_dataframe(spark, edges, "src int, dst int")),
        expected,
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_are_labeled_by_min_node(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(compute_bfs_distances(node, undirected_edges))
        for node, _ in undirected_edges
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_rows_equal(
        connected_components(create_local_dataframe(spark, edges, "src int, dst int")),
        expected,
    )


@pytest.mark.parametrize(
    ("graph", "shortcut_width"), [*[(name, 256) for name in GRAPHS], ("sparse", 1)]
)
def test_dependency_levels_use_longest_path(spark, graph, shortcut_width):
    edges = GRAPHS[graph]
    nodes = {node for edge in edges for node in edge}
    dependencies = {
        node: sorted({dst for src, dst in edges if src == node}) for node in nodes
    }
    marked = {node for node in nodes if node % 11 == 3}
    levels = {}
    for _ in nodes:
        for node in nodes:
            if all(dep in levels for dep in dependencies[node]):
                levels[node] = 1 + max(
                    (levels[dep] for dep in dependencies[node]), default=0
                )
    expected = [
        (
            node,
            levels.get(node),
            not marked.isdisjoint([node, *compute_bfs_distances(node, edges)]),
        )
        for node in nodes
    ]
    input_rows = [(node, dependencies[node], node in marked) for node in nodes]
    df = create_local_dataframe(
        spark, input_rows, "node int, depends_on array<int>, is_marked boolean"
    )
    assert_rows_equal(dependency_levels(df, shortcut_width), expected)


def make_skewed_rows(num_rows: int, seed: int) -> list[tuple]:
    """Return `(key, position, value)` rows, with about half on one hot key and some null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(20)}"]),
            pos,
            rng.choice([None, pos % 17 - 8]),
        )
        for pos in rng.sample(range(num_rows), num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "global"])
def test_running_aggregates_carry_across_partitions(spark, keys):
    input_rows = make_skewed_rows(600, seed=3)
    values_by_key, expected = defaultdict(list), []
    for key, pos, value in sorted(input_rows, key=lambda row: row[1]):
        preceding = values_by_key[key if keys else None]
        expected.append((key, pos, value, max(preceding, default=None), sum(preceding)))
        preceding += [] if value is None else [value]
    df = create_local_dataframe(spark, input_rows, "key string, at bigint, value int")
    value = F.col("value")
    result = with_running_aggregates(
        df, keys, ["at"], maxima={"most": value}, sums={"total": value}
    )
    assert_rows_equal(result, expected)


def test_fan_out_join_returns_each_pair_once(spark):
    left = make_skewed_rows(200, seed=4) * 2
    right = make_skewed_rows(90, seed=5)
    joined = fan_out_join(
        create_local_dataframe(
            spark, [*left, (None, 0, 0)], "key string, a int, b int"
        ),
        create_local_dataframe(
            spark, [*right, (None, 0, 0)], "key string, c int, d int"
        ),
        ["key"],
        pairs_per_shard=50,
    )
    expected = [(*lhs, *rhs[1:]) for lhs in left for rhs in right if lhs[0] == rhs[0]]
    assert_rows_equal(joined, expected)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_mark_matches_preserves_row_count_and_returns_non_null_flag(spark):
    df = create_local_dataframe(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, other int"
    )
    expected = [("a", True), ("a", True), ("b", False), (None, False)]
    assert_rows_equal(mark_matches(df, lookup_df, ["key"], "is_known"), expected)


def test_latest_per_key_keeps_latest_row_with_null_value(spark):
    input_rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 5, "kept")]
    df = create_local_dataframe(spark, input_rows, "key string, at int, value string")
    assert_rows_equal(
        latest_per_key(df, ["key"], "at"), [("a", 2, None), (None, 5, "kept")]
    )


def test_join_ancestor_roots_matches_only_whole_path_segments(spark):
    paths = [
        "s3://b/t",
        "s3://b/t/p=1",
        "s3://b/t_old",
        "s3://b/T",
        "s3://b//t",
        "/t",
        "t",
        "",
    ]
    roots = ["s3://b/t", "s3://b", "s3:", "/t", "t/u", ""]
    expected = [
        (p, root) for p in paths for root in roots if f"{p}/".startswith(f"{root}/")
    ]
    joined = join_ancestor_roots(
        create_local_dataframe(
            spark, [(path,) for path in [*paths, None]], "path string"
        ),
        "path",
        create_local_dataframe(spark, [(root,) for root in roots], "root string"),
    )
    assert_rows_equal(joined.select("path", "root"), expected)


def test_prefilter_by_roots_keeps_all_matches_including_duplicates(spark):
    matches = ["s3://b/orders", "s3://b/orders", "s3://b/é/p=1/t", "s3://b/_t", ""]
    non_matches = ["s3://b", "s3://b/t/p=10", "s3://b/t/_log", None]
    df = create_local_dataframe(
        spark, [(root,) for root in matches + non_matches], "root string"
    )
    roots_df = create_local_dataframe(
        spark, [(root,) for root in matches], "root string"
    )
    assert_rows_equal(prefilter_by_roots(df, roots_df), [(root,) for root in matches])
    assert_rows_equal(prefilter_by_roots(df, roots_df.limit(0)), [])


def test_count_differences_counts_duplicates_and_ignores_map_entry_order(spark):
    schema = "`a.b` int, nested array<struct<m: map<string,int>>>"
    ordered = [([("x", 1), ("y", None)],)]
    swapped = [([("y", None), ("x", 1)],)]
    source = [
        (1, ordered),
        (1, ordered),
        (1, ordered),
        (None, None),
        (2, []),
        (3, [None]),
    ]
    target = [(1, swapped), (None, None), (2, None), (3, [(None,)])]
    result = count_differences(
        create_local_dataframe(spark, source, schema),
        create_local_dataframe(spark, target, schema),
    )
    assert_rows_equal(result, [(6, 4, 4, 2)])


def test_weighted_quantiles_treat_weights_as_frequencies(spark):
    rng = random.Random(6)
    input_rows = [
        ("k", int(rng.lognormvariate(10, 3)), rng.choice([1, 1, 2, 40]))
        for _ in range(5000)
    ]
    values = sorted(value for _, value, weight in input_rows for _ in range(weight))
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    df = create_local_dataframe(
        spark, input_rows, "key string, value bigint, weight bigint"
    )
    result = weighted_quantiles(df, ["key"], "value", "weight", quantiles).first()
    assert result.total_weight == len(values)
    for name, q in quantiles.items():
        within_tolerance = values[
            int((q - 0.002) * len(values)) : int((q + 0.002) * len(values))
        ]
        assert result[name] in within_tolerance
