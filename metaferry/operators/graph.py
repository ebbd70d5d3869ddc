"""Graph algorithms over `(src, dst)` edges that support arbitrary path lengths and cycles.

Each algorithm iterates until convergence and materializes its state after every iteration, so
losing an executor only recomputes part of one iteration. All of them shortcut paths as they run,
so a linear chain converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.operators.joins import fan_out_join, lookup_join
from metaferry.sources.workspace import materialize


def transitive_closure(
    edges: DataFrame, sources: DataFrame | None = None, targets: DataFrame | None = None
) -> DataFrame:
    """Return the shortest `(src, dst, distance)` for every other node reachable from `src`.

    Only nodes with an incoming edge can be intermediate nodes of a path. The loop runs on these
    alone, doubling the maximum distance in each iteration, and a final join adds the remaining
    nodes. The optional `sources` and `targets` filters are applied before that join.
    """
    one_hop_paths = edges.select("src", "dst", F.lit(1).alias("distance"))
    paths = one_hop_paths.join(
        one_hop_paths.select(F.col("dst").alias("src")).distinct(), "src", "left_semi"
    )
    frontier, max_distance = paths, 1
    while True:
        paths = materialize(
            _keep_shortest_paths(paths.unionByName(_extend_paths(frontier, paths)))
        )
        max_distance *= 2
        frontier = paths.where(F.col("distance") == max_distance)
        if frontier.isEmpty():
            break
    if sources is not None:
        one_hop_paths = lookup_join(
            one_hop_paths, sources.toDF("src"), ["src"], "left_semi"
        )
    direct_paths = one_hop_paths
    if targets is not None:
        targets = materialize(targets.toDF("dst"))
        direct_paths, paths = (
            lookup_join(df, targets, ["dst"], "left_semi")
            for df in (one_hop_paths, paths)
        )
    return _keep_shortest_paths(
        direct_paths.unionByName(_extend_paths(one_hop_paths, paths))
    )


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate paths, using a fan-out join to spread high-degree nodes across tasks."""
    prefixes = prefixes.selectExpr("src", "dst AS via", "distance AS head")
    joined = fan_out_join(
        prefixes, suffixes.selectExpr("src AS via", "dst", "distance AS tail"), ["via"]
    )
    return joined.select(
        "src", "dst", (F.col("head") + F.col("tail")).alias("distance")
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.where(F.col("src") != F.col("dst"))
    return without_self_loops.groupBy("src", "dst").agg(
        F.min("distance").alias("distance")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)`, identifying each component by its smallest node.

    The smallest node itself has no row. Edges are treated as undirected. This is the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
    increases the edge count, and needs only each node's smallest neighbour, not its adjacency list.
    """
    ordered_edges = edges.select(F.greatest("src", "dst"), F.least("src", "dst")).toDF(
        "high", "low"
    )
    current_edges = materialize(
        ordered_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    joined = lookup_join(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _smallest_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.count("*") > 1) & (F.max("is_high") == 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def dependency_levels(nodes: DataFrame, max_shortcut_width: int = 256) -> DataFrame:
    """Compute `(node, level, is_marked)` from `(node, depends_on, is_marked)`.

    `depends_on` is an array of nodes. The level is 1 for a node without dependencies, otherwise one
    more than the highest level among them. It is null for nodes that are in a cycle or depend on
    one. `is_marked` propagates to all transitive dependents.

    This uses pointer jumping: in each iteration, a node updates its level and flag from its pending
    dependencies, then replaces them with their own pending dependencies. If that shortcut would
    leave more than `max_shortcut_width` pending, it keeps the nearer ones. That takes more
    iterations to reach the same result, but keeps the state size proportional to the graph.
    """
    one = F.lit(1)
    pending_deps = F.transform(
        "depends_on", lambda dst: F.struct(dst.alias("dst"), one.alias("hops"))
    )
    state = materialize(
        nodes.select(
            "node", one.alias("level"), "is_marked", pending_deps.alias("waits")
        )
    )
    while True:
        state = materialize(_propagate_levels(state, max_shortcut_width))
        # Each iteration resolves at least one node, unless all remaining nodes are blocked by cycles.
        if state.where("has_changed").isEmpty():
            level = F.when(F.size("waits") == 0, F.col("level"))
            return state.select("node", level.alias("level"), "is_marked")


def _propagate_levels(state: DataFrame, max_shortcut_width: int) -> DataFrame:
    num_pending = F.col("width")
    upstream_deps = F.col("its_waits")
    pending_edges = state.select(
        "node", "level", "is_marked", F.size("waits").alias("width"), F.inline("waits")
    )
    upstream_state = state.select(
        F.col("node").alias("dst"),
        F.col("level").alias("its_level"),
        F.col("is_marked").alias("its_mark"),
        F.when(F.size("waits") <= max_shortcut_width, F.col("waits")).alias(
            "its_waits"
        ),
    )
    can_shortcut = F.array_size(upstream_deps) * num_pending <= F.greatest(
        num_pending, F.lit(max_shortcut_width)
    )
    current_dep = F.array(F.struct("dst", F.lit(0).alias("hops")))
    next_dep = F.explode_outer(
        F.when(can_shortcut, upstream_deps).otherwise(current_dep)
    )

    # Hop counts keep doubling in a cycle and may overflow, but hops and levels are irrelevant there.
    per_dependency = (
        pending_edges.join(upstream_state, "dst")
        .select("*", next_dep.alias("onward"))
        .repartition("node")
        .groupBy("node", "level", "is_marked", F.col("onward.dst").alias("dst"))
        .agg(
            F.max(F.try_add("hops", "onward.hops")).alias("hops"),
            F.max(F.try_add("hops", "its_level")).alias("new_level"),
            F.bool_or("its_mark").alias("new_mark"),
        )
    )
    pending_deps = F.collect_list(
        F.when(F.col("dst").isNotNull(), F.struct("dst", "hops"))
    )
    per_node = per_dependency.groupBy("node", "level", "is_marked").agg(
        F.max("new_level").alias("new_level"),
        F.bool_or("new_mark").alias("new_mark"),
        pending_deps.alias("waits"),
    )
    is_marked = F.col("is_marked")
    new_mark = F.col("new_mark")
    updated_nodes = per_node.select(
        "node",
        F.greatest("level", "new_level").alias("level"),
        (is_marked | new_mark).alias("is_marked"),
        "waits",
        ((F.size("waits") == 0) | (new_mark & ~is_marked)).alias("has_changed"),
    )
    resolved_nodes = state.where(F.size("waits") == 0).withColumn(
        "has_changed", F.lit(False)
    )
    return updated_nodes.unionByName(resolved_nodes)
