"""Path containment checks expressed as equi-joins or aggregations.

Comparing every path with every folder is quadratic. Paths have few segments, so each row is instead
exploded into one row per ancestor folder, which then serves as a join or grouping key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.functions.paths import path_prefix, segment_count
from metaferry.operators.joins import lookup_join

ROOT = "root"
_SHAPE = "_shape"


def with_ancestor_roots(
    df: DataFrame, path_col: str, min_depth: Column | int = 1
) -> DataFrame:
    """Explode `path_col` into the path and its ancestor folders, as `root` without a trailing slash.

    Folders with fewer than `min_depth` segments are excluded.
    """
    depths = F.explode(F.sequence(F.lit(min_depth), segment_count(F.col(path_col))))
    return (
        df.withColumn("_depth", depths)
        .withColumn(ROOT, path_prefix(F.col(path_col), F.col("_depth")))
        .where(~F.col(ROOT).endswith("/"))
        .drop("_depth")
    )


def prefilter_by_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Drop most rows whose `root` is not in `roots`, without shuffling `df`. All matches are kept.

    Equal paths have the same fingerprint: their length, the position of the first `=`, and whether a
    segment starts with `_`. This distinguishes most partition, log and top-level folders from table
    locations. Only distinct fingerprints are broadcast, and their count is bounded by path length
    regardless of the number of roots.
    """
    root = F.col(ROOT)
    fingerprint = F.hash(
        F.octet_length(root), F.instr(root, "="), root.contains("/_")
    ).alias(_SHAPE)
    root_fingerprints = F.broadcast(roots.select(fingerprint).distinct())
    return (
        df.select("*", fingerprint)
        .join(root_fingerprints, _SHAPE, "left_semi")
        .drop(_SHAPE)
    )


def join_ancestor_roots(
    df: DataFrame, path_col: str, roots: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join `df` to `roots` where `root` equals the path in `path_col` or one of its ancestors.

    `within` lists additional join keys. Pass one row per root: join tables that share a folder to
    its aggregates afterwards, rather than to every row under it. `roots` is read twice.
    """
    candidates = prefilter_by_roots(with_ancestor_roots(df, path_col), roots)
    return lookup_join(candidates, roots, [ROOT, *within])
