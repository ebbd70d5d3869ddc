"""Deduplication by key. Uses aggregations, so hot keys are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_col` per key, plus `aggregates` over all its rows.

    Rows that tie must be exact duplicates.
    """
    # Use one aggregate per column so that unused columns are pruned before the shuffle.
    latest_cols = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols, *aggregates)


def deduplicate_tables(
    listing: DataFrame, *extra_cols: str, **derived_cols: Column
) -> DataFrame:
    """Deduplicate a listing to one row per table.

    Each row has the table key, `extra_cols` and the named `derived_cols`. The derived columns are
    computed first to avoid shuffling the long metadata text.
    """
    aliased_cols = [expr.alias(name) for name, expr in derived_cols.items()]
    return listing.select(*TABLE_KEY, *extra_cols, *aliased_cols).dropDuplicates(
        TABLE_KEY
    )
