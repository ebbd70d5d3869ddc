"""Running aggregates that do not require all rows of a key to be in one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaferry.sources.workspace import materialize

_SLICE, _CARRIED = "_slice", "_carried"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running maxima and sums over the preceding rows with the same key.

    A key's first row gets null for a maximum and 0 for a sum. The maximum of `struct(order, value)`
    is the latest value, which supports lags and as-of lookups. Keys must not be null; if `keys` is
    empty, the ordering is global. Ties are ordered arbitrarily.

    A window partitioned by key would sort a hot key in a single task. Instead, rows are
    range-partitioned by (key, order) into slices of roughly equal size, and the window runs within
    each slice. A key that spans several slices then carries in the aggregates of its preceding
    slices. Exact duplicate rows cannot be split across slices, so deduplicate first.
    """
    maxima, sums = maxima or {}, sums or {}
    aggregates = {name: F.max(name) for name in maxima} | {
        name: F.sum(name) for name in sums
    }

    # Range boundaries are sampled, so materialize the slices to keep both passes consistent.
    tie_breaker = F.xxhash64(*df.columns)
    partitioned = df.withColumns({**maxima, **sums}).repartitionByRange(
        *keys, *order, tie_breaker
    )
    sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))

    preceding_rows = _preceding_window([_SLICE, *keys], order)
    local_aggs = sliced.withColumns(
        {name: agg.over(preceding_rows) for name, agg in aggregates.items()}
    )
    carry_in = F.broadcast(_carry_in_aggregates(sliced, keys, aggregates))
    combined_aggs = {
        name: F.greatest(name, f"{_CARRIED}.{name}") for name in maxima
    } | {name: F.zeroifnull(name) + F.zeroifnull(f"{_CARRIED}.{name}") for name in sums}
    joined = local_aggs.join(carry_in, [_SLICE, *keys], "left")
    return joined.withColumns(combined_aggs).select(*df.columns, *aggregates)


def _carry_in_aggregates(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return each key's aggregates over its preceding slices.

    Only a slice's first key can have preceding slices, so there is at most one row per slice.
    """
    slice_totals = sliced.groupBy(_SLICE, *keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _preceding_window(keys, [_SLICE])
    carry_in = F.struct(
        *[agg.over(preceding_slices).alias(name) for name, agg in aggregates.items()]
    )
    has_preceding_slice = F.count("*").over(preceding_slices) > 0
    return slice_totals.select(
        _SLICE, *keys, F.when(has_preceding_slice, carry_in).alias(_CARRIED)
    ).dropna()


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
