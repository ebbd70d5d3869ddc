"""Exact comparison of two multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from metaferry.functions.names import quote


def count_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count `source_rows`, `target_rows`, `missing_rows` and `extra_rows`, per key or overall.

    The comparison is null-safe and counts duplicates. Both sides share a single shuffle on all
    columns, which distributes even the largest table evenly.
    """
    columns = [
        _to_comparable(F.col(quote(column.name)), column.dataType).alias(column.name)
        for column in source.schema
    ]
    combined = source.select(*columns, F.lit(True).alias("_in_source")).unionByName(
        target.select(*columns, F.lit(False).alias("_in_source"))
    )
    row_counts = combined.groupBy(*map(quote, source.columns)).agg(
        F.count_if(F.col("_in_source")).alias("_source_rows"),
        F.count_if(~F.col("_in_source")).alias("_target_rows"),
    )
    source_rows = F.col("_source_rows")
    target_rows = F.col("_target_rows")
    metrics = {
        "source_rows": source_rows,
        "target_rows": target_rows,
        "missing_rows": F.greatest(source_rows - target_rows, F.lit(0)),
        "extra_rows": F.greatest(target_rows - source_rows, F.lit(0)),
    }
    totals = [
        F.zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()
    ]
    return row_counts.groupBy(*keys).agg(*totals)


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to entry arrays sorted by key, since maps cannot be grouping keys."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(_to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    fields = [
        _to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
