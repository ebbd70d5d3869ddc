"""Resolve user-entered table names to fully qualified names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.access.hierarchy import get_tables_and_views
from metaferry.conventions import DEFAULT_CATALOG, DEFAULT_SCHEMA, TABLE_KEY
from metaferry.functions.names import split_qualified_name, strip_backticks
from metaferry.functions.text import concat_parts
from metaferry.operators.joins import mark_matches

NAME_PARTS = ["catalog_name", *TABLE_KEY]


def with_qualified_name(access_log: DataFrame) -> DataFrame:
    """Add `NAME_PARTS` from `typed_name` and session defaults; all null for a malformed name."""
    raw_parts = F.col("levels")
    unquoted_parts = [
        strip_backticks(F.try_element_at(raw_parts, F.lit(index)))
        for index in (-3, -2, -1)
    ]
    is_well_formed = (F.array_size(raw_parts) <= 3) & (
        F.array_position(F.array(*unquoted_parts), "") == 0
    )
    resolved_parts = [
        F.coalesce(unquoted_parts[0], "default_catalog", F.lit(DEFAULT_CATALOG)),
        F.coalesce(unquoted_parts[1], "default_schema", F.lit(DEFAULT_SCHEMA)),
        unquoted_parts[2],
    ]
    qualified_name = F.struct(
        *[F.lower(part).alias(alias) for alias, part in zip(NAME_PARTS, resolved_parts)]
    )
    # The generator blocks predicate pushdown, which would repeat the split for every filter.
    return access_log.withColumn(
        "levels", split_qualified_name(F.trim("typed_name"))
    ).select(
        *access_log.columns, F.inline(F.array(F.when(is_well_formed, qualified_name)))
    )


def full_name(catalog: Column | str) -> Column:
    """Build the `catalog.schema.table` name. `catalog` is a column or a string literal."""
    return concat_parts(catalog, ".", F.col("database_name"), ".", F.col("table_name"))


def resolve_accesses(
    access_log: DataFrame, listing: DataFrame, securables: DataFrame, source: str
) -> DataFrame:
    """Resolve the table name of each access against the source listing or the metastore."""
    # Source and metastore keys differ in length, so one join covers both without key collisions.
    known_tables = (
        listing.where(~F.col("is_temporary"))
        .select(F.array(*TABLE_KEY).alias("key"))
        .union(get_tables_and_views(securables).select(F.array("full_name")))
    )
    catalog = F.col("catalog_name")
    join_key = F.when(catalog == source, F.array(*TABLE_KEY)).otherwise(
        F.array(full_name(catalog))
    )
    accesses = (
        with_qualified_name(access_log).select("access_id", *NAME_PARTS).distinct()
    )
    status = (
        F.when(catalog.isNull(), "MALFORMED")
        .when(F.col("is_known"), "RESOLVED")
        .otherwise("DANGLING")
    )
    flagged_accesses = mark_matches(
        accesses.withColumn("key", join_key), known_tables, ["key"], "is_known"
    )
    return flagged_accesses.select(*accesses.columns, status.alias("status"))
