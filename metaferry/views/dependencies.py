"""Extract view dependencies and derive the migration order from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import extract_line_field
from metaferry.functions.names import strip_backticks
from metaferry.operators.graph import connected_components, dependency_levels
from metaferry.operators.joins import lookup_join, mark_matches

_TABLE_REFERENCE_PATTERN = r"(?i)(?<![A-Za-z0-9_])(?:FROM|JOIN) +([A-Za-z0-9_.`]+)"


def extract_references(listing: DataFrame, catalog: str) -> DataFrame:
    """Return each view's FROM and JOIN targets as a qualified `referenced_name`; null if none."""
    views = listing.where(extract_line_field("Type") == "VIEW")
    matches = F.regexp_extract_all(
        extract_line_field("View Text"), F.lit(_TABLE_REFERENCE_PATTERN), 1
    )
    raw_references = views.select(*TABLE_KEY, F.explode_outer(matches).alias("typed"))
    name = F.lower(strip_backticks("typed"))
    part_count = F.array_size(F.split("typed", r"\."))
    qualified_name = (
        F.when(part_count == 1, F.concat_ws(".", F.lit(catalog), "database_name", name))
        .when(part_count == 2, F.concat_ws(".", F.lit(catalog), name))
        .otherwise(name)
    )
    return raw_references.select(*TABLE_KEY, qualified_name.alias("referenced_name"))


def resolve_references(source: DataFrame, target: DataFrame, catalog: str) -> DataFrame:
    """Return each view's references with `in_source` and `in_target` existence flags."""
    references = extract_references(source, catalog).dropna().distinct()
    flagged = mark_matches(
        references,
        _with_referenced_name(source, catalog),
        ["referenced_name"],
        "in_source",
    )
    flagged = mark_matches(
        flagged,
        _with_referenced_name(target, catalog),
        ["referenced_name"],
        "in_target",
    )
    return flagged.select(*references.columns, "in_source", "in_target")


def assign_migration_waves(listing: DataFrame, catalog: str) -> DataFrame:
    """Assign each permanent view a migration wave and flag views with missing dependencies.

    The wave is null for a view that is part of a cycle or depends on one.
    """
    is_view = extract_line_field("Type") == "VIEW"
    tables = _with_referenced_name(listing, catalog).select(
        "referenced_name", F.struct(*TABLE_KEY).alias("found"), is_view.alias("is_view")
    )
    references = extract_references(_filter_permanent(listing), catalog)
    is_missing = F.col("referenced_name").isNotNull() & F.col("found").isNull()
    # The collected set is bounded by the number of references in a single view.
    views = (
        lookup_join(references, tables.distinct(), ["referenced_name"], "left")
        .groupBy(F.struct(*TABLE_KEY).alias("node"))
        .agg(
            F.collect_set(F.when(F.col("is_view"), F.col("found"))).alias("depends_on"),
            F.bool_or(is_missing).alias("is_marked"),
        )
    )
    return dependency_levels(views).selectExpr(
        "node.*", "level AS wave", "is_marked AS is_broken"
    )


def group_connected_schemas(listing: DataFrame, catalog: str) -> DataFrame:
    """Group schemas that are connected, directly or transitively, by view dependencies."""
    schema_lookup = _with_referenced_name(listing, catalog).selectExpr(
        "referenced_name", "database_name AS dst"
    )
    references = extract_references(
        _filter_permanent(listing), catalog
    ).withColumnRenamed("database_name", "src")
    components = connected_components(
        lookup_join(references, schema_lookup.distinct(), ["referenced_name"])
    )
    members = (
        _filter_permanent(listing)
        .select("database_name")
        .distinct()
        .join(
            components.withColumnRenamed("node", "database_name"),
            "database_name",
            "left",
        )
        .select(
            "database_name",
            F.coalesce("component", "database_name").alias("group_name"),
        )
    )
    group_sizes = components.groupBy(F.col("component").alias("group_name")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_with_size = lookup_join(
        members, group_sizes, ["group_name"], "left"
    ).fillna(1, ["group_size"])
    return members_with_size.select(*members.columns, "group_size")


def _filter_permanent(listing: DataFrame) -> DataFrame:
    return listing.where(~F.col("is_temporary"))


def _with_referenced_name(listing: DataFrame, catalog: str) -> DataFrame:
    """Return permanent tables and views with a `referenced_name` qualified by `catalog`."""
    qualified_name = F.concat_ws(".", F.lit(catalog), *TABLE_KEY)
    return _filter_permanent(listing).withColumn("referenced_name", qualified_name)
