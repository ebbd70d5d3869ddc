"""Analyze shared and nested table locations and their coverage by external locations.

Results are computed per distinct folder, with tables aggregated to counts. This avoids a pairwise
join of tables when thousands of them share a folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions import paths
from metaferry.functions.information import field
from metaferry.operators.containment import (
    ROOT,
    join_ancestor_roots,
    prefilter_by_roots,
    with_ancestor_roots,
)
from metaferry.operators.joins import lookup_join, mark_matches
from metaferry.operators.keyed import deduplicate_tables
from metaferry.sources.workspace import materialize
from metaferry.storage.files import aggregate_by_folder, table_root


def external_locations(securables_df: DataFrame) -> DataFrame:
    """Return `(securable_id, location_name, root)` for external locations with a storage URL."""
    locations_df = securables_df.where(
        F.col("securable_type") == "EXTERNAL LOCATION"
    ).select(
        "securable_id",
        F.col("full_name").alias("location_name"),
        paths.strip_trailing_slashes("storage_url").alias(ROOT),
    )
    return locations_df.where(F.col(ROOT) != "")


def plan_locations_by_folder(listing_df: DataFrame, levels_up: int) -> DataFrame:
    """Propose one external location for each folder `levels_up` levels above a table location."""
    url = table_root()
    for _ in range(levels_up):
        url = paths.parent_folder(url)
    planned_df = materialize(
        deduplicate_tables(listing_df, url=url)
        .where(F.col("url") != "")
        .groupBy("url", paths.last_segment("url").alias("location_name"))
        .agg(
            F.count("*").alias("table_count"),
            F.count_distinct("database_name").alias("schema_count"),
        )
    )
    normalized_df = planned_df.withColumn("folded_name", F.lower("location_name"))
    collisions_df = (
        normalized_df.groupBy("folded_name").count().where(F.col("count") > 1)
    )
    urls_df = planned_df.select("url")
    nested_df = join_ancestor_roots(urls_df, "url", urls_df.toDF(ROOT)).where(
        F.col("url") != F.col(ROOT)
    )
    flagged_df = mark_matches(
        normalized_df, collisions_df, ["folded_name"], "name_clash"
    )
    flagged_df = mark_matches(flagged_df, nested_df, ["url"], "is_nested")
    return flagged_df.select(*planned_df.columns, "name_clash", "is_nested")


def find_overlaps(listing_df: DataFrame) -> DataFrame:
    """Return tables whose location equals, contains or is nested in another table's location."""
    tables_df = materialize(
        deduplicate_tables(listing_df, location=table_root()).dropna()
    )
    folders_df = tables_df.groupBy("location").agg(F.count("*").alias("tables"))
    nested_df = join_ancestor_roots(
        folders_df, "location", folders_df.select(F.col("location").alias(ROOT))
    )
    nested_df = nested_df.where(F.col("location") != F.col(ROOT))

    shared_df = folders_df.where("tables > 1").selectExpr(
        "location", "tables - 1 AS same_count"
    )
    ancestors_df = nested_df.selectExpr(f"{ROOT} AS location", "tables AS inner_count")
    descendants_df = nested_df.selectExpr("location", f"{ROOT} AS enclosing_location")
    overlaps_df = shared_df.unionByName(
        ancestors_df, allowMissingColumns=True
    ).unionByName(descendants_df, allowMissingColumns=True)
    # Every ancestor is a prefix of the location, so the lexicographic maximum is the longest.
    summary_df = overlaps_df.groupBy("location").agg(
        F.zeroifnull(F.sum("same_count")).alias("same_count"),
        F.zeroifnull(F.sum("inner_count")).alias("inner_count"),
        F.max("enclosing_location").alias("enclosing_location"),
    )
    return lookup_join(tables_df, summary_df, ["location"]).select(
        *TABLE_KEY, *summary_df.columns
    )


def compute_coverage(listing_df: DataFrame, securables_df: DataFrame) -> DataFrame:
    """For each table with a folder, count the covering external locations and find the closest."""
    tables_df = deduplicate_tables(listing_df, location=table_root()).dropna()
    locations_by_url_df = (
        external_locations(securables_df)
        .groupBy(ROOT)
        .agg(
            F.min(F.struct("securable_id", "location_name")).alias("first"),
            F.count("*").alias("locations"),
        )
    )
    folder_coverage_df = (
        join_ancestor_roots(
            tables_df.select("location").distinct(), "location", locations_by_url_df
        )
        .groupBy("location")
        .agg(
            F.max_by("first", F.length(ROOT)).alias("closest"),
            F.sum("locations").alias("covering_count"),
        )
    )
    table_coverage_df = lookup_join(
        tables_df, folder_coverage_df, ["location"], "left"
    ).fillna(0, ["covering_count"])
    return table_coverage_df.select(
        *TABLE_KEY, "location", "closest.*", "covering_count"
    )


def compute_drop_impact(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count the files, bytes and external tables under each schema's managed table locations."""
    tables_df = materialize(
        deduplicate_tables(
            listing_df, "is_temporary", table_type=field("Type"), root=table_root()
        )
    )
    is_managed = F.col("table_type") == "MANAGED"
    is_external = F.col("table_type") == "EXTERNAL"
    permanent_df = tables_df.where(~F.col("is_temporary"))
    managed_roots_df = (
        permanent_df.where(is_managed).select("database_name", ROOT).dropna().distinct()
    )

    folder_totals_df = aggregate_by_folder(files_df).selectExpr(
        "folder", "num_files AS deleted_files", "size_in_bytes AS deleted_bytes"
    )
    external_df = tables_df.where(is_external).selectExpr(
        f"{ROOT} AS folder", "1 AS exposed_tables"
    )
    metric_columns = ["deleted_files", "deleted_bytes", "exposed_tables"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_columns]
    contents_df = folder_totals_df.unionByName(external_df, allowMissingColumns=True)
    at_risk_df = prefilter_by_roots(
        with_ancestor_roots(contents_df, "folder"), managed_roots_df
    )
    root_totals_df = at_risk_df.groupBy(ROOT).agg(*sum_exprs)
    impact_df = (
        lookup_join(_keep_outermost_roots(managed_roots_df), root_totals_df, [ROOT])
        .groupBy("database_name")
        .agg(*sum_exprs)
    )

    schemas_df = permanent_df.groupBy("database_name").agg(
        F.count_if(is_managed).alias("managed_tables"),
        F.count_if(is_external).alias("external_tables"),
    )
    return schemas_df.join(impact_df, "database_name", "left").fillna(0, metric_columns)


def _keep_outermost_roots(roots_df: DataFrame) -> DataFrame:
    """Drop roots nested in another root of the same schema to avoid double-counting files."""
    folders_df = roots_df.withColumnRenamed(ROOT, "folder")
    ancestor_matches_df = join_ancestor_roots(
        folders_df, "folder", roots_df, within=["database_name"]
    )
    nested_df = ancestor_matches_df.where(F.col("folder") != F.col(ROOT)).select(
        "database_name", "folder"
    )
    return roots_df.join(
        nested_df.toDF("database_name", ROOT), ["database_name", ROOT], "left_anti"
    )
