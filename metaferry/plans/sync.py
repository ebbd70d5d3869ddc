"""Sync table definitions from the source to the destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import (
    column_lines,
    column_trees,
    comparable_format,
    field,
)
from metaferry.functions.paths import strip_trailing_slashes
from metaferry.functions.text import first_matching_label
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import deduplicate_tables

WRITE_ACTIONS = ["CREATE", "REPLACE", "UPDATE_SCHEMA"]
ACTIONS = [*WRITE_ACTIONS, "UNCHANGED", "NOT_ELIGIBLE", "DEST_ONLY"]


def build_sync_plan(
    source: DataFrame, target: DataFrame, nested: bool = False
) -> DataFrame:
    """Return the `sync_action` for each table in either listing, with a `reason` if ineligible.

    Only top-level column definitions are compared, unless `nested` is set to include nested fields.
    """
    skip_reason = first_matching_label(
        {
            "TEMPORARY": F.col("is_temporary"),
            "VIEW": F.col("Type") == "VIEW",
            "NO_PROVIDER": F.col("Provider").isNull(),
            "NO_LOCATION": F.col("Location").isNull(),
        }
    )
    # Compare a hash of the column definitions, since a table can have thousands of them.
    lines = (
        column_trees()
        if nested
        else F.split(F.lower(F.concat_ws("\n", column_lines())), "\n")
    )
    schema_hash = F.unhex(
        F.sha2(F.concat_ws("\n", F.sort_array(F.array_distinct(lines))), 256)
    )
    root = strip_trailing_slashes("Location")
    storage = F.struct(comparable_format(F.col).alias("format"), root.alias("root"))
    definition = F.struct(storage.alias("files"), schema_hash.alias("columns"))

    # Extract the fields into columns so each is parsed once, however many rules use it.
    fields = {
        label: field(label)
        for label in ("Type", "Provider", "Location", "Serde Library")
    }
    joined = deduplicate_tables(
        source.withColumns(fields), wanted=definition, reason=skip_reason
    ).join(
        deduplicate_tables(target.withColumns(fields), found=definition),
        TABLE_KEY,
        "full",
    )
    action = (
        F.when(F.col("wanted").isNull(), "DEST_ONLY")
        .when(F.col("reason").isNotNull(), "NOT_ELIGIBLE")
        .when(F.col("found").isNull(), "CREATE")
        .when(F.col("wanted.files") != F.col("found.files"), "REPLACE")
        .when(F.col("wanted.columns") != F.col("found.columns"), "UPDATE_SCHEMA")
        .otherwise("UNCHANGED")
    )
    return joined.select(*TABLE_KEY, action.alias("sync_action"), "reason")


def count_actions_per_schema(plan: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count tables by sync action for each schema in `schemas`, including empty schemas."""
    action = F.col("sync_action")
    count_exprs = [
        F.count_if(action == name).alias(f"n_{name.lower()}") for name in ACTIONS
    ]
    action_counts = plan.groupBy("database_name").agg(*count_exprs)
    return (
        schemas.select("database_name")
        .join(action_counts, "database_name", "left")
        .fillna(0)
    )


def filter_write_actions(plan: DataFrame) -> DataFrame:
    """Return the plan rows that require writing a table entry."""
    return plan.where(F.col("sync_action").isin(WRITE_ACTIONS))


def apply_sync_plan(source: DataFrame, target: DataFrame, plan: DataFrame) -> DataFrame:
    """Return `target` with source entries upserted according to the plan. No table is removed."""
    unchanged = lookup_join(target, filter_write_actions(plan), TABLE_KEY, "left_anti")
    upserts = lookup_join(source, filter_write_actions(plan), TABLE_KEY, "left_semi")
    return unchanged.unionByName(upserts.distinct())


def summarize_synced_entries(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each stored destination table's sync action, provider, location and column count."""
    entries = inventory.select(
        *TABLE_KEY,
        comparable_format().alias("provider"),
        field("Location").alias("location"),
        F.zeroifnull(F.array_size(column_lines())).alias("column_count"),
    )
    return plan.drop("reason").join(entries, TABLE_KEY)
