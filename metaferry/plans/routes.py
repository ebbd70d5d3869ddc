"""Determine which migration routes are available for each table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.information import loose_field, normalised_provider
from metaferry.functions.text import all_matching_labels, first_matching_label, is_blank
from metaferry.operators.keyed import deduplicate_tables

# Locations with this prefix are in workspace storage, which cannot be used externally.
WORKSPACE_PREFIX = "dbfs:"


def assign_routes(
    listing: DataFrame, workspace_prefix: str = WORKSPACE_PREFIX
) -> DataFrame:
    """Return one row per table and eligible route, or a `skip` row with a reason if none apply."""
    tables = deduplicate_tables(
        listing,
        "is_temporary",
        table_type=loose_field("Type"),
        provider=normalised_provider(),
        location=loose_field("Location"),
    )
    table_type = F.col("table_type")
    has_files = (table_type != "VIEW") & ~is_blank("provider") & ~is_blank("location")
    eligible_routes = all_matching_labels(
        {
            "clone_managed": table_type == "MANAGED",
            "convert_location": _is_convertible(table_type, workspace_prefix),
            "register_external": has_files,
            "clone_path": has_files,
        }
    )
    skip_reason = first_matching_label(
        {
            "TEMPORARY": F.col("is_temporary"),
            "NO_INFORMATION": table_type.isNull(),
            "VIEW": table_type == "VIEW",
            "NO_PROVIDER": is_blank("provider"),
            "NO_LOCATION": is_blank("location"),
        }
    )
    route = F.explode_outer(F.when(~F.col("is_temporary"), eligible_routes))
    return tables.withColumn("route", route).select(
        *TABLE_KEY,
        F.coalesce("route", F.lit("skip")).alias("route"),
        F.when(F.col("route").isNull(), skip_reason).alias("reason"),
    )


def convert_to_external(
    listing: DataFrame, workspace_prefix: str = WORKSPACE_PREFIX
) -> DataFrame:
    """Mark managed tables outside workspace storage as external in the listing.

    The result is still a table listing, with only the type in `information` changed and the
    columns `location`, `old_type`, `new_type` and `converted` added.
    """
    entries = listing.dropDuplicates(TABLE_KEY).withColumns(
        {"location": loose_field("Location"), "old_type": loose_field("Type")}
    )
    should_convert = _is_convertible(F.col("old_type"), workspace_prefix).eqNullSafe(
        True
    )
    updated_info = F.regexp_replace(
        "information", r"(?s)\A(.*?Type: )MANAGED", "$1EXTERNAL"
    )
    return entries.withColumns(
        {
            "information": F.when(should_convert, updated_info).otherwise(
                F.col("information")
            ),
            "new_type": F.when(should_convert, "EXTERNAL").otherwise(F.col("old_type")),
            "converted": should_convert,
        }
    )


def _is_convertible(table_type: Column, workspace_prefix: str) -> Column:
    return (table_type == "MANAGED") & ~F.col("location").startswith(workspace_prefix)
