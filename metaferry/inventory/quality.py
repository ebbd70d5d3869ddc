"""Data quality checks to run on a table listing before using it for a migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import STORED_TYPES, TABLE_KEY
from metaferry.functions import information as info
from metaferry.functions.text import all_matching_labels, is_blank
from metaferry.operators.joins import lookup_join, mark_matches


def find_misparsed_fields(listing: DataFrame) -> DataFrame:
    """Return the metadata fields where loose and strict (line-anchored) parsing disagree."""
    parsed_fields = [
        F.struct(
            F.lit(label).alias("field_label"),
            info.loose_field(label).alias("loose_value"),
            info.extract_line_field(label).alias("strict_value"),
        )
        for label in info.FACT_LABELS.values()
    ]
    comparison_df = listing.select(*TABLE_KEY, F.inline(F.array(*parsed_fields)))
    return comparison_df.where(F.col("loose_value") != F.col("strict_value")).distinct()


def find_mislabelled_hive_tables(listing: DataFrame) -> DataFrame:
    """Return the Hive tables whose file format is neither Parquet nor ORC."""
    serde_library = info.field("Serde Library")
    hive_tables = listing.where(info.extract_line_field("Provider") == "hive").select(
        *TABLE_KEY,
        serde_library.alias("serde_library"),
        info.serde_format(serde_library).alias("real_format"),
        info.field("Location").alias("location"),
    )
    return hive_tables.where(~F.col("real_format").isin("parquet", "orc")).distinct()


def find_invalid_entries(listing: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the permanent tables that fail validation, each with an array of its `problems`."""
    has_metadata = ~is_blank(info.INFORMATION)
    table_type = info.extract_line_field("Type")
    is_stored = table_type.isin(STORED_TYPES)
    problems = all_matching_labels(
        {
            "UNLISTED_SCHEMA": ~F.col("is_listed"),
            "NO_INFORMATION": ~has_metadata,
            "BAD_TYPE": has_metadata & ~table_type.isin(*STORED_TYPES, "VIEW"),
            "NO_PROVIDER": is_stored & (info.extract_line_field("Provider") == ""),
            "NO_LOCATION": is_stored & (info.extract_line_field("Location") == ""),
            "NO_COLUMNS": has_metadata & ~info.has_column_lines(),
        }
    )
    permanent_tables = listing.where(~F.col("is_temporary"))
    flagged_df = mark_matches(permanent_tables, schemas, ["database_name"], "is_listed")
    validation_df = flagged_df.select(*listing.columns, problems.alias("problems"))
    return validation_df.where(F.size("problems") > 0).distinct()


def get_valid_entries(listing: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Return the permanent tables that are not in `invalid_df`."""
    return lookup_join(
        listing.where(~F.col("is_temporary")), invalid_df, TABLE_KEY, "left_anti"
    ).distinct()
