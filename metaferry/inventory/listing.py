"""Build inventories and summaries from raw schema and table listings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions import information as info
from metaferry.functions.names import matches_pattern, quote_identifier
from metaferry.functions.text import all_matching_labels
from metaferry.operators.joins import lookup_join
from metaferry.operators.keyed import deduplicate_tables

SCHEMA_COLUMNS = ["database_name", "catalog_name", "description", "location_uri"]


def get_catalog_schemas(schema_listing: DataFrame, catalog: str) -> DataFrame:
    """Return one row per schema in `catalog`."""
    catalog_schemas = schema_listing.where(F.col("catalog_name") == catalog)
    return catalog_schemas.select(*SCHEMA_COLUMNS).dropDuplicates(["database_name"])


def filter_by_allow_list(df: DataFrame, allow_list: Sequence[str]) -> DataFrame:
    """Keep rows whose schema is in `allow_list` (exact match). An empty list keeps every row."""
    return df.where(F.col("database_name").isin(*allow_list)) if allow_list else df


def get_tables_in_schemas(listing: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the tables in the given schemas, each with its schema's location."""
    entries = listing.select(*TABLE_KEY, "is_temporary")
    schema_locations = schemas.select("database_name", "location_uri")
    return lookup_join(entries, schema_locations, ["database_name"]).distinct()


def match_tables(listing: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per pattern and table with a matching name, scanning the listing once."""
    rules = {
        pattern: matches_pattern(F.col("table_name"), pattern) for pattern in patterns
    }
    return listing.select(
        F.explode(all_matching_labels(rules)).alias("name_pattern"), *TABLE_KEY
    ).distinct()


def with_metadata_fields(listing: DataFrame) -> DataFrame:
    """Add the seven metadata fields as strings, each parsed from its label's first occurrence."""
    fields = {name: info.loose_field(label) for name, label in info.FACT_LABELS.items()}
    return listing.withColumns(fields | {"provider": info.normalised_provider()})


def parse_metadata_strict(listing: DataFrame) -> DataFrame:
    """Return one row per table, with typed metadata fields parsed by line-anchored matching."""
    return deduplicate_tables(
        listing,
        catalog_name=info.field("Catalog"),
        owner_name=info.field("Owner"),
        created_at=info.parse_listing_time(info.extract_line_field("Created Time")),
        last_access_at=info.parse_listing_time(info.extract_line_field("Last Access")),
        table_type=info.field("Type"),
        provider=info.field("Provider"),
        location=info.field("Location"),
        serde_library=info.field("Serde Library"),
    )


def get_table_definitions(listing: DataFrame) -> DataFrame:
    """Return one row per table, with its type, provider, partition columns and location."""
    return deduplicate_tables(
        listing,
        table_type=info.field("Type"),
        provider=info.field("Provider"),
        partition_columns=info.partitioning(),
        location=info.field("Location"),
    )


def extract_headers(listing: DataFrame) -> DataFrame:
    """Return each entry's text before its schema section, and the number of characters removed."""
    length = F.length(info.INFORMATION)
    removed_chars = F.col("removed_chars")
    entries = listing.withColumn(
        "removed_chars", F.nvl(F.length(info.schema_section()), length)
    )
    header = F.left(info.INFORMATION, length - removed_chars)
    return entries.select(*TABLE_KEY, header.alias("header_text"), removed_chars)


def union_listings(listings: Mapping[str, DataFrame]) -> DataFrame:
    """Union several catalogs' listings, adding a quoted SQL identifier to each entry."""
    catalog_dfs = [
        df.withColumn("catalog_name", F.lit(name)) for name, df in listings.items()
    ]
    quoted_name = F.when(
        F.col("is_temporary"), quote_identifier("table_name")
    ).otherwise(quote_identifier("catalog_name", *TABLE_KEY))
    return reduce(DataFrame.unionByName, catalog_dfs).select(
        "catalog_name",
        *TABLE_KEY,
        "is_temporary",
        quoted_name.alias("quoted_name"),
        "information"
    )


def count_by_type_and_provider(listing: DataFrame) -> DataFrame:
    """Count listing rows, tables and schemas by table type and provider, with a grand total."""
    group_cols = ["table_type", "provider"]
    # Each table is in one group, so table counts are additive across groups; schema counts are not.
    per_schema = (
        with_metadata_fields(listing)
        .groupBy(*group_cols, "database_name")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("table_name").alias("tables"),
        )
    )
    counts = [
        F.zeroifnull(F.sum("entries")).alias("listed_rows"),
        F.zeroifnull(F.sum("tables")).alias("table_count"),
        F.count_distinct("database_name").alias("schema_count"),
    ]
    subtotals = (
        per_schema.groupBy(*group_cols)
        .agg(*counts)
        .select(F.lit(False).alias("is_total"), "*")
    )
    total = per_schema.agg(*counts).withColumn("is_total", F.lit(True))
    return subtotals.unionByName(total, allowMissingColumns=True)


def build_preview(schemas: DataFrame, listing: DataFrame, size: int) -> DataFrame:
    """Return the first `size` schemas and tables, ordered by name."""

    def get_first_rows(
        df: DataFrame, inventory_name: str, key_cols: Sequence[str]
    ) -> DataFrame:
        head_df = df.select(*key_cols).distinct().orderBy(*key_cols).limit(size)
        return head_df.withColumn("inventory_name", F.lit(inventory_name))

    preview_df = get_first_rows(listing, "tables", TABLE_KEY).unionByName(
        get_first_rows(schemas, "schemas", ["database_name"]), allowMissingColumns=True
    )
    ordinal = F.row_number().over(
        Window.partitionBy("inventory_name").orderBy(*TABLE_KEY)
    )
    return preview_df.select("inventory_name", ordinal.alias("ordinal"), *TABLE_KEY)
