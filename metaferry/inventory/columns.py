"""Parse table columns and properties into rows, and detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions import information as info
from metaferry.functions.text import first_matching_label
from metaferry.operators.keyed import deduplicate_tables


def parse_columns(listing: DataFrame) -> DataFrame:
    """Return one row per top-level column of each table."""
    tables = deduplicate_tables(
        listing,
        lines=info.complete_column_lines(),
        partitioning=info.extract_line_field("Partition Columns"),
    )
    lines = tables.select(
        *TABLE_KEY, "partitioning", F.posexplode("lines").alias("index", "line")
    )
    name = info.column_name("line")
    backtick = F.lit("`")
    return lines.select(
        *TABLE_KEY,
        (F.col("index") + 1).alias("ordinal"),
        name.alias("column_name"),
        info.column_type("line").alias("data_type"),
        F.col("line").endswith("true)").alias("is_nullable"),
        F.col("partitioning")
        .contains(F.concat(backtick, name, backtick))
        .alias("is_partition"),
    )


def detect_column_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per column that differs between a table's source and target entries."""
    # Join before exploding the columns: most tables are identical and are filtered out early.
    changed_tables = (
        deduplicate_tables(source, source_lines=info.complete_column_lines())
        .join(
            deduplicate_tables(target, target_lines=info.complete_column_lines()),
            TABLE_KEY,
        )
        .where(F.col("source_lines") != F.col("target_lines"))
        .where((F.size("source_lines") > 0) & (F.size("target_lines") > 0))
    )
    lines = changed_tables.withColumn("source_count", F.size("source_lines")).select(
        *TABLE_KEY,
        "source_count",
        F.posexplode(F.concat("source_lines", "target_lines")).alias("index", "line"),
    )

    def get_first_type(condition: Column) -> Column:
        return F.min_by(info.column_type("line"), F.when(condition, F.col("index")))

    in_source = F.col("index") < F.col("source_count")
    types = lines.groupBy(
        *TABLE_KEY, F.lower(info.column_name("line")).alias("column_name")
    ).agg(
        get_first_type(in_source).alias("source_type"),
        get_first_type(~in_source).alias("target_type"),
    )
    source_type = F.col("source_type")
    target_type = F.col("target_type")
    drift = first_matching_label(
        {
            "ADDED": target_type.isNull(),
            "REMOVED": source_type.isNull(),
            "TYPE_CHANGED": source_type != target_type,
        }
    )
    return types.where(drift.isNotNull()).select(
        *TABLE_KEY, "column_name", drift.alias("drift"), source_type, target_type
    )


def parse_properties(listing: DataFrame) -> DataFrame:
    """Return one row per property of each table, keeping the last value for duplicate names."""
    entries = listing.select(
        *TABLE_KEY, F.posexplode(info.property_entries()).alias("at", "entry")
    )
    name_and_value = F.split("entry", "=", 2)
    return entries.groupBy(*TABLE_KEY, name_and_value[0].alias("property_name")).agg(
        F.max_by(name_and_value[1], "at").alias("property_value")
    )
