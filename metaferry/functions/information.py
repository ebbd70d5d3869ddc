"""Parse a table listing's `information` column: `Label: value` lines followed by the schema.

In JVM regular expressions, `.`, `^` and `$` treat LF, CR, U+0085, U+2028 and U+2029 as line
terminators. The listing uses exactly the same set.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFORMATION = "information"

# Maps the inventory's metadata columns to their labels in the listing.
FACT_LABELS = {
    "catalog_name": "Catalog",
    "created_time": "Created Time",
    "last_access": "Last Access",
    "table_type": "Type",
    "provider": "Provider",
    "location": "Location",
    "serde_library": "Serde Library",
}

# Hive SerDe class for ORC files.
ORC_SERDE = "org.apache.hadoop.hive.ql.io.orc.OrcSerde"

# Maps each Hive SerDe's simple class name to its file format.
SERDE_FORMATS = {
    "ParquetHiveSerDe": "parquet",
    "OrcSerde": "orc",
    "LazySimpleSerDe": "text",
    "AvroSerDe": "avro",
}

# In a list such as `[a=1, b=x, y]`, a comma is a delimiter only when followed by `name=`.
PROPERTY_NAME = "[A-Za-z0-9._]+"
PROPERTY_SEPARATOR = f", (?={PROPERTY_NAME}=)"

_SCHEMA_HEADING = "Schema:"
_COLUMN_START = r"(?m) \|-- (?<=^ \|-- )"
_COLUMN = _COLUMN_START + r"(?>.*?: ).* \(nullable = (?:true|false)\)$"
_LISTING_TIME = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" \d\d \d\d:\d\d:\d\d UTC (?!0000)\d{4})\z"
)


def loose_field(label: str) -> Column:
    """Extract the rest of the line after the first `Label: ` at any position, or '' if absent."""
    return F.regexp_extract(INFORMATION, f"{re.escape(label)}: (.*)", 1)


def extract_line_field(label: str) -> Column:
    """Extract the value from the first line that starts with `Label: `, or '' if absent."""
    # Starting the pattern with the label instead of `^` lets the regex engine skip ahead.
    prefix = f"{re.escape(label)}: "
    return F.regexp_extract(INFORMATION, f"(?m){prefix}(?<=^{prefix})(.*)", 1)


def field(label: str) -> Column:
    """Like `extract_line_field`, but return null if the line is missing or its value is empty."""
    return F.nullif(extract_line_field(label), F.lit(""))


def normalised_provider(extract_field: Callable[[str], Column] = loose_field) -> Column:
    """Return the provider to register a table with, treating non-ORC Hive tables as Parquet."""
    provider = extract_field("Provider")
    return (
        F.when(extract_field("Serde Library") == ORC_SERDE, "ORC")
        .when(provider == "hive", "parquet")
        .otherwise(provider)
    )


def comparable_format(extract_field: Callable[[str], Column] = field) -> Column:
    """Return the normalised provider in lowercase for comparison across catalogs."""
    provider = F.lower(extract_field("Provider"))
    return (
        F.when(extract_field("Serde Library").endswith("OrcSerde"), "orc")
        .when(provider == "hive", "parquet")
        .otherwise(provider)
    )


def serde_format(serde_library: Column) -> Column:
    """Return a Hive table's underlying file format based on its SerDe, or 'unknown'."""
    formats = F.create_map(
        *[F.lit(text) for pair in SERDE_FORMATS.items() for text in pair]
    )
    return F.coalesce(
        formats[F.substring_index(serde_library, ".", -1)], F.lit("unknown")
    )


def parse_listing_time(text: Column) -> Column:
    """The instant written as `Sat Feb 03 17:05:09 UTC 2024`; null for anything else."""
    without_weekday = F.nullif(F.regexp_extract(text, _LISTING_TIME, 1), F.lit(""))
    return F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss VV yyyy"))


def schema_section() -> Column:
    """Extract the text starting at the last `Schema:`, or null if absent."""
    schema_text = F.substring_index(INFORMATION, _SCHEMA_HEADING, -1)
    has_section = F.col(INFORMATION).contains(_SCHEMA_HEADING)
    return F.when(has_section, F.concat(F.lit(_SCHEMA_HEADING), schema_text))


def column_lines() -> Column:
    """Extract all top-level column lines, including truncated ones."""
    return F.regexp_extract_all(INFORMATION, F.lit(_COLUMN_START + ".*"), 0)


def has_column_lines() -> Column:
    return F.col(INFORMATION).rlike(_COLUMN_START)


def complete_column_lines() -> Column:
    """Extract the top-level column lines that have a name, type and nullability, in order."""
    return F.regexp_extract_all(INFORMATION, F.lit(_COLUMN), 0)


def column_name(line: Column | str) -> Column:
    """Extract the name from a `complete_column_lines` entry. It may contain colons and spaces."""
    name_end = F.length(line) - F.length(_after_column_name(line)) - len(": ")
    return F.substr(F.left(line, name_end), F.lit(len(" |-- ") + 1))


def column_type(line: Column | str) -> Column:
    """Extract the data type from a `complete_column_lines` entry."""
    return F.regexp_replace(_after_column_name(line), r" \(nullable = \w+\)\z", "")


def _after_column_name(line: Column | str) -> Column:
    return F.substring_index(line, ": ", -1)


def column_trees() -> Column:
    """Extract top-level columns with their nested fields: sorted, lowercase, no nullability."""
    normalised = F.regexp_replace(
        F.lower(INFORMATION), r"(?m) \(\w+ = (?:true|false)\)$|\r", ""
    )
    return F.sort_array(
        F.regexp_extract_all(normalised, F.lit(_COLUMN_START + r".*(?:\n \| .*)*+"), 0)
    )


def partitioning() -> Column:
    """Return the partition columns as text like `load_date, zone_code`; null if unpartitioned."""
    return F.translate(field("Partition Columns"), "[]`", "")


def partition_column_names(partition_columns: Column) -> Column:
    """The backticked names in the value of a `Partition Columns` line, in order."""
    return F.regexp_extract_all(partition_columns, F.lit("`([^`]*)`"), 1)


def property_entries() -> Column:
    """The `name=value` entries of the `Table Properties` line, in text order."""
    properties_text = F.regexp_extract(
        extract_line_field("Table Properties"), r"\A\[(.*)\]\z", 1
    )
    entries = F.split(properties_text, PROPERTY_SEPARATOR)
    return F.filter(entries, lambda entry: entry.rlike(rf"\A{PROPERTY_NAME}="))
