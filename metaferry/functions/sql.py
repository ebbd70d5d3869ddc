"""Building blocks for the reference SQL (DuckDB dialect) that defines each job's expected output.

The queries favour clarity over speed. The tests compare every job with its reference query.
"""

_LINE_ENDS = r"\n\r\x{85}\x{2028}\x{2029}"

LINES = f"regexp_split_to_array(information, '[{_LINE_ENDS}]')"


def loose_field(label: str) -> str:
    return f"regexp_extract(information, '{label}: ([^{_LINE_ENDS}]*)', 1)"


def line_field(label: str) -> str:
    return f"regexp_extract(information, '(?:^|[{_LINE_ENDS}]){label}: ([^{_LINE_ENDS}]*)', 1)"


def field(label: str) -> str:
    return f"nullif({line_field(label)}, '')"


def normalised_provider(provider: str, serde_library: str) -> str:
    return f"""CASE WHEN {serde_library} = 'org.apache.hadoop.hive.ql.io.orc.OrcSerde' THEN 'ORC'
                    WHEN {provider} = 'hive' THEN 'parquet' ELSE {provider} END"""


def quoted(name: str) -> str:
    return f"'`' || replace({name}, '`', '``') || '`'"


def is_within_folder(path: str, folder: str) -> str:
    """Return a SQL predicate that checks whether `path` is `folder` or is nested under it."""
    return f"starts_with({path} || '/', {folder} || '/')"


LOOSE_PROVIDER = normalised_provider(
    loose_field("Provider"), loose_field("Serde Library")
)

LOOSE_TABLES = f"""
loose_tables AS (
    SELECT DISTINCT *, {loose_field("Type")} AS table_type, {LOOSE_PROVIDER} AS provider,
           {loose_field("Location")} AS location
    FROM source_tables)"""

PARSED_TABLES = f"""
parsed_tables AS MATERIALIZED (
    SELECT DISTINCT *, {field("Type")} AS table_type, {field("Provider")} AS provider,
           {field("Location")} AS location, rtrim({field("Location")}, '/') AS root,
           {field("Serde Library")} AS serde_library,
           {field("Partition Columns")} AS partition_columns
    FROM source_tables)"""

DATA_FILES = f"""
data_files AS (
    SELECT t.* EXCLUDE (information), f.*
    FROM parsed_tables t
    JOIN (SELECT DISTINCT * FROM storage_files) f ON {is_within_folder("f.folder", "t.root")}
    WHERE NOT regexp_matches(substr(folder || '/' || file_name, length(root) + 1), '/[_.]'))"""

TABLE_SIZES = """
table_sizes AS (
    SELECT database_name, table_name, count(f.file_name) AS num_files,
           coalesce(sum(f.size_bytes), 0)::BIGINT AS size_in_bytes,
           max(f.modified_at) AS last_modified
    FROM parsed_tables LEFT JOIN data_files f USING (database_name, table_name)
    GROUP BY ALL)"""


def table_columns(listing: str) -> str:
    """Return a query for the top-level columns of every table in a listing."""
    column_pattern = r"'^ \|-- (.*): (.*) \(nullable = (true|false)\)$'"
    return f"""
    SELECT database_name, table_name, partition_columns,
           row_number() OVER (PARTITION BY database_name, table_name ORDER BY n)::INT AS ordinal,
           regexp_extract(line, {column_pattern}, 1) AS column_name,
           regexp_extract(line, {column_pattern}, 2) AS data_type,
           regexp_extract(line, {column_pattern}, 3) = 'true' AS is_nullable
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS n
          FROM (SELECT DISTINCT database_name, table_name, {LINES} AS lines,
                       {line_field("Partition Columns")} AS partition_columns
                FROM {listing}))
    WHERE regexp_matches(line, {column_pattern})"""
