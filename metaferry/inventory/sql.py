"""Reference SQL (DuckDB) for the expected output of the inventory jobs with default settings."""

from metaferry.functions.information import FACT_LABELS
from metaferry.functions.sql import (
    DATA_FILES,
    LINES,
    LOOSE_PROVIDER,
    PARSED_TABLES,
    TABLE_SIZES,
    field,
    line_field,
    loose_field,
    quoted,
    table_columns,
)

INVENTORY_SCHEMAS = """
SELECT DISTINCT database_name, catalog_name, description, location_uri
FROM schema_listing WHERE catalog_name = 'hive_metastore'"""

INVENTORY_TABLES = f"""
SELECT database_name, table_name, is_temporary, {loose_field("Catalog")} AS catalog_name,
       {loose_field("Created Time")} AS created_time, {loose_field("Last Access")} AS last_access,
       {loose_field("Type")} AS table_type, {LOOSE_PROVIDER} AS provider,
       {loose_field("Location")} AS location, {loose_field("Serde Library")} AS serde_library
FROM source_tables"""

INVENTORY_TABLE_DETAILS = f"""
WITH {PARSED_TABLES}, {DATA_FILES}, {TABLE_SIZES}
SELECT database_name, table_name, provider, location,
       translate(partition_columns, '[]`', '') AS partition_columns,
       num_files, size_in_bytes, last_modified
FROM parsed_tables JOIN table_sizes USING (database_name, table_name)
WHERE table_type IN ('MANAGED', 'EXTERNAL')"""

INVENTORY_ALLOW_LIST = """
SELECT DISTINCT database_name, table_name, is_temporary, location_uri
FROM source_tables JOIN schema_listing USING (database_name)
WHERE catalog_name = 'hive_metastore'
  AND database_name IN ('default', 'core_ledger', 'Core_Crm', 'no_such_schema')"""

MATCH_TABLE_NAMES = """
SELECT '*' AS name_pattern, database_name, table_name FROM source_tables
UNION
SELECT 'invoices*|*_BAK', database_name, table_name FROM source_tables
WHERE starts_with(lower(table_name), 'invoices') OR ends_with(lower(table_name), '_bak')"""

INVENTORY_REPORT = f"""
SELECT grouping(table_type) = 1 AS is_total, table_type, provider, count(*) AS listed_rows,
       count(DISTINCT (database_name, table_name)) AS table_count,
       count(DISTINCT database_name) AS schema_count
FROM ({INVENTORY_TABLES})
GROUP BY GROUPING SETS ((table_type, provider), ())"""

INVENTORY_PREVIEW = """
SELECT inventory_name,
       row_number() OVER (PARTITION BY inventory_name ORDER BY database_name, table_name)::INT
           AS ordinal,
       database_name, table_name
FROM (SELECT 'tables' AS inventory_name, database_name, table_name FROM source_tables
      UNION
      SELECT 'schemas', database_name, NULL FROM schema_listing
      WHERE catalog_name = 'hive_metastore')
QUALIFY ordinal <= 4"""

UNION_INVENTORIES = f"""
SELECT catalog_name, database_name, table_name, is_temporary,
       CASE WHEN is_temporary THEN ''
            ELSE {quoted("catalog_name")} || '.' || {quoted("database_name")} || '.'
       END || {quoted("table_name")} AS quoted_name,
       information
FROM (SELECT 'hive_metastore' AS catalog_name, * FROM source_tables
      UNION ALL BY NAME
      SELECT 'main' AS catalog_name, * FROM target_tables)"""


def _parse_timestamp(label: str) -> str:
    pattern = (
        r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d UTC \d{4}"
    )
    return f"""CASE WHEN regexp_full_match({field(label)}, '{pattern}')
                    THEN try_strptime(substr({field(label)}, 5), '%b %d %H:%M:%S UTC %Y') END"""


PARSE_FIELDS_STRICT = f"""
WITH {PARSED_TABLES}
SELECT database_name, table_name, {field("Catalog")} AS catalog_name,
       {field("Owner")} AS owner_name,
       {_parse_timestamp("Created Time")} AS created_at, {_parse_timestamp("Last Access")} AS last_access_at,
       table_type, provider, location, serde_library
FROM parsed_tables"""

MISPARSED_FIELDS = "\nUNION".join(
    f"""
SELECT database_name, table_name, '{label}' AS field_label, {loose_field(label)} AS loose_value,
       {line_field(label)} AS strict_value
FROM source_tables WHERE loose_value <> strict_value"""
    for label in FACT_LABELS.values()
)

STRIP_SCHEMA_SECTION = """
SELECT database_name, table_name, regexp_extract(information, '(?s)^(.*)Schema:', 1) AS header_text,
       (length(information) - length(header_text))::INT AS removed_chars
FROM source_tables"""

MISLABELLED_PROVIDERS = f"""
WITH {PARSED_TABLES},
hive_tables AS (
    SELECT *, coalesce(string_split(serde_library, '.')[-1], '') AS serde
    FROM parsed_tables WHERE provider = 'hive')
SELECT database_name, table_name, serde_library,
       CASE serde WHEN 'LazySimpleSerDe' THEN 'text' WHEN 'AvroSerDe' THEN 'avro' ELSE 'unknown' END
           AS real_format,
       location
FROM hive_tables WHERE serde NOT IN ('ParquetHiveSerDe', 'OrcSerde')"""

VALIDATE_INVENTORY = f"""
WITH {PARSED_TABLES},
checked AS (
    SELECT database_name, table_name, unnest([
        CASE WHEN database_name NOT IN (SELECT database_name FROM ({INVENTORY_SCHEMAS}))
             THEN 'UNLISTED_SCHEMA' END,
        CASE WHEN coalesce(information, '') = '' THEN 'NO_INFORMATION' END,
        CASE WHEN information <> ''
              AND coalesce(table_type, '') NOT IN ('MANAGED', 'EXTERNAL', 'VIEW')
             THEN 'BAD_TYPE' END,
        CASE WHEN table_type IN ('MANAGED', 'EXTERNAL') AND provider IS NULL THEN 'NO_PROVIDER' END,
        CASE WHEN table_type IN ('MANAGED', 'EXTERNAL') AND location IS NULL THEN 'NO_LOCATION' END,
        CASE WHEN information <> ''
              AND len(list_filter({LINES}, lambda line: starts_with(line, ' |-- '))) = 0
             THEN 'NO_COLUMNS' END]) AS problem
    FROM parsed_tables WHERE NOT is_temporary)
SELECT * FROM checked WHERE problem IS NOT NULL"""

COLUMN_INVENTORY = f"""
SELECT database_name, table_name, ordinal, column_name, data_type, is_nullable,
       contains(partition_columns, '`' || column_name || '`') AS is_partition
FROM ({table_columns("source_tables")})"""

SCHEMA_DRIFT = f"""
WITH s AS (
    SELECT database_name, table_name, lower(column_name) AS column_name,
           arg_min(data_type, ordinal) AS source_type
    FROM ({table_columns("source_tables")}) GROUP BY 1, 2, 3),
t AS (
    SELECT database_name, table_name, lower(column_name) AS column_name,
           arg_min(data_type, ordinal) AS target_type
    FROM ({table_columns("target_tables")}) GROUP BY 1, 2, 3),
on_both_sides AS (
    SELECT database_name, table_name FROM s INTERSECT SELECT database_name, table_name FROM t),
compared AS (SELECT * FROM s FULL JOIN t USING (database_name, table_name, column_name))
SELECT database_name, table_name, column_name,
       CASE WHEN target_type IS NULL THEN 'ADDED' WHEN source_type IS NULL THEN 'REMOVED'
            ELSE 'TYPE_CHANGED' END AS drift,
       source_type, target_type
FROM compared JOIN on_both_sides USING (database_name, table_name)
WHERE source_type IS DISTINCT FROM target_type"""

TABLE_PROPERTIES = rf"""
WITH listed AS (
    SELECT DISTINCT database_name, table_name, {field("Table Properties")} AS text
    FROM source_tables),
separated AS (
    SELECT *, string_split(
        regexp_replace(text[2:-2], ', ([A-Za-z0-9._]+=)', chr(10) || '\1', 'g'), chr(10)) AS entries
    FROM listed WHERE starts_with(text, '[') AND ends_with(text, ']')),
numbered AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM separated)
SELECT database_name, table_name, split_part(entry, '=', 1) AS property_name,
       arg_max(substr(entry, strpos(entry, '=') + 1), n) AS property_value
FROM numbered WHERE regexp_matches(entry, '^[A-Za-z0-9._]+=') GROUP BY ALL"""

MERGE_TABLE_CHANGES = """
WITH deciding AS (
    SELECT * FROM table_changes
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY change_id DESC) = 1)
SELECT database_name, table_name, false AS is_temporary, information, change_id
FROM deciding WHERE change_kind <> 'DROP'
UNION
SELECT database_name, table_name, is_temporary, information, NULL
FROM source_tables ANTI JOIN deciding USING (database_name, table_name)"""

TABLE_HISTORY = f"""
WITH states AS (
    SELECT DISTINCT change_id, changed_at, database_name, table_name,
           change_kind = 'DROP' AS dropped,
           [{field("Type")}, {field("Provider")}, {field("Location")}] AS state
    FROM table_changes),
turns AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY database_name, table_name ORDER BY change_id)
    QUALIFY dropped OR lag(dropped, 1, true) OVER w OR state IS DISTINCT FROM lag(state) OVER w)
SELECT change_id, database_name, table_name,
       (count(*) FILTER (NOT dropped) OVER w)::INT AS version_number,
       state[1] AS table_type, state[2] AS provider, state[3] AS location,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY database_name, table_name ORDER BY change_id)
QUALIFY NOT dropped"""
