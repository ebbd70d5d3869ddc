"""DuckDB reference queries for the planning jobs' output with default or preset settings."""

from metaferry.functions.sql import (
    DATA_FILES,
    LINES,
    LOOSE_TABLES,
    PARSED_TABLES,
    TABLE_SIZES,
    field,
    normalised_provider,
    quoted,
)
from metaferry.inventory.sql import INVENTORY_SCHEMAS


def _string_literal_sql(expr: str) -> str:
    return rf"'''' || replace(replace({expr}, '\', '\\'), '''', '\''') || ''''"


CLASSIFY_ROUTES = f"""
WITH {LOOSE_TABLES},
permanent AS (SELECT * FROM loose_tables WHERE NOT is_temporary),
routes AS (
    SELECT database_name, table_name, 'clone_managed' AS route FROM permanent
    WHERE table_type = 'MANAGED'
    UNION ALL
    SELECT database_name, table_name, 'convert_location' FROM permanent
    WHERE table_type = 'MANAGED' AND NOT starts_with(location, 'dbfs:')
    UNION ALL
    SELECT database_name, table_name, unnest(['register_external', 'clone_path']) FROM permanent
    WHERE table_type <> 'VIEW' AND provider <> '' AND location <> '')
SELECT database_name, table_name, coalesce(r.route, 'skip') AS route,
       CASE WHEN r.route IS NOT NULL THEN NULL WHEN is_temporary THEN 'TEMPORARY'
            WHEN information IS NULL THEN 'NO_INFORMATION' WHEN table_type = 'VIEW' THEN 'VIEW'
            WHEN provider = '' THEN 'NO_PROVIDER' ELSE 'NO_LOCATION' END AS reason
FROM loose_tables LEFT JOIN routes r USING (database_name, table_name)"""

CONVERT_MANAGED_TO_EXTERNAL = f"""
WITH {LOOSE_TABLES}
SELECT database_name, table_name, location, table_type AS old_type,
       CASE WHEN table_type = 'MANAGED' AND NOT starts_with(location, 'dbfs:') THEN 'EXTERNAL'
            ELSE table_type END AS new_type,
       new_type IS DISTINCT FROM old_type AS converted
FROM loose_tables"""

MIGRATION_STATEMENTS = f"""
WITH {PARSED_TABLES},
named AS (
    SELECT *, {quoted("database_name")} AS s, s || '.' || {quoted("table_name")} AS t,
           {normalised_provider("provider", "serde_library")} AS p
    FROM parsed_tables WHERE NOT is_temporary)
SELECT DISTINCT 'create_schema' AS step_name, database_name, '' AS table_name,
       'CREATE DATABASE IF NOT EXISTS main.' || s AS statement_text
FROM named
UNION ALL
SELECT 'register_table', database_name, table_name,
       'CREATE EXTERNAL TABLE IF NOT EXISTS main.' || t || ' USING ' || {quoted("p")}
           || ' LOCATION ' || {_string_literal_sql("location")}
FROM named WHERE table_type = 'EXTERNAL' AND p IS NOT NULL AND location IS NOT NULL
UNION ALL
SELECT 'clone_managed', database_name, table_name,
       'CREATE OR REPLACE TABLE main.' || t || ' DEEP CLONE hive_metastore.' || t
FROM named WHERE table_type = 'MANAGED'"""

SYNC_STATEMENTS = f"""
WITH named AS (
    SELECT 'sync_schema' AS step_name, database_name, '' AS table_name, 'DATABASE' AS kind,
           {quoted("database_name")} AS name
    FROM schema_listing WHERE catalog_name = 'hive_metastore'
    UNION
    SELECT 'sync_table', database_name, table_name, 'TABLE',
           {quoted("database_name")} || '.' || {quoted("table_name")}
    FROM source_tables WHERE NOT is_temporary)
SELECT step_name, database_name, table_name, dry_run,
       'SYNC ' || kind || ' main.' || name || ' FROM hive_metastore.' || name || ending
           AS statement_text
FROM named, (VALUES (true, ' DRY RUN'), (false, '')) AS runs(dry_run, ending)"""

PATH_CLONE_STATEMENTS = f"""
WITH {PARSED_TABLES},
judged AS (
    SELECT *, {normalised_provider("provider", "serde_library")} AS p,
           CASE WHEN is_temporary THEN 'TEMPORARY' WHEN table_type = 'VIEW' THEN 'VIEW'
                WHEN p IS NULL THEN 'NO_PROVIDER' WHEN location IS NULL THEN 'NO_LOCATION'
           END AS reason
    FROM parsed_tables)
SELECT database_name, table_name,
       CASE WHEN reason IS NULL
            THEN 'CREATE OR REPLACE TABLE main.' || {quoted("database_name")} || '.'
                 || {quoted("table_name")} || ' DEEP CLONE ' || {quoted("p")} || '.'
                 || {quoted("location")}
       END AS statement_text,
       reason
FROM judged"""

SCHEMA_OWNER_STATEMENTS = f"""
SELECT DISTINCT database_name,
       lower(database_name) IN (SELECT lower(database_name) FROM schema_listing
                                WHERE catalog_name = 'main') AS already_exists,
       'ALTER SCHEMA main.' || {quoted("database_name")} || ' OWNER TO `metastore admins`'
           AS statement_text
FROM source_tables WHERE NOT is_temporary"""

CLONE_BATCHES = f"""
WITH {PARSED_TABLES}, {DATA_FILES}, {TABLE_SIZES}
SELECT database_name, table_name, size_in_bytes,
       (sum(size_in_bytes) OVER (ORDER BY database_name, table_name) - size_in_bytes)::BIGINT
           AS bytes_before,
       1 + bytes_before // 10000000000 AS batch_number
FROM parsed_tables JOIN table_sizes USING (database_name, table_name)
ANTI JOIN target_tables USING (database_name, table_name)
WHERE table_type = 'MANAGED'"""

CREATE_EXTERNAL_LOCATIONS = f"""
SELECT database_name, location_uri AS database_location,
       CASE WHEN taken.name IS NOT NULL THEN 'EXISTS'
            WHEN coalesce(location_uri, '') = '' THEN 'FAILED' ELSE 'CREATED' END AS status,
       CASE WHEN status = 'FAILED' THEN 'The schema has no folder to point at.' ELSE 'Complete' END
           AS error
FROM ({INVENTORY_SCHEMAS})
LEFT JOIN (SELECT DISTINCT lower(full_name) AS name FROM securables
           WHERE securable_type = 'EXTERNAL LOCATION') taken ON taken.name = lower(database_name)"""

EXTERNAL_LOCATION_STATEMENTS = f"""
SELECT database_name, 1 AS ordinal,
       'CREATE EXTERNAL LOCATION IF NOT EXISTS ' || {quoted("database_name")} || ' URL '
           || {_string_literal_sql("database_location")}
           || ' WITH (STORAGE CREDENTIAL `migration_credential`)' AS statement_text
FROM ({CREATE_EXTERNAL_LOCATIONS}) WHERE status = 'CREATED'"""

CREATE_MISSING_SCHEMAS = """
SELECT DISTINCT 'main' AS catalog_name, database_name,
       CASE WHEN database_name = '' THEN 'FAILED' WHEN taken.name IS NOT NULL THEN 'EXISTS'
            ELSE 'CREATED' END AS status,
       CASE WHEN status = 'FAILED' THEN 'A schema needs a name.' ELSE 'Complete' END AS error
FROM source_tables
LEFT JOIN (SELECT lower(database_name) AS name FROM schema_listing
           WHERE catalog_name = 'main') taken ON taken.name = lower(database_name)"""

REGISTER_EXTERNAL_TABLES = f"""
WITH {LOOSE_TABLES},
checked AS (
    SELECT *, CASE WHEN database_name = '' THEN 'The table belongs to no schema.'
                   WHEN coalesce(provider, '') = '' THEN 'The table has no provider.'
                   WHEN coalesce(location, '') = '' THEN 'The table has no location.'
                   ELSE 'Complete' END AS error
    FROM loose_tables)
SELECT DISTINCT database_name, table_name, provider, 'EXTERNAL' AS table_type, location,
       CASE WHEN error <> 'Complete' THEN 'FAILED' WHEN t.table_name IS NOT NULL THEN 'EXISTS'
            ELSE 'CREATED' END AS status,
       error
FROM checked LEFT JOIN target_tables t USING (database_name, table_name)"""


def _table_definitions_sql(listing: str) -> str:
    return f"""
    SELECT DISTINCT database_name, table_name, is_temporary, {field("Type")} AS table_type,
           {field("Provider")} AS provider, {field("Location")} AS location,
           CASE WHEN ends_with({field("Serde Library")}, 'OrcSerde') THEN 'orc'
                WHEN lower(provider) = 'hive' THEN 'parquet' ELSE lower(provider) END AS format,
           coalesce(list_filter({LINES}, lambda line: starts_with(line, ' |-- ')), []) AS lines,
           list_sort(list_distinct(list_transform(lines, lambda line: lower(line)))) AS line_set
    FROM {listing}"""


_SYNC_CTE = f"""
compared AS (
    SELECT database_name, table_name, s, t,
           CASE WHEN s.table_name IS NULL THEN NULL WHEN s.is_temporary THEN 'TEMPORARY'
                WHEN s.table_type = 'VIEW' THEN 'VIEW' WHEN s.provider IS NULL THEN 'NO_PROVIDER'
                WHEN s.location IS NULL THEN 'NO_LOCATION' END AS reason,
           CASE WHEN s.table_name IS NULL THEN 'DEST_ONLY'
                WHEN reason IS NOT NULL THEN 'NOT_ELIGIBLE'
                WHEN t.table_name IS NULL THEN 'CREATE'
                WHEN s.format IS DISTINCT FROM t.format
                  OR rtrim(s.location, '/') IS DISTINCT FROM rtrim(t.location, '/') THEN 'REPLACE'
                WHEN s.line_set <> t.line_set THEN 'UPDATE_SCHEMA'
                ELSE 'UNCHANGED' END AS sync_action
    FROM ({_table_definitions_sql("source_tables")}) s
    FULL JOIN ({_table_definitions_sql("target_tables")}) t USING (database_name, table_name))"""

SYNC_TABLES_DRY_RUN = f"""
WITH {_SYNC_CTE}
SELECT database_name, table_name, sync_action, reason FROM compared"""

SYNC_SCHEMAS_DRY_RUN = f"""
WITH {_SYNC_CTE}
SELECT database_name,
       count(*) FILTER (sync_action = 'CREATE') AS n_create,
       count(*) FILTER (sync_action = 'REPLACE') AS n_replace,
       count(*) FILTER (sync_action = 'UPDATE_SCHEMA') AS n_update_schema,
       count(*) FILTER (sync_action = 'UNCHANGED') AS n_unchanged,
       count(*) FILTER (sync_action = 'NOT_ELIGIBLE') AS n_not_eligible,
       count(*) FILTER (sync_action = 'DEST_ONLY') AS n_dest_only
FROM ({INVENTORY_SCHEMAS}) LEFT JOIN compared USING (database_name) GROUP BY database_name"""

SYNC_SCHEMAS_APPLY = SYNC_SCHEMAS_DRY_RUN

SYNC_TABLES_APPLY = f"""
WITH {_SYNC_CTE},
stored AS (
    SELECT *, CASE WHEN sync_action IN ('CREATE', 'REPLACE', 'UPDATE_SCHEMA') THEN s ELSE t END
           AS entry
    FROM compared)
SELECT database_name, table_name, sync_action, entry.format AS provider, entry.location AS location,
       len(entry.lines)::INT AS column_count
FROM stored WHERE entry.table_name IS NOT NULL"""
