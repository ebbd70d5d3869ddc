"""DuckDB reference queries for the usage jobs' results with default settings."""

from metaferry.access.sql import (
    EVENTS,
    LIVE,
    READ_FLAGS,
    READ_RIGHTS,
    SCOPES,
    identities,
)
from metaferry.functions.sql import quoted

# After splitting on backticks, every second segment is quoted. Only unquoted dots separate parts.
_ACCESSES_CTE = """
split_names AS (
    SELECT DISTINCT *, string_split(trim(typed_name, ' '), '`') AS pieces,
           string_split(list_aggregate(list_transform(pieces, lambda piece, i:
               CASE WHEN i % 2 = 1 THEN replace(piece, '.', chr(1)) ELSE piece END),
               'string_agg', ''), chr(1)) AS parts
    FROM access_log),
accesses AS (
    SELECT * EXCLUDE (pieces, parts),
           lower(coalesce(parts[-3], default_catalog, 'main')) AS catalog_name,
           lower(coalesce(parts[-2], default_schema, 'default')) AS database_name,
           lower(parts[-1]) AS table_name,
           catalog_name || '.' || database_name || '.' || table_name AS full_name
    FROM split_names
    WHERE len(pieces) % 2 = 1 AND len(parts) <= 3 AND NOT list_contains(parts, ''))"""

RESOLVE_NAMES = f"""
WITH {_ACCESSES_CTE}
SELECT access_id, catalog_name, database_name, table_name,
       CASE WHEN table_name IS NULL THEN 'MALFORMED'
            WHEN catalog_name = 'hive_metastore' AND EXISTS (
                FROM source_tables s WHERE NOT is_temporary AND s.database_name = a.database_name
                                       AND s.table_name = a.table_name) THEN 'RESOLVED'
            WHEN catalog_name <> 'hive_metastore' AND full_name IN (
                SELECT full_name FROM securables WHERE securable_type IN ('TABLE', 'VIEW'))
            THEN 'RESOLVED' ELSE 'DANGLING' END AS status
FROM (SELECT DISTINCT access_id FROM access_log) LEFT JOIN accesses a USING (access_id)"""

_SOURCE_ACCESSES_CTE = f"""{_ACCESSES_CTE},
source_accesses AS (
    FROM accesses WHERE catalog_name = 'hive_metastore' AND verb IN ('SELECT', 'INSERT'))"""

SOURCE_TABLE_USAGE = f"""
WITH {_SOURCE_ACCESSES_CTE}
SELECT database_name, table_name, count(*) FILTER (verb = 'SELECT') AS read_count,
       count(*) FILTER (verb = 'INSERT') AS write_count,
       count(DISTINCT principal_name) AS user_count, max(accessed_at) AS last_used
FROM (SELECT DISTINCT database_name, table_name FROM source_tables WHERE NOT is_temporary)
LEFT JOIN source_accesses USING (database_name, table_name) GROUP BY ALL"""

LEGACY_USE_AFTER_MIGRATION = f"""
WITH {_SOURCE_ACCESSES_CTE},
migrated AS (
    SELECT database_name, table_name, min(started_at) AS migrated_at
    FROM outcome_log WHERE message = 'Complete' GROUP BY ALL)
SELECT database_name, table_name, principal_name, migrated_at,
       count(*) FILTER (verb = 'SELECT') AS read_count,
       count(*) FILTER (verb = 'INSERT') AS write_count, max(accessed_at) AS last_used
FROM source_accesses JOIN migrated USING (database_name, table_name)
WHERE accessed_at > migrated_at GROUP BY ALL"""

EXACT_SCHEMA_USERS = f"""
WITH {_ACCESSES_CTE}
SELECT catalog_name, database_name, count(DISTINCT principal_name) AS user_count,
       count(DISTINCT table_name) AS table_count
FROM accesses WHERE catalog_name <> '' AND database_name <> '' GROUP BY ALL"""

_READERS_CTE = identities("FROM access_log")

AUDIT_READS_AS_OF = f"""
WITH RECURSIVE {_ACCESSES_CTE}, {EVENTS}, {SCOPES}, {_READERS_CTE},
table_reads AS (
    SELECT access_id, accessed_at, principal_name, securable_id
    FROM accesses JOIN securables USING (full_name)
    WHERE verb = 'SELECT' AND securable_type IN ('TABLE', 'VIEW')),
held AS (
    SELECT access_id, r.securable_id, level, e.grantee, privilege
    FROM table_reads r JOIN scopes s USING (securable_id) JOIN identities i USING (principal_name)
    JOIN grant_events e ON e.securable_id = s.scope_id AND e.grantee = i.grantee
    WHERE issued_at <= accessed_at GROUP BY ALL HAVING arg_max(verb, seq) = 'GRANT'),
rights AS (SELECT access_id, securable_id, {READ_FLAGS} FROM held GROUP BY ALL)
SELECT access_id, securable_id, principal_name,
       coalesce(has_select AND has_use_schema AND has_use_catalog, false) AS was_allowed
FROM table_reads LEFT JOIN rights USING (access_id, securable_id)"""

_GAPS_CTE = f"""{_SOURCE_ACCESSES_CTE}, {LIVE}, {SCOPES}, {_READERS_CTE}, {READ_RIGHTS},
readers AS (
    SELECT principal_name, securable_id, s.full_name, database_name, table_name,
           count(*) AS read_count
    FROM source_accesses
    JOIN securables s ON s.full_name = 'main.' || database_name || '.' || table_name
    WHERE verb = 'SELECT' AND principal_name IS NOT NULL AND securable_type IN ('TABLE', 'VIEW')
    GROUP BY ALL),
gaps AS (
    SELECT * FROM readers LEFT JOIN read_rights USING (principal_name, securable_id, full_name)
    WHERE (has_select AND has_use_schema AND has_use_catalog) IS NOT TRUE)"""

CUTOVER_ACCESS_GAPS = f"""
WITH RECURSIVE {_GAPS_CTE}
SELECT principal_name, securable_id, full_name, read_count FROM gaps"""

CUTOVER_GRANT_STATEMENTS = f"""
WITH RECURSIVE {_GAPS_CTE},
named AS (SELECT *, '`main`.' || {quoted("database_name")} AS schema_name FROM gaps),
missing AS (
    SELECT *, 'USE CATALOG' AS privilege, 'CATALOG `main`' AS securable
    FROM named WHERE has_use_catalog IS NOT TRUE
    UNION ALL
    SELECT *, 'USE SCHEMA', 'SCHEMA ' || schema_name FROM named WHERE has_use_schema IS NOT TRUE
    UNION ALL
    SELECT *, 'SELECT', 'TABLE ' || schema_name || '.' || {quoted("table_name")}
    FROM named WHERE has_select IS NOT TRUE)
SELECT principal_name, privilege,
       'GRANT ' || privilege || ' ON ' || securable || ' TO ' || {quoted("principal_name")}
           AS statement_text,
       sum(read_count)::BIGINT AS read_count
FROM missing SEMI JOIN (FROM principal_directory WHERE is_active) USING (principal_name)
GROUP BY ALL"""

UNUSED_SELECT_GRANTS = f"""
WITH RECURSIVE {_ACCESSES_CTE}, {LIVE}, {SCOPES}, {identities("FROM access_log")},
used AS (
    SELECT scope_id AS securable_id, grantee
    FROM accesses JOIN scopes USING (full_name) JOIN identities USING (principal_name)
    WHERE verb = 'SELECT' AND securable_type IN ('TABLE', 'VIEW'))
SELECT securable_id, grantee, securable_type, full_name
FROM live JOIN securables USING (securable_id) ANTI JOIN used USING (securable_id, grantee)
WHERE privilege = 'SELECT'"""
