"""DuckDB reference queries for the expected results of the access audits with default settings."""

from metaferry.functions.sql import field, is_within_folder, quoted

EVENTS = """
grant_events AS (
    SELECT DISTINCT * EXCLUDE (typed), upper(trim(typed, ' ')) AS privilege
    FROM (SELECT *, unnest(string_split(privilege_list, ',')) AS typed FROM grant_log)
    WHERE verb IN ('GRANT', 'REVOKE') AND privilege <> '')"""

LIVE = f"""{EVENTS},
last_events AS (
    SELECT * FROM grant_events
    QUALIFY seq = max(seq) OVER (PARTITION BY securable_id, grantee, privilege)),
live AS (SELECT * FROM last_events WHERE verb = 'GRANT')"""

GROUPS = """
steps AS (SELECT principal_name, unnest(member_of) AS group_name FROM principal_directory),
reached AS (
    SELECT * FROM steps WHERE group_name IS NOT NULL
    UNION
    SELECT r.principal_name, s.group_name
    FROM reached r JOIN steps s ON s.principal_name = r.group_name
    WHERE s.group_name IS NOT NULL)"""

# Expand each securable into its grant scopes: itself, its schema and its catalog.
SCOPES = """
scopes AS (
    SELECT *, unnest([securable_id, schema_id, catalog_id]) AS scope_id,
           unnest(['own', 'schema', 'catalog']) AS level
    FROM securables)"""

READ_FLAGS = """
           bool_or(privilege = 'SELECT') AS has_select,
           bool_or(privilege = 'USE SCHEMA' AND level <> 'own') AS has_use_schema,
           bool_or(privilege = 'USE CATALOG' AND level = 'catalog') AS has_use_catalog"""

_USERS = "FROM principal_directory WHERE is_active AND principal_type <> 'GROUP'"


def identities(principals_query: str) -> str:
    """Build CTEs that map each principal in the query to the grantee names that apply to it."""
    return f"""{GROUPS},
identities AS (
    SELECT principal_name, unnest([principal_name, 'account users']) AS grantee
    FROM ({principals_query}) WHERE principal_name IS NOT NULL
    UNION
    SELECT * FROM reached SEMI JOIN ({principals_query}) USING (principal_name))"""


READ_RIGHTS = f"""
read_rights AS (
    SELECT principal_name, s.securable_id, full_name, {READ_FLAGS}
    FROM identities JOIN live USING (grantee) JOIN scopes s ON s.scope_id = live.securable_id
    WHERE securable_type IN ('TABLE', 'VIEW')
      AND privilege IN ('SELECT', 'USE SCHEMA', 'USE CATALOG')
    GROUP BY ALL)"""

LIVE_GRANTS = f"""
WITH {LIVE}
SELECT securable_id, grantee, privilege, securable_type, full_name, seq, issued_at AS granted_at,
       grantor
FROM live LEFT JOIN securables USING (securable_id)"""

GRANT_HISTORY = f"""
WITH {EVENTS},
turns AS (
    SELECT * FROM grant_events
    QUALIFY verb <> lag(verb, 1, 'REVOKE')
        OVER (PARTITION BY securable_id, grantee, privilege ORDER BY seq))
SELECT securable_id, grantee, privilege, seq AS from_seq, issued_at AS valid_from,
       lead(seq) OVER w AS to_seq, lead(issued_at) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY securable_id, grantee, privilege ORDER BY seq)
QUALIFY verb = 'GRANT'"""

INVALID_PRIVILEGES = f"""
WITH {EVENTS},
ruled AS (
    SELECT *, CASE
        WHEN privilege = 'CREATE CATALOG' THEN ['METASTORE']
        WHEN privilege = 'CREATE EXTERNAL LOCATION' THEN ['METASTORE', 'STORAGE CREDENTIAL']
        WHEN privilege IN ('CREATE FUNCTION', 'CREATE SCHEMA', 'USE CATALOG') THEN ['CATALOG']
        WHEN privilege IN ('CREATE TABLE', 'CREATE VIEW', 'USE SCHEMA') THEN ['CATALOG', 'SCHEMA']
        WHEN privilege = 'EXECUTE' THEN ['CATALOG', 'SCHEMA', 'FUNCTION']
        WHEN privilege = 'MODIFY' THEN ['CATALOG', 'SCHEMA', 'TABLE']
        WHEN privilege = 'SELECT' THEN ['CATALOG', 'SCHEMA', 'TABLE', 'VIEW']
        WHEN privilege IN ('CREATE EXTERNAL TABLE', 'READ FILES', 'WRITE FILES')
        THEN ['EXTERNAL LOCATION'] END AS allowed
    FROM grant_events LEFT JOIN securables USING (securable_id) WHERE verb = 'GRANT')
SELECT seq, privilege, securable_id, securable_type, grantee,
       CASE WHEN allowed IS NULL THEN 'UNKNOWN_PRIVILEGE'
            WHEN securable_type IS NULL THEN 'UNKNOWN_SECURABLE'
            WHEN NOT list_contains(allowed, securable_type) THEN 'WRONG_TYPE' END AS problem
FROM ruled WHERE problem IS NOT NULL"""

NAMESPACE_SUMMARY = """
SELECT p.securable_id, p.securable_type, p.full_name,
       count(*) FILTER (c.securable_type = 'SCHEMA') AS schema_count,
       count(*) FILTER (c.securable_type = 'TABLE') AS table_count,
       count(*) FILTER (c.securable_type = 'VIEW') AS view_count,
       count(*) FILTER (c.securable_type = 'FUNCTION') AS function_count
FROM securables p
LEFT JOIN securables c
  ON p.securable_id = CASE p.securable_type WHEN 'SCHEMA' THEN c.schema_id ELSE c.catalog_id END
WHERE p.securable_type IN ('CATALOG', 'SCHEMA') GROUP BY ALL"""

INHERITED_GRANTS = f"""
WITH {LIVE}, {SCOPES}
SELECT s.securable_id, grantee, privilege, full_name, bool_or(level = 'own') AS is_direct,
       bool_or(level = 'schema') AS via_schema, bool_or(level = 'catalog') AS via_catalog
FROM scopes s JOIN live ON live.securable_id = s.scope_id
WHERE securable_type IN ('TABLE', 'VIEW') AND privilege IN ('SELECT', 'MODIFY') GROUP BY ALL"""

SCHEMA_PRIVILEGE_COUNTS = f"""
WITH {LIVE}, {SCOPES},
asked AS (
    SELECT *, unnest(['USE SCHEMA', 'CREATE TABLE', 'CREATE VIEW']) AS privilege
    FROM scopes WHERE securable_type = 'SCHEMA' AND level <> 'schema')
SELECT a.securable_id, a.privilege, full_name,
       count(grantee) FILTER (level = 'own') AS direct_grantees,
       count(grantee) FILTER (level = 'catalog') AS inherited_grantees,
       count(DISTINCT grantee) AS all_grantees
FROM asked a LEFT JOIN live ON live.securable_id = a.scope_id AND live.privilege = a.privilege
GROUP BY ALL"""

REDUNDANT_GRANTS = f"""
WITH {LIVE}, {SCOPES}
SELECT g.securable_id, g.grantee, g.privilege, full_name, arg_min(scope_id, level) AS covered_by
FROM live g JOIN scopes s USING (securable_id)
JOIN live above ON (above.securable_id, above.grantee, above.privilege)
                 = (s.scope_id, g.grantee, g.privilege)
WHERE level <> 'own' GROUP BY ALL"""

GROUP_CLOSURE = """
WITH RECURSIVE steps AS (
    SELECT principal_name, unnest(member_of) AS group_name FROM principal_directory),
walks(principal_name, group_name, distance) USING KEY (principal_name, group_name) AS (
    SELECT DISTINCT *, 1 FROM steps WHERE group_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT w.principal_name, s.group_name, w.distance + 1
    FROM walks w JOIN steps s ON s.principal_name = w.group_name
    ANTI JOIN recurring.walks known
           ON known.principal_name = w.principal_name AND known.group_name = s.group_name
    WHERE s.group_name IS NOT NULL)
SELECT * FROM walks WHERE principal_name <> group_name"""

CURRENT_OWNERS = """
WITH handovers AS (
    SELECT securable_id, arg_max(grantee, seq) AS new_owner, count(DISTINCT seq) AS transfers
    FROM grant_log WHERE verb = 'SET OWNER' GROUP BY ALL)
SELECT securable_id, securable_type, full_name, coalesce(new_owner, created_by) AS owner_name,
       coalesce(transfers, 0) AS transfers,
       CASE WHEN owner_name IS NULL THEN 'NONE' WHEN principal_name IS NULL THEN 'UNKNOWN'
            WHEN is_active THEN 'ACTIVE' ELSE 'INACTIVE' END AS owner_status
FROM securables LEFT JOIN handovers USING (securable_id)
LEFT JOIN principal_directory ON principal_name = coalesce(new_owner, created_by)"""

OWNERSHIP_STATEMENTS = f"""
SELECT DISTINCT securable_id, full_name, owner_name, principal_name AS source_owner,
       'ALTER ' || securable_type || ' `main`.' || {quoted("database_name")} || '.'
       || {quoted("table_name")} || ' OWNER TO ' || {quoted("principal_name")} AS statement_text
FROM source_tables
JOIN ({CURRENT_OWNERS}) ON full_name = lower('main.' || database_name || '.' || table_name)
JOIN principal_directory ON principal_name = {field("Owner")}
WHERE securable_type IN ('TABLE', 'VIEW') AND is_active
  AND owner_name IS DISTINCT FROM principal_name"""

UNAUTHORISED_GRANTS = f"""
WITH RECURSIVE {GROUPS},
statements AS (
    SELECT DISTINCT seq, verb, securable_id, grantee, grantor,
           coalesce((SELECT arg_max(o.grantee, o.seq) FROM grant_log o
                     WHERE o.verb = 'SET OWNER' AND o.securable_id = g.securable_id
                       AND o.seq < g.seq), created_by) AS owner_name
    FROM grant_log g JOIN securables USING (securable_id) WHERE verb IN ('GRANT', 'REVOKE')),
stands_for AS (SELECT grantor, grantor AS name FROM statements UNION SELECT * FROM reached)
SELECT * FROM statements s
WHERE NOT EXISTS (
    FROM stands_for f LEFT JOIN principal_directory d ON d.principal_name = f.name
    WHERE f.grantor = s.grantor AND (f.name = s.owner_name OR d.is_admin))"""

GRANTEE_READ_ACCESS = f"""
WITH {LIVE}, {SCOPES},
identities AS (SELECT DISTINCT grantee AS principal_name, grantee FROM live), {READ_RIGHTS}
SELECT principal_name AS grantee, securable_id, full_name
FROM read_rights WHERE has_select AND has_use_schema AND has_use_catalog"""

USER_READ_ACCESS = f"""
WITH RECURSIVE {LIVE}, {SCOPES}, {identities(_USERS)}, {READ_RIGHTS}
SELECT principal_name, securable_id, full_name
FROM read_rights WHERE has_select AND has_use_schema AND has_use_catalog"""

BLOCKED_SELECT_GRANTS = f"""
WITH RECURSIVE {LIVE}, {SCOPES}, {identities(_USERS)}, {READ_RIGHTS}
SELECT principal_name, securable_id, NOT has_use_schema AS lacks_use_schema,
       NOT has_use_catalog AS lacks_use_catalog
FROM read_rights WHERE has_select AND NOT (has_use_schema AND has_use_catalog)"""

INEFFECTIVE_REVOKES = f"""
WITH RECURSIVE {LIVE}, {identities("SELECT grantee AS principal_name FROM grant_log")}
SELECT r.securable_id, r.grantee, r.privilege, r.seq AS revoke_seq, count(*) AS remaining_grants
FROM last_events r JOIN securables s USING (securable_id)
JOIN identities i ON i.principal_name = r.grantee
JOIN live g ON g.grantee = i.grantee AND g.privilege = r.privilege
WHERE r.verb = 'REVOKE' AND g.securable_id IN (s.securable_id, s.schema_id, s.catalog_id)
GROUP BY ALL"""

FILE_ACCESS_BYPASS = f"""
WITH RECURSIVE {LIVE}, {SCOPES}, {identities(_USERS)}, {READ_RIGHTS},
places AS (SELECT *, rtrim(storage_url, '/') AS url FROM securables WHERE url <> ''),
exposed AS (
    SELECT principal_name, t.securable_id, min(l.securable_id) AS location_id
    FROM identities JOIN live USING (grantee) JOIN places l USING (securable_id)
    JOIN places t ON {is_within_folder("t.url", "l.url")}
    WHERE privilege = 'READ FILES' AND l.securable_type = 'EXTERNAL LOCATION'
      AND t.securable_type = 'TABLE'
    GROUP BY ALL)
SELECT * FROM exposed
ANTI JOIN (FROM read_rights WHERE has_select) USING (principal_name, securable_id)"""

_SESSIONS = r"""
plain AS (
    SELECT DISTINCT * EXCLUDE (statement_text), lower(trim(regexp_replace(
               translate(regexp_replace(statement_text, '(?m)^--.*$', '', 'g'), '`;', ''),
               '\s+', ' ', 'g'), ' ')) AS text
    FROM sql_statements),
switches AS (
    SELECT *, nullif(regexp_extract(text, '^use catalog ([^ ]+)$', 1), '') AS new_catalog,
           CASE WHEN new_catalog IS NOT NULL THEN 'default'
                ELSE nullif(regexp_extract(text, '^use (?:schema )?([^ ]+)$', 1), '') END
               AS new_schema
    FROM plain),
in_context AS (
    SELECT *, coalesce(last_value(new_catalog IGNORE NULLS) OVER w, 'main') AS in_catalog,
           coalesce(last_value(new_schema IGNORE NULLS) OVER w, 'default') AS in_schema
    FROM switches WINDOW w AS (PARTITION BY session_id ORDER BY statement_id))"""

_FULL_NAME = """
CASE p.kind || len(string_split(p.name, '.'))
     WHEN 'table1' THEN in_catalog || '.' || in_schema || '.'
     WHEN 'table2' THEN in_catalog || '.' WHEN 'schema1' THEN in_catalog || '.' ELSE ''
END || p.name"""

REPLAY_GRANT_SCRIPT = f"""
WITH {_SESSIONS},
parsed AS (
    SELECT *, regexp_extract(text, '^grant (.+) on (catalog|schema|table) ([^ ]+) to (.+)$',
                             ['list', 'kind', 'name', 'grantee']) AS p
    FROM in_context
    UNION ALL
    SELECT *, regexp_extract(text, '^revoke (.+) on (catalog|schema|table) ([^ ]+) from (.+)$',
                             ['list', 'kind', 'name', 'grantee'])
    FROM in_context),
listed AS (
    SELECT upper(p.kind) AS securable_type, {_FULL_NAME} AS full_name, p.grantee AS grantee,
           upper(trim(unnest(string_split(p.list, ',')), ' ')) AS privilege, statement_id, text
    FROM parsed WHERE p.kind <> '')
SELECT securable_type, full_name, grantee, privilege, max(statement_id) AS statement_id
FROM listed WHERE privilege <> '' GROUP BY ALL
HAVING starts_with(arg_max(text, listed.statement_id), 'grant')"""

REPLAY_CREATED_OBJECTS = f"""
WITH {_SESSIONS},
parsed AS (
    SELECT *, regexp_extract(text, '^create (catalog|schema|table) (?:if not exists )?([^ (]+)',
                             ['kind', 'name']) AS p
    FROM in_context)
SELECT upper(p.kind) AS securable_type, {_FULL_NAME} AS full_name, principal_name AS owner_name,
       statement_id, issued_at AS created_at
FROM parsed WHERE p.kind <> ''
QUALIFY statement_id = min(statement_id) OVER (PARTITION BY securable_type, full_name)"""
