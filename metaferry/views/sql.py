"""DuckDB reference queries defining the expected output of the view jobs with default settings."""

from metaferry.functions.sql import PARSED_TABLES, field

_VIEW_REFERENCE_CTES = rf"""{PARSED_TABLES},
entries AS (
    SELECT *, 'hive_metastore.' || database_name || '.' || table_name AS name
    FROM parsed_tables WHERE NOT is_temporary),
typed AS (
    SELECT database_name, table_name, lower(replace(unnest(regexp_extract_all(
        {field("View Text")}, '(?i)\b(?:FROM|JOIN) +([A-Za-z0-9_.`]+)', 1)), '`', '')) AS text
    FROM parsed_tables WHERE table_type = 'VIEW'),
view_reads AS (
    SELECT DISTINCT database_name, table_name,
           CASE len(string_split(text, '.')) WHEN 1 THEN 'hive_metastore.' || database_name || '.'
                WHEN 2 THEN 'hive_metastore.' ELSE '' END || text AS referenced_name
    FROM typed)"""

VIEW_DEPENDENCIES = f"""
WITH {_VIEW_REFERENCE_CTES}
SELECT *, referenced_name IN (SELECT name FROM entries) AS in_source,
       referenced_name IN (SELECT 'hive_metastore.' || database_name || '.' || table_name
                           FROM target_tables WHERE NOT is_temporary) AS in_target
FROM view_reads"""

VIEW_MIGRATION_ORDER = f"""
WITH RECURSIVE {_VIEW_REFERENCE_CTES},
all_views AS (SELECT * FROM entries WHERE table_type = 'VIEW'),
edges AS (
    SELECT name, referenced_name FROM view_reads JOIN all_views USING (database_name, table_name)),
reach AS (
    SELECT * FROM edges
    UNION
    SELECT r.name, e.referenced_name FROM reach r JOIN edges e ON e.name = r.referenced_name),
cyclic AS (
    SELECT name FROM reach
    WHERE referenced_name IN (SELECT name FROM reach WHERE name = referenced_name)),
heights AS (
    SELECT name, 1 AS wave FROM all_views ANTI JOIN cyclic USING (name)
    UNION
    SELECT e.name, wave + 1 FROM heights h JOIN edges e ON e.referenced_name = h.name
    WHERE e.name NOT IN (FROM cyclic))
SELECT database_name, table_name, (SELECT max(wave) FROM heights h WHERE h.name = v.name) AS wave,
       name IN (SELECT name FROM reach WHERE referenced_name NOT IN (SELECT name FROM entries))
           AS is_broken
FROM all_views v"""

SCHEMA_CUTOVER_GROUPS = f"""
WITH RECURSIVE {_VIEW_REFERENCE_CTES},
links AS (
    SELECT v.database_name AS a, t.database_name AS b
    FROM view_reads v SEMI JOIN entries USING (database_name, table_name)
    JOIN entries t ON t.name = v.referenced_name),
linked AS (
    SELECT database_name, database_name AS other FROM entries
    UNION
    SELECT database_name, b FROM linked JOIN (FROM links UNION SELECT b, a FROM links) ON a = other)
SELECT database_name, min(other) AS group_name, count(*) AS group_size FROM linked GROUP BY ALL"""
