"""DuckDB reference queries for the expected output of the outcome jobs with default settings."""

from metaferry.functions.sql import DATA_FILES, PARSED_TABLES, TABLE_SIZES

ATTEMPTS = "attempts AS (SELECT DISTINCT * FROM outcome_log)"

RESULT_COUNTS = """
       count(*) FILTER (message = 'Complete') AS completed,
       count(*) FILTER (message <> 'Complete') AS failed,
       count(*) FILTER (message IS NULL) AS unfinished,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms"""

OUTCOME_ROLLUP = f"""
WITH {ATTEMPTS}
SELECT run_id, step_name, count(*) AS attempts, {RESULT_COUNTS},
       min(started_at) AS first_started, max(started_at) AS last_started
FROM attempts GROUP BY run_id, step_name"""

OUTCOME_RETRY_LIST = f"""
WITH {ATTEMPTS},
counted AS (
    SELECT *, count(*) FILTER (message = 'Complete') OVER (
        PARTITION BY step_name, database_name, table_name ORDER BY attempt_id DESC) AS successes
    FROM attempts)
SELECT attempt_id, run_id, step_name, database_name, table_name, message[1:200] AS error,
       count(*) OVER task AS open_attempts
FROM counted WHERE successes = 0
WINDOW task AS (PARTITION BY step_name, database_name, table_name)
QUALIFY attempt_id = max(attempt_id) OVER task"""

OUTCOME_ERROR_CLASSES = f"""
WITH {ATTEMPTS}
SELECT step_name,
       CASE WHEN starts_with(error, '[') AND contains(error, ']') THEN split_part(error, ']', 1)[2:]
            ELSE split_part(error, ':', 1) END AS error_class,
       count(*) AS failures, count(DISTINCT (database_name, table_name)) AS object_count,
       arg_max(error, attempt_id) AS latest_error
FROM (SELECT *, message[1:200] AS error FROM attempts WHERE message <> 'Complete') GROUP BY 1, 2"""

MIGRATION_PROGRESS = f"""
WITH {PARSED_TABLES}, {DATA_FILES}, {TABLE_SIZES},
staged AS (
    SELECT database_name, size_in_bytes,
           CASE WHEN EXISTS (FROM target_tables o WHERE o.database_name = t.database_name
                                                    AND o.table_name = t.table_name) THEN 'migrated'
                WHEN EXISTS (FROM outcome_log o WHERE o.database_name = t.database_name
                                                  AND o.table_name = t.table_name) THEN 'attempted'
                ELSE 'untouched' END AS stage
    FROM parsed_tables t JOIN table_sizes USING (database_name, table_name)
    WHERE table_type IN ('MANAGED', 'EXTERNAL'))
SELECT database_name, count(*) FILTER (stage = 'migrated') AS migrated,
       count(*) FILTER (stage = 'attempted') AS attempted,
       count(*) FILTER (stage = 'untouched') AS untouched,
       sum(size_in_bytes)::BIGINT AS total_bytes,
       coalesce(sum(size_in_bytes) FILTER (stage = 'migrated'), 0)::BIGINT AS migrated_bytes,
       migrated_bytes / nullif(total_bytes, 0) AS migrated_share
FROM staged GROUP BY database_name"""

RECONCILE_COPIES = """
WITH s AS (SELECT * EXCLUDE (catalog_name) FROM table_rows WHERE catalog_name = 'hive_metastore'),
t AS (SELECT * EXCLUDE (catalog_name) FROM table_rows WHERE catalog_name = 'main'),
sorted_rows AS (
    SELECT 'source' AS kind, * FROM s
    UNION ALL SELECT 'target', * FROM t
    UNION ALL SELECT 'missing', * FROM (FROM s EXCEPT ALL FROM t)
    UNION ALL SELECT 'extra', * FROM (FROM t EXCEPT ALL FROM s))
SELECT database_name, table_name,
       count(*) FILTER (kind = 'source') AS source_rows,
       count(*) FILTER (kind = 'target') AS target_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'extra') AS extra_rows,
       CASE WHEN target_rows = 0 THEN 'NOT_COPIED' WHEN source_rows = 0 THEN 'DEST_ONLY'
            WHEN missing_rows + extra_rows = 0 THEN 'EQUAL' ELSE 'DIFFERENT' END AS status
FROM sorted_rows GROUP BY database_name, table_name"""

RECONCILE_OUTCOMES = f"""
WITH {ATTEMPTS},
compared AS (
    SELECT database_name, table_name, count(attempt_id) AS attempts,
           max(attempt_id) AS last_attempt_id, count(t.table_name) > 0 AS in_target,
           count(*) FILTER (message = 'Complete') > 0 AS confirmed
    FROM (FROM attempts WHERE table_name IS NOT NULL)
    FULL JOIN (SELECT DISTINCT * FROM target_tables) t USING (database_name, table_name)
    GROUP BY 1, 2)
SELECT database_name, table_name,
       CASE WHEN confirmed THEN 'LOST' WHEN attempts > 0 THEN 'UNCONFIRMED' ELSE 'UNLOGGED' END
           AS finding,
       attempts, last_attempt_id
FROM compared WHERE confirmed <> in_target"""

STALE_CLONES = f"""
WITH {PARSED_TABLES}, {DATA_FILES},
clones AS (
    SELECT database_name, table_name, max(started_at) AS cloned_at FROM outcome_log
    WHERE step_name IN ('clone_managed', 'clone_path') AND message = 'Complete' GROUP BY ALL)
SELECT database_name, table_name, cloned_at, count(*) AS new_files,
       sum(size_bytes)::BIGINT AS new_bytes, max(modified_at) AS last_modified
FROM clones JOIN data_files USING (database_name, table_name)
WHERE modified_at > cloned_at GROUP BY ALL"""
