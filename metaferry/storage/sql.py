"""DuckDB reference queries for the expected output of the storage jobs with default settings."""

from metaferry.functions.sql import DATA_FILES, PARSED_TABLES, is_within_folder

PARTITION_INVENTORY = f"""
WITH {PARSED_TABLES}, {DATA_FILES},
folders AS (
    SELECT database_name, table_name, substr(folder, length(root) + 2) AS partition_path,
           regexp_extract_all(partition_columns, '`([^`]*)`', 1) AS names,
           count(*) AS num_files, sum(size_bytes)::BIGINT AS size_in_bytes
    FROM data_files WHERE partition_columns IS NOT NULL GROUP BY ALL),
levelled AS (
    SELECT *, CASE WHEN partition_path = '' THEN [] ELSE string_split(partition_path, '/') END
           AS levels
    FROM folders),
checked AS (
    SELECT *, list_transform(levels, lambda l, i: substr(l, length(names[i]) + 2)) AS escaped,
           len(levels) = len(names) AND len(names) = len(
               list_filter(levels, lambda l, i: starts_with(l, names[i] || '='))) AS is_valid
    FROM levelled)
SELECT database_name, table_name, partition_path, is_valid,
       CASE WHEN is_valid THEN list_transform(escaped, lambda v:
           CASE WHEN v <> '__HIVE_DEFAULT_PARTITION__' THEN list_aggregate(
               list_transform(string_split(v, '%'), lambda piece, i:
                   CASE WHEN i = 1 THEN piece
                        WHEN regexp_matches(piece, '^[0-9A-Fa-f]{{2}}')
                        THEN chr(try_cast('0x' || piece[1:2] AS INT)) || piece[3:]
                        ELSE '%' || piece END),
               'string_agg', '') END) END AS partition_values,
       num_files, size_in_bytes
FROM checked"""

ORPHAN_FILES = f"""
WITH {PARSED_TABLES},
folders AS (
    SELECT folder, count(*) AS num_files, sum(size_bytes)::BIGINT AS size_in_bytes,
           max(modified_at) AS last_modified
    FROM (SELECT DISTINCT * FROM storage_files) GROUP BY folder)
SELECT * FROM folders ANTI JOIN parsed_tables ON {is_within_folder("folder", "root")}"""

DATA_FILE_SIZES = f"""
WITH {PARSED_TABLES}, {DATA_FILES}
SELECT coalesce(lower(provider), 'unknown') AS provider,
       list(size_bytes ORDER BY size_bytes) AS sizes
FROM data_files GROUP BY 1"""

FOLDER_LOCATION_PLAN = f"""
WITH {PARSED_TABLES},
planned AS (
    SELECT url, string_split(url, '/')[-1] AS location_name, count(*) AS table_count,
           count(DISTINCT database_name) AS schema_count
    FROM (SELECT *, rtrim(regexp_replace(root, '[^/]*$', ''), '/') AS url FROM parsed_tables)
    WHERE url <> '' GROUP BY url)
SELECT *,
       count(*) OVER (PARTITION BY lower(location_name)) > 1 AS name_clash,
       EXISTS (FROM planned other WHERE starts_with(p.url, other.url || '/')) AS is_nested
FROM planned p"""

OVERLAPPING_LOCATIONS = f"""
WITH {PARSED_TABLES},
compared AS (
    SELECT database_name, table_name, root AS location,
           count(*) OVER (PARTITION BY root) - 1 AS same_count,
           (SELECT count(*) FROM parsed_tables o WHERE starts_with(o.root, t.root || '/'))
               AS inner_count,
           (SELECT arg_max(o.root, length(o.root)) FROM parsed_tables o
            WHERE starts_with(t.root, o.root || '/')) AS enclosing_location
    FROM parsed_tables t WHERE root IS NOT NULL)
SELECT * FROM compared WHERE same_count > 0 OR inner_count > 0 OR enclosing_location IS NOT NULL"""

LOCATION_COVERAGE = f"""
WITH {PARSED_TABLES},
locations AS (
    SELECT securable_id, full_name, rtrim(storage_url, '/') AS url
    FROM securables WHERE securable_type = 'EXTERNAL LOCATION' AND url <> '')
SELECT database_name, table_name, root AS location,
       first(securable_id ORDER BY length(url) DESC, securable_id) AS securable_id,
       first(full_name ORDER BY length(url) DESC, securable_id) AS location_name,
       count(url) AS covering_count
FROM parsed_tables LEFT JOIN locations ON {is_within_folder("root", "url")}
WHERE root IS NOT NULL GROUP BY 1, 2, 3"""

DROP_CASCADE_IMPACT = f"""
WITH {PARSED_TABLES},
doomed AS (
    SELECT database_name, root FROM parsed_tables
    WHERE table_type = 'MANAGED' AND NOT is_temporary),
deleted AS (
    SELECT database_name, count(*) AS files, sum(size_bytes) AS bytes
    FROM (SELECT DISTINCT database_name, f.*
          FROM doomed JOIN storage_files f ON {is_within_folder("folder", "root")})
    GROUP BY ALL),
exposed AS (
    SELECT d.database_name, count(DISTINCT (e.database_name, e.table_name)) AS exposed
    FROM doomed d JOIN parsed_tables e ON {is_within_folder("e.root", "d.root")}
    WHERE e.table_type = 'EXTERNAL' GROUP BY ALL),
counted AS (
    SELECT database_name, count(*) FILTER (table_type = 'MANAGED') AS managed_tables,
           count(*) FILTER (table_type = 'EXTERNAL') AS external_tables
    FROM parsed_tables WHERE NOT is_temporary GROUP BY ALL)
SELECT counted.*, coalesce(files, 0) AS deleted_files, coalesce(bytes, 0)::BIGINT AS deleted_bytes,
       coalesce(exposed.exposed, 0) AS exposed_tables
FROM counted LEFT JOIN deleted USING (database_name) LEFT JOIN exposed USING (database_name)"""
