"""DuckDB reference query for the expected result of the trial load."""

LOAD_PARTITIONED_TABLE = """
SELECT unnest([1, 2, 3]) AS name_parts, column_a, count(*) AS row_count,
       count(DISTINCT column_b) AS distinct_texts
FROM table_rows GROUP BY column_a"""
