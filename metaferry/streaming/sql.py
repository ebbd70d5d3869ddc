"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from metaferry.access.sql import LIVE
from metaferry.functions.sql import LOOSE_PROVIDER, loose_field
from metaferry.outcomes.sql import ATTEMPTS, RESULT_COUNTS

STREAM_INVENTORY_UPSERT = f"""
SELECT database_name, table_name, change_id, changed_at, change_kind = 'DROP' AS is_dropped,
       CASE WHEN NOT is_dropped THEN {loose_field("Type")} END AS table_type,
       CASE WHEN NOT is_dropped THEN {LOOSE_PROVIDER} END AS provider,
       CASE WHEN NOT is_dropped THEN {loose_field("Location")} END AS location
FROM table_changes
QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY change_id DESC) = 1"""

STREAM_OUTCOME_PROGRESS = f"""
WITH {ATTEMPTS}
SELECT date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour_start, step_name,
       {RESULT_COUNTS}
FROM attempts GROUP BY 1, 2"""

STREAM_LIVE_GRANTS = f"""
WITH {LIVE}
SELECT securable_id, grantee, privilege, seq, issued_at AS granted_at FROM live"""

STREAM_TABLE_COPY = """
SELECT database_name, table_name, batch_code, count(*) AS row_count,
       sum(amount)::DECIMAL(28, 2) AS amount_sum, max(updated_at) AS last_updated
FROM table_rows WHERE catalog_name = 'hive_metastore' GROUP BY ALL"""
