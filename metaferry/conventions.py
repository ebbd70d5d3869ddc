"""Names and keys shared by all jobs."""

# Default migration source (the legacy catalog) and destination (the governed catalog).
SOURCE_CATALOG = "hive_metastore"
DESTINATION_CATALOG = "main"

# Used to resolve unqualified table names until a session switches catalog or schema.
DEFAULT_CATALOG = "main"
DEFAULT_SCHEMA = "default"

# The columns that identify a table within one catalog.
TABLE_KEY = ["database_name", "table_name"]

# Table types backed by data files; a view is the only other type.
STORED_TYPES = ["MANAGED", "EXTERNAL"]
