"""Access log analysis: which tables are used, by whom, and whether the access was authorized."""
