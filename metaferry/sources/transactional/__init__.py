"""Read the current snapshot of Delta and Iceberg tables on clusters without their connectors.

These table directories also contain files from earlier versions and failed writes, so reading
every file gives incorrect results. The transaction logs are stored as JSON, Parquet and Avro, so
Spark can query them to find the active data files. Tables that need more than file selection, such
as those with deletion vectors, are rejected rather than copied incorrectly.
"""
