"""Readers and writers: metastore exports, live catalogs, table folders and stored results."""
