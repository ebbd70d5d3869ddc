"""Catalog inventory: metadata extraction, data quality checks and change tracking."""
