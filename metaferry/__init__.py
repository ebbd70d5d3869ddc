"""Inventory a table catalog, migrate it to another catalog and audit read access."""

__version__ = "0.1.0"
