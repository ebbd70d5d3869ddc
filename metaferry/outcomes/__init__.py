"""Reporting on migration outcomes and reconciling them with the destination."""
