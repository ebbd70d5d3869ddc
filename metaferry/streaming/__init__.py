"""Streaming queries that keep tables up to date during a migration."""
