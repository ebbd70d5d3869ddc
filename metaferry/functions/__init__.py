"""Column expressions for metadata text, names, paths and outcomes. All of them run in the JVM."""
