"""Migration planning for schemas and tables, and maintenance of the destination registries."""
