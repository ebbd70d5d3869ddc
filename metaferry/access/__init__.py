"""The privilege model, replayed from the grant log: who holds each privilege and who granted it.

Access is denied by default. A grant on a catalog or schema is inherited by every object in it, and
a grant to a group applies to all its direct and transitive members. These jobs audit the model;
enforcing it is up to the catalog.
"""
