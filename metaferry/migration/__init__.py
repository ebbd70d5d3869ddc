"""Live catalog migration: scan, then create, register and copy objects, recording each outcome.

Catalogs require one statement per object, so these steps iterate over a work list. The list is a
DataFrame fetched one partition at a time. Objects are processed concurrently, and each copy runs as
a distributed job whose rows stay on the executors.
"""
