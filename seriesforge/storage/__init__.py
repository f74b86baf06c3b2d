"""Storage for outputs and keyed tables on a shared file system.

Spark writes immutable data files to a new directory, and they become visible once a small commit
file references that directory. An interrupted job therefore has no visible effect, and no job
overwrites or deletes existing data: superseded data is retained until it is expired.
"""
