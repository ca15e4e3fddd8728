"""Query entry points, each called as ``query(spark, data_dir)`` on a folder of source tables.

A query that wraps a job writes to a new folder under ``spark.checkpoint.dir`` and returns the
output; the source folder is never modified. Where a module's results can be expressed in SQL, a
sibling ``NAME_sql`` module provides DuckDB reference queries, and the tests compare the two.
"""
