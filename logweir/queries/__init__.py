"""Queries that run each job and report against a data directory.

A data directory stores each feed as '<name>.parquet'. A query is a function that takes a
SparkSession and that directory. Queries that write tables create them in a new scratch directory
and return the data read back from them.

Where a query can be expressed in SQL, the adjacent NAME_SQL constant holds the equivalent DuckDB
query over the same feeds. The tests compare the two results.
"""
