"""Sorted, partitioned Parquet tables with atomic commits."""
