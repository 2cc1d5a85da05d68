"""Spark execution helpers: lineage truncation, size checks and concurrent writes."""
