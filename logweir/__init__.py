"""Log and event analytics on Spark: feed ingestion, table maintenance and fleet reporting."""

__version__ = "0.1.0"
