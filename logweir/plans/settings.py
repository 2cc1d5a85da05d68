"""Context managers that temporarily override Spark session settings."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Threads that share it must start inside a single block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def prunable_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as INT64, since Spark's default INT96 has no data skipping statistics."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism so that reading many paths does not launch one task per path."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_tasks
    )
