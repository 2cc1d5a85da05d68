"""Read Parquet tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.feeds import feed_location, read_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, feed_location(data_dir, name))
