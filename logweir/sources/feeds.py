"""Batch and streaming readers for feeds stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.sources import schemas
from logweir.storage import Storage, escape_glob

# Process a backlog in micro-batches of about this size, small enough for a cluster to cache.
DEFAULT_BATCH_BYTES = 256 * 2**30

# For jobs that cache nothing but rewrite stored rows with every batch.
UNLIMITED_BATCH_BYTES = 2**62


def feed_location(data_dir: str, name: str) -> str:
    """Return the path of a feed's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, location: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory with the given schema, or all columns if none is given."""
    reader = spark.read.schema(schema_ddl) if schema_ddl else spark.read
    return reader.parquet(escape_glob(location))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named feed from `data_dir` using its registered schema."""
    return read_parquet(spark, feed_location(data_dir, name), schemas.BY_NAME[name])


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts late files. By default Spark ignores those over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema_ddl: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, or a single file."""
    pattern = escape_glob(location)
    if Storage(spark).is_file(location):
        # Spark only streams directories and globs, so wrap the filename in a single-option glob.
        parent, separator, filename = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{filename}}}"
    reader = file_stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(schema_ddl).parquet(pattern)
