"""Detect hot keys that would skew a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are counted per key hash bucket. This is the average number of buckets per shuffle partition.
BUCKETS_PER_PARTITION = 16

# A bucket is skewed if it exceeds the average by both this ratio and this many rows. The row
# minimum prevents random variation in small inputs from being flagged as skew.
SKEW_EXCESS_RATIO = 0.25
SKEW_EXCESS_ROWS = 100


def in_skewed_bucket(df: DataFrame, *keys: str) -> Column:
    """Return a predicate matching hot keys and the few other keys that share their hash buckets.

    Each remaining key is a small fraction of a shuffle partition, whatever the partition count.
    Building the predicate scans the key columns once. It is never null and has the same value for
    all rows with the same key.
    """
    num_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    num_buckets = num_partitions * BUCKETS_PER_PARTITION
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).count()
    avg_count = F.sum("count") / num_buckets
    threshold = avg_count + F.greatest(
        avg_count * SKEW_EXCESS_RATIO, F.lit(SKEW_EXCESS_ROWS)
    )
    skewed_df = bucket_counts_df.filter(
        F.col("count") > bucket_counts_df.agg(threshold).scalar()
    )
    return bucket.isin([row["bucket"] for row in skewed_df.collect()])
