"""Bucketing helpers for locality-sensitive hashing (LSH)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import run_offsets
from logweir.llm.frames import checkpoint_step


def required_table_count(collision_probability: float, miss_rate: float) -> int:
    """Return how many independent hash tables keep the false negative rate within `miss_rate`."""
    if collision_probability >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))


def find_shared_buckets(df: DataFrame) -> DataFrame:
    """Explode `id` and `buckets` into rows of `bucket`, `id`, `table_no` and bucket `size`.

    Most rows land in singleton buckets, and similar rows collide in many tables, so singletons and
    buckets with the same members as one in an earlier table are dropped. This shuffles only ids and
    bucket keys, and hot buckets are partially aggregated before the shuffle.
    """
    members = df.select("id", F.posexplode("buckets").alias("table_no", "bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("id")).alias("members"),
        F.min("table_no").alias("table_no"),
    )
    by_membership = bucket_stats.filter("size > 1").groupBy("size", "members")
    distinct_buckets = by_membership.agg(
        F.min_by("bucket", "table_no").alias("bucket")
    ).drop("members")
    return members.join(
        checkpoint_step(distinct_buckets, "buckets").hint("shuffle_hash"), "bucket"
    )


def sort_by_tile(table: pa.Table, then_by: str) -> tuple[pa.Table, np.ndarray]:
    """Sort by `bucket`, `tile` and the `then_by` column, returning the table and tile offsets."""
    table = table.sort_by([(name, "ascending") for name in ("bucket", "tile", then_by)])
    boundaries = (run_offsets(table[name].to_numpy()) for name in ("bucket", "tile"))
    return table, np.union1d(*boundaries)
