"""Approximate distinct counts using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog buckets: at most 16 KiB per sketch and a standard error of 0.8%.
LOG2_BUCKETS = 14


def distinct_count_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LOG2_BUCKETS)


def merged_distinct_count(sketches: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def approx_distinct_count(value: Column) -> Column:
    """Estimate the distinct count directly from raw values."""
    return F.hll_sketch_estimate(distinct_count_sketch(value))
