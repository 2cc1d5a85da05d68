"""Skew-resistant range partitioning and sorting.

Range partitioning cannot split equal keys, so a hot key needs a tie-breaker (salt) to span several
tasks. The tie-breaker hashes a row's values with its input partition ID. This can separate even
identical rows and, unlike a random salt, is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

_TIE_BREAKER = "_tie_breaker"


def _with_tie_breaker(df: DataFrame) -> DataFrame:
    scalar_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return df.withColumn(
        _TIE_BREAKER, F.xxhash64(F.spark_partition_id(), *scalar_columns)
    )


def partition_evenly(
    df: DataFrame, *keys: Column | str, count: int | None = None
) -> DataFrame:
    """Repartition by range, splitting hot keys. Without `count`, Spark sizes the partitions."""
    args = [count, *keys] if count else keys
    return (
        _with_tie_breaker(df).repartitionByRange(*args, _TIE_BREAKER).drop(_TIE_BREAKER)
    )


def sort_evenly(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort rows, splitting hot keys across partitions. The order of ties is unspecified."""
    return _with_tie_breaker(df).orderBy(*sort_keys, _TIE_BREAKER).drop(_TIE_BREAKER)
