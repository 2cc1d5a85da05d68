"""Size estimates that determine broadcast eligibility and the shuffle partition count of writes."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from logweir.plans.scratch import materialize
from logweir.plans.settings import session_setting

# Maximum uncompressed size of a broadcast, as a multiple of the session's broadcast threshold,
# which Spark applies to compressed file sizes.
UNCOMPRESSED_SIZE_FACTOR = 4

# Estimates within this fraction of the threshold leave enough headroom to skip measuring the data.
_NEGLIGIBLE_SIZE_RATIO = 1 / 32

# Spark samples at most a million keys to compute range boundaries, too few for more partitions.
_MAX_SHUFFLE_PARTITIONS = 200_000

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def _estimate_and_threshold(df: DataFrame) -> tuple[int, int]:
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(estimate), sql_conf.autoBroadcastJoinThreshold()


def _is_negligible(df: DataFrame) -> bool:
    estimate, threshold = _estimate_and_threshold(df)
    return estimate <= threshold * _NEGLIGIBLE_SIZE_RATIO


def _uncompressed_bytes(df: DataFrame) -> int:
    variable_lengths = (
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    return df.agg(F.zeroifnull(F.sum(sum(variable_lengths, fixed_bytes)))).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    The optimizer's estimate must be within the session's broadcast threshold. A few megabytes of
    Parquet can hold ten million rows, so the uncompressed size is also checked unless the estimate
    is negligible.
    """
    estimate, threshold = _estimate_and_threshold(df)
    if estimate > threshold:
        return False
    return (
        _is_negligible(df)
        or _uncompressed_bytes(df) <= threshold * UNCOMPRESSED_SIZE_FACTOR
    )


def materialize_if_large(agg_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of a large table before it is reused or joined back to that table.

    Spark would otherwise recompute it for each use. It also estimates an aggregate's size from its
    input, so it would shuffle the large side of a join before finding that the aggregate is small.
    """
    return agg_df if _is_negligible(agg_df) else materialize(agg_df, label)


def _source_bytes(df: DataFrame, unknown_threshold: int) -> int:
    """Sum the source sizes of `df`, skipping unknown sizes (`unknown_threshold` or above)."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < unknown_threshold)


def scale_shuffle_partitions(*input_dfs: DataFrame) -> AbstractContextManager[None]:
    """Raise the initial shuffle partition count to the largest input's scan task count, if higher.

    Adaptive execution coalesces range partitions but never splits them, so a large write would
    otherwise produce as few files as a small one. If few input rows remain, their partitions are
    coalesced. Concurrent writes must be started inside the same `with` block.
    """
    spark = input_dfs[0].sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    # A projection scales down Spark's default for an unknown size, but not below this threshold.
    unknown_threshold = sql_conf.defaultSizeInBytes() // 1024
    max_bytes = max(_source_bytes(df, unknown_threshold) for df in input_dfs)
    num_partitions = min(
        max_bytes // sql_conf.filesMaxPartitionBytes(), _MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions <= sql_conf.numShufflePartitions():
        return nullcontext()
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return session_setting(spark, key, str(num_partitions))
