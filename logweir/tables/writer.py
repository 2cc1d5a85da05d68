"""Sorted, partitioned and compressed Parquet writer shared by all tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from logweir.plans.ranges import partition_evenly
from logweir.plans.settings import prunable_timestamps
from logweir.plans.sizing import scale_shuffle_partitions
from logweir.tables.spec import WriteDistribution


def _distribute(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    spread: WriteDistribution,
    tasks: int | None,
) -> DataFrame:
    if spread is WriteDistribution.AS_IS:
        return df
    if tasks or (order_by and spread is not WriteDistribution.BY_SIZE):
        return partition_evenly(df, *partition_by, *order_by, count=tasks)
    return df.hint("rebalance", *partition_by)


def write_sorted(
    df: DataFrame,
    location: str,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    spread: WriteDistribution = WriteDistribution.BY_SIZE,
    codec: str = "zstd",
    static_partitions: Mapping[str, Column] | None = None,
    tasks: int | None = None,
) -> None:
    """Write `df` to a location that does not exist yet, sorting each file by `order_by`.

    `static_partitions` are partition columns above `partition_by` that are constant within a task.
    `tasks` sets the number of range partitions, for when the data size is known in advance.
    """
    static_cols = dict(static_partitions or {})
    output_df = _distribute(df, partition_by, order_by, spread, tasks).withColumns(
        static_cols
    )
    if order_by:
        sort_prefix = (
            static_cols if spread is WriteDistribution.FOLDER_PER_RANGE else ()
        )
        output_df = output_df.sortWithinPartitions(
            *sort_prefix, *partition_by, *order_by
        )
    with prunable_timestamps(df.sparkSession), scale_shuffle_partitions(df):
        output_df.write.parquet(
            location, partitionBy=[*static_cols, *partition_by], compression=codec
        )
