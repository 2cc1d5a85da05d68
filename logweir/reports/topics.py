"""Delivery completeness reports for message broker topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.running import aggregate_preceding_rows

_OFFSETS_PER_BLOCK = 2**16


def delivery_gaps(messages: DataFrame) -> DataFrame:
    """Count redelivered messages and missing offsets per topic partition."""
    partition_keys = ["topic", "partition_no"]
    offset_counts = messages.groupBy(*partition_keys, "msg_offset").count()
    with_previous = aggregate_preceding_rows(
        offset_counts,
        partition_keys,
        "msg_offset",
        _OFFSETS_PER_BLOCK,
        F.max,
        previous=F.col("msg_offset"),
    )
    gap_size = F.zeroifnull(F.col("msg_offset") - F.col("previous") - 1)
    return with_previous.groupBy(partition_keys).agg(
        F.count("*").alias("message_count"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(gap_size > 0).alias("gap_count"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )
