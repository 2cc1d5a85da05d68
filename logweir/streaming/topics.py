"""Exactly-once topic ingestion that handles redelivered and late messages.

Spark's `dropDuplicates` would keep one state row per message indefinitely, and a watermark would
drop late messages. Instead, a table tracks loaded offsets in bitmaps, using one bit per offset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.topics import MESSAGE_POSITION_COLUMNS
from logweir.streaming.consumer import start_consumer
from logweir.streaming.views import View, update_views
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId

LOADED_POSITIONS = TableSpec(
    "topic string, partition_no int, word_no bigint, loaded bigint, last_produced_at timestamp",
    order_by=("last_produced_at",),
)

_BITMAP_WORD_KEY = ["topic", "partition_no", "word_no"]
_OFFSET_BIT = "shiftleft(1L, int(msg_offset & 63))"


def _with_bitmap_word(messages: DataFrame) -> DataFrame:
    return messages.withColumn("word_no", F.shiftright("msg_offset", 6))


def _to_offset_bitmaps(messages: DataFrame) -> DataFrame:
    grouped_by_word = _with_bitmap_word(messages).groupBy(_BITMAP_WORD_KEY)
    return grouped_by_word.agg(
        F.bit_or(F.expr(_OFFSET_BIT)).alias("loaded"),
        F.max("produced_at").alias("last_produced_at"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by position. Redeliveries are exact copies, so they are combined map-side."""
    return messages.select(
        *MESSAGE_POSITION_COLUMNS, "produced_at", "msg_value"
    ).distinct()


def filter_new_messages(batch_df: DataFrame, offsets_table: Table) -> DataFrame:
    """Return the distinct messages in a batch that no earlier batch has loaded."""
    messages = deduplicate_messages(batch_df)
    if not offsets_table.folders:
        return messages
    # Redeliveries keep the original timestamp, so older data can be skipped using column statistics.
    min_micros = batch_df.agg(F.min(F.unix_micros("produced_at"))).first()[0]
    min_produced_at = F.timestamp_micros(F.lit(min_micros).cast("bigint"))
    recent_df = offsets_table.read().filter(
        F.col("last_produced_at") >= min_produced_at
    )
    bitmaps_df = recent_df.groupBy(_BITMAP_WORD_KEY).agg(
        F.bit_or("loaded").alias("loaded")
    )
    joined_df = _with_bitmap_word(messages).join(bitmaps_df, _BITMAP_WORD_KEY, "left")
    is_new = F.zeroifnull("loaded").bitwiseAND(F.expr(_OFFSET_BIT)) == 0
    return joined_df.filter(is_new).select(messages.columns)


def start_topic_load(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    views: Sequence[View],
    offsets_table: Table,
    checkpoint_dir: str,
    follow: bool = False,
) -> StreamingQuery:
    """Decode new messages once and update the views. `offsets_table` is a LOADED_POSITIONS table."""
    # Commit offsets last so that a retried batch identifies the same messages as new.
    output_views = [*views, View(offsets_table, _to_offset_bitmaps)]

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if not offsets_table.has_applied(txn_id):
            update_views(
                decode(filter_new_messages(batch_df, offsets_table)),
                output_views,
                txn_id,
            )

    return start_consumer(
        messages.drop("msg_key"), process_batch, checkpoint_dir, follow
    )
