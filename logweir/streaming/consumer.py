"""Start and stop micro-batch consumers and manage their checkpoints."""

import json
import time
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.storage import Storage
from logweir.tables.versions import TransactionId

DEFAULT_TRIGGER_SECONDS = 10

# Polling interval for checking whether a paused stream can resume.
HOLD_SECONDS = 0.5

_START_PREFIX = "start-"


def _count_starts(storage: Storage, checkpoint_root: str) -> int:
    """Return how many times the stream has been started from the beginning."""
    start_numbers = (
        int(name.removeprefix(_START_PREFIX))
        for name in storage.find(checkpoint_root, f"{_START_PREFIX}*")
    )
    return max(start_numbers, default=1)


def _query_name(storage: Storage, checkpoint_root: str) -> str:
    return f"logweir {storage.qualify(checkpoint_root)}"


def _get_active_queries(spark: SparkSession, query_name: str) -> list[StreamingQuery]:
    return [
        query
        for query in spark.streams.active
        if query.name == query_name and query.isActive
    ]


def start_consumer(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, TransactionId], None],
    checkpoint_root: str,
    follow: bool = False,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
    hold: Callable[[], bool] | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` per micro-batch, resuming from `checkpoint_root`.

    The query stops after processing the available input or, with `follow`, keeps triggering every
    `trigger_seconds`. A batch that Spark replays after a failure has the same transaction ID, so
    tables that already committed it skip it. In follow mode, the next batch is delayed for as long
    as `hold` returns true.
    """
    storage = Storage(stream_df.sparkSession)
    checkpoint = (
        f"{checkpoint_root}/{_START_PREFIX}{_count_starts(storage, checkpoint_root)}"
    )
    query_name = _query_name(storage, checkpoint_root)

    @cache
    def get_stream_id() -> str:
        return json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(batch_df, TransactionId(get_stream_id(), batch_id))
        while (
            follow
            and hold
            and _get_active_queries(stream_df.sparkSession, query_name)
            and hold()
        ):
            time.sleep(HOLD_SECONDS)

    trigger_options = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if follow
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )


def stop_consumer(spark: SparkSession, checkpoint_root: str) -> None:
    """Stop this session's active query for `checkpoint_root`, if any."""
    for query in _get_active_queries(
        spark, _query_name(Storage(spark), checkpoint_root)
    ):
        query.stop()


def reset_consumer(spark: SparkSession, checkpoint_root: str) -> None:
    """Create a new checkpoint directory so that the next consumer starts from the beginning."""
    storage = Storage(spark)
    storage.make_folder(
        f"{checkpoint_root}/{_START_PREFIX}{_count_starts(storage, checkpoint_root) + 1}"
    )
