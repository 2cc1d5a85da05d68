"""Buffer, count and upsert a high-volume stream of single-row page hit inserts."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.utc import MINUTE, floor_timestamp
from logweir.operators.reducers import LatestRecordReducer, TotalsReducer
from logweir.sources import schemas
from logweir.sources.feeds import UNLIMITED_BATCH_BYTES, read_parquet_stream
from logweir.storage import Storage
from logweir.streaming.consumer import HOLD_SECONDS, start_consumer
from logweir.streaming.counts import EMIT_INTERVAL_SECONDS, running_count_view
from logweir.streaming.inserts import stream_inserts, start_table_views
from logweir.streaming.upserts import start_upserts
from logweir.streaming.views import View, update_views
from logweir.tables.keyed import KeyedTable
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId

_HIT_SCHEMA = "insert_seq bigint, page_id bigint, url string, visits bigint, inserted_at timestamp"

HITS_BY_TIME = TableSpec(
    _HIT_SCHEMA, order_by=("inserted_at",), spread=WriteDistribution.BY_SIZE
)

HITS_BY_PAGE = TableSpec(
    "page_id bigint, insert_seq bigint, url string, visits bigint, inserted_at timestamp",
    order_by=("page_id",),
)

INSERT_RATE = TableSpec(
    "minute_start timestamp, row_total bigint, first_seq bigint, last_seq bigint",
    order_by=("minute_start",),
)
MINUTE_TOTALS = TotalsReducer(
    ("minute_start",), ("row_total",), ("first_seq",), ("last_seq",)
)

# Order by sequence number: `inserted_at` is unreliable because of ties and producer clock skew.
LATEST_INSERT = LatestRecordReducer(
    ("page_id",), ("insert_seq",), ("url", "visits", "inserted_at")
)
LATEST_PAGE_TOTAL = LatestRecordReducer(
    ("page_id",), ("insert_seq",), ("url", "visits"), count_as="version_count"
)


def replacing_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create a merge-on-read table: append to upsert, and read the latest row per page."""
    return KeyedTable(
        Table.create(spark, target, HITS_BY_PAGE, if_exists="keep"), LATEST_INSERT
    )


def page_totals_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of current totals and version counts per page."""
    schema = "page_id bigint, insert_seq bigint, url string, visits bigint, version_count bigint"
    return KeyedTable.by_key_range(spark, target, schema, LATEST_PAGE_TOTAL)


def upsert_hits(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Maintain the latest row per page from out-of-order upserts."""
    hits = read_parquet_stream(spark, source, schemas.PAGE_HITS, UNLIMITED_BATCH_BYTES)
    return start_upserts(hits, page_totals_table(spark, target), progress, follow)


class _FlushBuffer:
    """Track pending bytes and elapsed time since the last write began against flush thresholds."""

    def __init__(
        self, storage: Storage, source: str, max_seconds: float, max_bytes: int
    ):
        self._storage, self._source = storage, source
        self._max_seconds = max_seconds
        self._max_bytes = max_bytes
        self._taken, self._due_at = set(), 0.0

    def reset(self) -> None:
        self._due_at = time.monotonic() + self._max_seconds
        self._taken = set(self._storage.list_files(self._source))

    def has_room(self) -> bool:
        files = self._storage.list_files(self._source).items()
        pending_bytes = sum(size for path, size in files if path not in self._taken)
        return (
            pending_bytes < self._max_bytes
            and time.monotonic() + HOLD_SECONDS < self._due_at
        )


def buffer_hits(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    follow: bool = False,
    flush_seconds: float = 10,
    flush_bytes: int = 16 * 2**30,
) -> StreamingQuery:
    """Batch small inserts into a few large files, sorted by time.

    Pending data is flushed within `flush_seconds`, or earlier if it reaches `flush_bytes`.
    Without `follow`, the backlog is written in batches of `flush_bytes`.
    """
    hits = read_parquet_stream(
        spark,
        source,
        schemas.PAGE_HITS,
        UNLIMITED_BATCH_BYTES if follow else flush_bytes,
    )
    table = Table.create(spark, target, HITS_BY_TIME, if_exists="keep")
    buffer = _FlushBuffer(Storage(spark), source, flush_seconds, flush_bytes)

    def flush(batch_df: DataFrame, txn_id: TransactionId) -> None:
        buffer.reset()
        update_views(batch_df, [View(table)], txn_id)

    return start_consumer(
        hits, flush, progress, follow, HOLD_SECONDS, hold=buffer.has_room
    )


def count_live(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    follow: bool = False,
    every_seconds: float = EMIT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Periodically append the running row count of a table or Parquet directory to `target`.

    For a table source, each committed insert is counted exactly once, regardless of concurrent
    compaction. The count never decreases, and no column data is read.
    """
    count_view = running_count_view(spark, target)

    def emit_count(batch_df: DataFrame, txn_id: TransactionId) -> None:
        update_views(batch_df, [count_view], txn_id)

    if table := Table.find(spark, source):
        return stream_inserts(table, emit_count, progress, follow, every_seconds)
    hits = read_parquet_stream(spark, source, schemas.PAGE_HITS)
    return start_consumer(hits, emit_count, progress, follow, every_seconds)


def insert_rate_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of inserted row counts and min/max sequence numbers per minute."""
    return KeyedTable(
        Table.create(spark, target, INSERT_RATE, if_exists="keep"), MINUTE_TOTALS
    )


def _select_minute_metrics(hits: DataFrame) -> DataFrame:
    return hits.select(
        floor_timestamp("inserted_at", MINUTE).alias("minute_start"),
        F.lit(1).alias("row_total"),
        F.col("insert_seq").alias("first_seq"),
        F.col("insert_seq").alias("last_seq"),
    )


def track_insert_pace(
    hits: Table, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Track the per-minute insert rate of a hits table while it is loaded and compacted."""
    rate_view = View(
        insert_rate_table(hits.spark, target).table,
        _select_minute_metrics,
        MINUTE_TOTALS,
    )
    return start_table_views(hits, [rate_view], progress, follow)
