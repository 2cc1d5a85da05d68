"""Stream a table's inserts, so that views can be updated while another job loads the table.

Streaming from the data directory would pick up uncommitted writes and re-read every row after a
compaction. Instead, the stream reads the version files, which list the inserted file groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.feeds import file_stream_reader
from logweir.storage import escape_glob
from logweir.streaming.consumer import DEFAULT_TRIGGER_SECONDS, start_consumer
from logweir.streaming.views import View, update_views
from logweir.tables.table import Table
from logweir.tables.versions import VERSIONS_DIR, FileGroup, TransactionId

VERSIONS_PER_BATCH = 100

_VERSION_FILE_SCHEMA = """
    inserted array<struct<path: string, volume: string, file_total: bigint, size_bytes: bigint>>"""


def stream_inserts(
    table: Table,
    process_inserts: Callable[[DataFrame, TransactionId], None],
    checkpoint_dir: str,
    follow: bool = False,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Pass every row inserted into a table to `process_inserts`, starting from the first insert.

    Rewrites and deletes are not emitted. An insert's files must not be cleaned up before the
    stream has processed them.
    """
    reader = file_stream_reader(table.spark).option(
        "maxFilesPerTrigger", VERSIONS_PER_BATCH
    )
    versions_df = reader.json(
        f"{escape_glob(table.location)}/{VERSIONS_DIR}/*.json", _VERSION_FILE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        inserted_groups = [
            FileGroup(*row) for row in batch_df.select(F.inline("inserted")).collect()
        ]
        process_inserts(table.read(folders=inserted_groups), txn_id)

    return start_consumer(
        versions_df, process_batch, checkpoint_dir, follow, trigger_seconds
    )


def start_table_views(
    table: Table, views: Sequence[View], checkpoint_dir: str, follow: bool = False
) -> StreamingQuery:
    """Start a query that updates the views from a table's inserts."""

    def process_inserts(df: DataFrame, txn_id: TransactionId) -> None:
        update_views(df, views, txn_id)

    return stream_inserts(table, process_inserts, checkpoint_dir, follow)
