"""Exactly-once file ingestion from a landing directory, with a per-file processing log."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.utc import timestamp_literal
from logweir.operators.binding import ERROR, accepted, rejected
from logweir.plans.scratch import cached
from logweir.sources.folders import DropFolder
from logweir.storage import Journal, Storage
from logweir.streaming.consumer import start_consumer
from logweir.streaming.views import keep_tidy
from logweir.tables.loading import REJECTED_LINES
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table, append_to_tables
from logweir.tables.versions import TransactionId

# Target input size per batch. Each batch is parsed once and cached for its three writes.
LOAD_BYTES = 64 * 2**30

_WRITER_ID = "file queue"

# The start and end times cover reading and parsing the whole batch, not the individual file.
FILE_LOG = TableSpec(
    """file_path string, poll_no int, rows_processed bigint, rows_rejected bigint, status string,
    processing_start_time timestamp, processing_end_time timestamp""",
    order_by=("file_path",),
)


@dataclass(frozen=True)
class QueueTables:
    """The output tables stored under a queue's target location."""

    rows: Table
    log: Table
    rejects: Table | None


@dataclass(frozen=True)
class QueueRules:
    """File selection and parsing configuration for a queue.

    Attributes:
        pattern: the path pattern to ingest, where `*` matches any text.
        spec: the spec of the table that receives valid rows.
        parse: adds the table's columns and the ERROR column to the raw rows.
        ordered: ingest a file only if its path sorts after every path loaded by earlier polls.
            This needs only a high-water mark, but skips late-arriving files.
        quarantine: store rejected lines in a table instead of only counting them.
    """

    pattern: str
    spec: TableSpec
    parse: Callable[[DataFrame], DataFrame]
    ordered: bool = False
    quarantine: bool = True

    def matching(self, pattern: str) -> "QueueRules":
        """Return a copy of these rules with a different path pattern."""
        return replace(self, pattern=pattern)

    def tables(self, spark: SparkSession, target: str) -> QueueTables:
        """Return the queue's tables, creating any that do not exist."""

        def get_or_create_table(name: str, spec: TableSpec) -> Table:
            return Table.create(spark, f"{target}/{name}", spec, if_exists="keep")

        rejects = (
            get_or_create_table("rejects", REJECTED_LINES) if self.quarantine else None
        )
        return QueueTables(
            get_or_create_table("rows", self.spec),
            get_or_create_table("log", FILE_LOG),
            rejects,
        )


def _batch_paths_by_size(
    file_sizes: dict[str, int], batch_bytes: int
) -> list[list[str]]:
    """Split the sorted paths into batches of roughly `batch_bytes`."""
    paths = sorted(file_sizes)
    byte_offsets = dict(
        zip(paths, accumulate(map(file_sizes.get, paths), initial=0), strict=False)
    )
    return [
        list(batch)
        for _, batch in groupby(paths, lambda path: byte_offsets[path] // batch_bytes)
    ]


class FileQueue:
    """Polls a directory and loads new files in batches of roughly `batch_bytes`.

    New files are identified from the log table, so no file is loaded twice even if the checkpoint
    is lost. Each poll journals its batches before loading, so a restart resumes exactly those.
    """

    def __init__(
        self,
        rules: QueueRules,
        folder: DropFolder,
        target: str,
        batch_bytes: int = LOAD_BYTES,
    ):
        self.tables = rules.tables(folder.spark, target)
        self._rules = rules
        self._folder = folder
        self._load_bytes = batch_bytes
        self._polls = Journal(Storage(folder.spark), f"{target}/_polls")
        # Cache the previous listing so that a poll with no new files starts no Spark job.
        self._settled: set[str] = set()

    def start(
        self, checkpoint_dir: str, follow: bool = False, poll_no: int | None = None
    ) -> StreamingQuery:
        """Poll once, or on every streaming trigger if `follow` is set.

        Polls that find new files are numbered from 1 in the log, unless a scheduler sets `poll_no`.
        """
        rate_reader = self._folder.spark.readStream.format("rate-micro-batch")
        trigger_df = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        return start_consumer(
            trigger_df, lambda *_: self._poll(poll_no), checkpoint_dir, follow
        )

    def _poll(self, poll_no: int | None) -> None:
        if poll_count := self._polls.count():
            self._work_off(self._polls.read(poll_count))
        file_sizes = self._folder.list_files(self._rules.pattern)
        candidate_paths = sorted(file_sizes.keys() - self._settled)
        if new_file_sizes := {
            path: file_sizes[path] for path in self._admit(candidate_paths)
        }:
            poll = {
                "poll_no": poll_count + 1 if poll_no is None else poll_no,
                "first_load": self.tables.log.last_applied(_WRITER_ID) + 1,
                "loads": _batch_paths_by_size(new_file_sizes, self._load_bytes),
            }
            self._polls.add(poll)
            self._work_off(poll)
        self._settled = set(file_sizes)

    def _names(self, paths: list[str]) -> DataFrame:
        return self._folder.spark.createDataFrame(pa.table({"file_path": paths}))

    def _admit(self, paths: list[str]) -> list[str]:
        if not paths or not self.tables.log.folders:
            return paths
        loaded_df = self.tables.log.read().select("file_path")
        if self._rules.ordered:
            high_water_mark = loaded_df.agg(F.max("file_path")).first()[0]
            return [path for path in paths if path > high_water_mark]
        return (
            self._names(paths)
            .join(loaded_df, "file_path", "left_anti")
            .toArrow()[0]
            .to_pylist()
        )

    def _work_off(self, poll: dict) -> None:
        for sequence, paths in enumerate(poll["loads"], poll["first_load"]):
            if not self.tables.log.has_applied(
                txn_id := TransactionId(_WRITER_ID, sequence)
            ):
                self._load(paths, poll["poll_no"], txn_id)

    def _load(self, paths: list[str], poll_no: int, txn_id: TransactionId) -> None:
        tables = self.tables
        start_time = datetime.now(UTC)
        columns = list(
            dict.fromkeys(["file_path", *self._rules.spec.input_schema.names, ERROR])
        )
        if tables.rejects:
            columns.append(
                F.when(F.col(ERROR).isNotNull(), F.col("line_text")).alias("line_text")
            )
        with cached(
            self._rules.parse(self._folder.read(paths)).select(columns)
        ) as parsed_df:
            end_time = max(start_time, datetime.now(UTC))
            inserts = [(tables.rows, accepted(parsed_df))]
            if tables.rejects:
                inserts.append((tables.rejects, rejected(parsed_df)))
            log_df = _build_log_entries(
                self._names(paths), parsed_df, poll_no, start_time, end_time
            )
            append_to_tables([*inserts, (tables.log, log_df)], txn_id)
        for table in filter(None, (tables.rows, tables.rejects, tables.log)):
            keep_tidy(table)


def _build_log_entries(
    files_df: DataFrame,
    parsed_df: DataFrame,
    poll_no: int,
    start_time: datetime,
    end_time: datetime,
) -> DataFrame:
    """Build one log entry per file, including files with no rows."""
    validity_df = parsed_df.select("file_path", F.col(ERROR).isNull().alias("is_good"))
    grouped_by_file = validity_df.unionByName(
        files_df, allowMissingColumns=True
    ).groupBy("file_path")
    counts_df = grouped_by_file.agg(
        F.count_if("is_good").alias("rows_processed"),
        F.count_if(~F.col("is_good")).alias("rows_rejected"),
    )
    return counts_df.withColumns(
        {
            "poll_no": F.lit(poll_no),
            "status": F.when(F.col("rows_processed") > 0, "Processed").otherwise(
                "Failed"
            ),
            "processing_start_time": timestamp_literal(start_time),
            "processing_end_time": timestamp_literal(end_time),
        }
    )
