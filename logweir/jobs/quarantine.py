"""Reprocess quarantined stock trade lines after applying regex corrections."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.jobs.file_drops import parse_trades
from logweir.operators.binding import ERROR, accepted, rejected
from logweir.plans.scratch import materialize
from logweir.storage import Journal, Storage
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table, append_to_tables
from logweir.tables.versions import FileGroup, TransactionId

NUMBERED_TRADES = TableSpec(
    "file_path string, line_no bigint, trade_time timestamp, volume int",
    order_by=("trade_time",),
)

NUMBERED_REJECTS = TableSpec(
    f"file_path string, line_no bigint, line_text string, {ERROR} string",
    order_by=("file_path", "line_no"),
    spread=WriteDistribution.BY_SIZE,
)

# Accept semicolon delimiters and ISO 8601 timestamps with a T separator and a trailing Z.
LENIENT_CORRECTIONS = (";=>,", r'\A( *"?\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)Z?=>$1 $2')


def load_numbered_trades(lines: DataFrame, table: Table, quarantine: Table) -> None:
    """Append valid lines to a NUMBERED_TRADES table and the rest to a NUMBERED_REJECTS table."""
    parsed = materialize(parse_trades(lines), "trades")
    append_to_tables([(table, accepted(parsed)), (quarantine, rejected(parsed))])


def _apply_correction(text: Column, correction: str) -> Column:
    pattern, replacement = correction.rsplit("=>", 1)
    return F.regexp_replace(text, pattern, replacement)


def recover_trades(
    table: Table, quarantine: Table, rule: Sequence[str] = LENIENT_CORRECTIONS
) -> None:
    """Move quarantined lines that parse after the 'REGEX=>REPLACEMENT' corrections into `table`.

    Source files are not re-read, and lines that remain quarantined keep their raw text. Both
    commits are recorded in a write-ahead journal, so an interrupted recovery is completed before
    the next one starts.
    """
    journal = Journal(Storage(table.spark), f"{quarantine.location}/_recoveries")

    def commit_recovery(entry_id: int) -> None:
        txn_id = TransactionId(f"recovery from {quarantine.location}", entry_id)
        recovered, remaining, retried = (
            [FileGroup(*x) for x in groups] for groups in journal.read(entry_id)
        )
        if not quarantine.has_applied(txn_id):
            if not table.has_applied(txn_id):
                table.commit(add=recovered, ticket=txn_id)
            quarantine.commit(add=remaining, drop=retried, ticket=txn_id)

    if last_entry_id := journal.count():
        commit_recovery(last_entry_id)
    retried = quarantine.folders
    lines = (
        quarantine.read(folders=retried)
        .drop(ERROR)
        .withColumn("raw", F.col("line_text"))
    )
    parsed = parse_trades(
        lines.withColumn("line_text", reduce(_apply_correction, rule, F.col("raw")))
    )
    if recovered := table.stage(accepted(parsed)):
        remaining = quarantine.stage(
            rejected(parsed).withColumn("line_text", F.col("raw"))
        )
        commit_recovery(journal.add([recovered, remaining, retried]))
