"""Delete rows that are past their retention period."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from logweir.functions.utc import to_utc
from logweir.maintenance.mutations import apply_mutations
from logweir.tables.table import Table


def expire(
    table: Table,
    column: str,
    retention: timedelta,
    as_of: datetime,
    grace: timedelta = timedelta(0),
) -> None:
    """Delete rows where `column` plus `retention` is at or before `as_of`.

    Dates are treated as midnight UTC, and nulls never expire. If the table is partitioned by that
    date column, whole partitions are dropped without reading data. Otherwise, only folders with
    expired rows are rewritten. Files written by this run are deleted if they have been
    unreferenced for at least `grace`; `Table.unused_folders` lists what remains.
    """
    apply_mutations(table)
    cutoff = to_utc(as_of) - retention
    is_date = isinstance(table.spec.schema[column].dataType, DateType)
    if is_date and column == table.spec.partition_by:
        expired_days = (
            day
            for day in table.partitions
            if day and date.fromisoformat(day) <= cutoff.date()
        )
        table.commit(drop=table.partition_folders(expired_days))
    else:
        is_expired = F.col(column) <= F.lit(cutoff.date() if is_date else cutoff)
        is_retained = ~is_expired | F.col(column).isNull()
        table.rewrite(
            table.folders_with(is_expired, table.folders),
            lambda df: df.filter(is_retained),
        )
    table.purge(grace.total_seconds())
