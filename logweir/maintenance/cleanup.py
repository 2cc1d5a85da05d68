"""Reclaim storage from obsolete files left by compaction, retention and tiering."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from logweir.tables.table import Table

log = logging.getLogger(__name__)


class CleanupResult(NamedTuple):
    """The bytes freed by a cleanup and the unreferenced folders that still contain files."""

    freed_bytes: int
    left_over: list[str]


def reclaim_space(
    spark: SparkSession, location: str, grace_period: timedelta
) -> CleanupResult:
    """Delete data files written by this run and unreferenced for at least `grace_period`.

    Covers all tiers, regardless of which job in the run wrote or replaced the files. Choose a grace
    period longer than the longest-running read. Active files and files added externally to the
    table's folders are kept, so an interrupted cleanup leaves the table intact and is safe to retry.

    Data from earlier runs is never deleted, only reported in `left_over` for the storage owner.
    """
    table = Table.open(spark, location)
    result = CleanupResult(
        table.purge(grace_period.total_seconds()), table.unused_folders()
    )
    log.info(
        "%s: %d bytes freed, %d unused folders left",
        table.location,
        result.freed_bytes,
        len(result.left_over),
    )
    return result
