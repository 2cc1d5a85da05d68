"""Shared query log predicates and expressions. Each query logs a start row and an end row."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.nested import get_counter
from logweir.functions.utc import HOUR, to_utc, timestamp_literal, floor_timestamp

# Service accounts for internal tooling, whose queries do not reflect user load.
MONITORING_ACCOUNT = "monitoring-internal"
SERVICE_ACCOUNTS = (MONITORING_ACCOUNT, "operator-internal")

# Deduplication key for log rows.
ROW_KEY = ("query_id", "host", "log_type", "event_time_microseconds")

# Profile counters for the bytes a query read from the disk cache and from object storage.
BYTES_FROM_CACHE = "CachedReadBufferReadFromCacheBytes"
BYTES_FROM_STORAGE = "CachedReadBufferReadFromSourceBytes"


def is_terminal_event() -> Column:
    """Match rows that end a run, whether it finished or failed."""
    return F.col("log_type") != "QueryStart"


def is_finished() -> Column:
    return F.col("log_type") == "QueryFinish"


def is_finished_select() -> Column:
    return is_finished() & (F.col("query_kind") == "Select")


def is_failure() -> Column:
    """Match rows with non-empty exception text, regardless of log type or exception code."""
    return F.col("exception_text") != ""


def hour_start() -> Column:
    return floor_timestamp("event_time", HOUR).alias("hour_start")


def profile_counter(name: str) -> Column:
    return get_counter("profile_events", name)


def timestamp_before(as_of: datetime, lookback: timedelta) -> Column:
    """Return a timestamp literal for `as_of` minus `lookback`."""
    return timestamp_literal(to_utc(as_of) - lookback)
