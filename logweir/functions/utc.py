"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, which Spark can push down to the scan."""
    return F.lit(to_utc(dt))


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def utc_date_sql(column: str) -> str:
    """Return the SQL for the UTC date of a timestamp column, as stored in table definitions."""
    return f"date_from_unix_date(int(floor(unix_seconds(`{column}`) / {DAY})))"


def month_key_sql(column: str) -> str:
    """Return the SQL for the UTC month of a timestamp column as a yyyyMM integer."""
    date_sql = utc_date_sql(column)
    return f"year({date_sql}) * 100 + month({date_sql})"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(column))


def utc_month_start(column: str) -> Column:
    """Return the first day of the UTC month of a timestamp column."""
    return F.trunc(utc_date(column), "month")
