"""Strict parsers for the date and timestamp formats used by feeds. Invalid input becomes null.

Each format is validated with a regex, rewritten as ISO 8601 with an explicit time zone and then
cast. This rejects nonexistent dates and is independent of the session time zone.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# The years 1970 to 2105, which fit in an unsigned 32-bit Unix timestamp.
_YEAR = r"(?:19[7-9]\d|20\d\d|210[0-5])"
_MONTH_NAME = "|".join(MONTHS)
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _month_number(month_name: Column) -> Column:
    lowercase_name = F.translate(month_name, ascii_uppercase, ascii_lowercase)
    return F.find_in_set(lowercase_name, F.lit(",".join(MONTHS).lower())).cast("string")


def _iso_from_named_month(text: Column) -> Column:
    """Convert a leading '07 May 2024' or '07/May/2024' to '2024-5-07'."""
    return F.concat_ws(
        "-", text.substr(8, 4), _month_number(text.substr(4, 3)), text.substr(1, 2)
    )


def _iso_from_year_last(text: Column, month_first: bool) -> Column:
    """Convert a leading 'MM/dd/yyyy' or 'dd/MM/yyyy' to an ISO date string."""
    first = text.substr(1, 2)
    second = text.substr(4, 2)
    month, day = (first, second) if month_first else (second, first)
    return F.concat_ws("-", text.substr(7, 4), month, day)


def parse_utc_time(text: Column) -> Column:
    """Parse the exact format 'yyyy-MM-dd HH:mm:ss' as a UTC timestamp."""
    matches_format = _full_match(text, rf"{_YEAR}-\d\d-\d\d {_HOUR_MINUTE}{_SECOND}")
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_us_date(text: Column) -> Column:
    """Parse a date from 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm' or 'MM/dd/yyyy'."""
    return (
        F.when(
            _full_match(text, rf"{_YEAR}-\d\d-\d\d(?: {_HOUR_MINUTE})?"),
            text.substr(1, 10),
        )
        .when(
            _full_match(text, rf"\d\d/\d\d/{_YEAR}"),
            _iso_from_year_last(text, month_first=True),
        )
        .try_cast("date")
    )


def parse_access_log_time(text: Column) -> Column:
    """A web server's '07/May/2024:13:05:09 +0530'."""
    matches_format = _full_match(
        text,
        rf"\d\d/(?:{_MONTH_NAME})/(?!0000)\d{{4}}:{_HOUR_MINUTE}{_SECOND} [+-]\d{{4}}",
    )
    iso = F.concat(
        _iso_from_named_month(text), F.lit(" "), text.substr(13, 8), text.substr(22, 5)
    )
    return F.when(matches_format, iso.try_cast("timestamp"))


def parse_mixed_time(text: Column, month_first: bool) -> Column:
    """Parse a timestamp in any of several common formats.

    The date is 'yyyy-MM-dd', 'yyyy/MM/dd', 'dd MMM yyyy' or 'dd/MM/yyyy' ('MM/dd/yyyy' if
    `month_first` is set). It may be followed by a space or 'T' and 'HH:mm[:ss]', and then by 'Z'
    or an offset such as '+02:00'. The time defaults to midnight and the time zone to UTC.
    """
    time_regex = rf"(?:[ T]{_HOUR_MINUTE}(?:{_SECOND})?(?:Z|[+-]\d\d:\d\d)?)?"
    iso_date = (
        F.when(
            _full_match(text, rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d{time_regex}"),
            F.translate(text.substr(1, 10), "/", "-"),
        )
        .when(
            _full_match(text, rf"\d\d/\d\d/{_YEAR}{time_regex}"),
            _iso_from_year_last(text, month_first),
        )
        .when(
            _full_match(text, rf"\d\d (?i:{_MONTH_NAME}) {_YEAR}{time_regex}"),
            _iso_from_named_month(text),
        )
    )
    time = F.regexp_extract(text, r"\d\d:\d\d(?::\d\d)?", 0)
    padded_time = F.overlay(F.lit("00:00:00"), time, 1)
    zone = F.coalesce(F.regexp_substr(text, F.lit(r"[+-]\d\d:\d\d\z")), F.lit("Z"))
    return F.concat(iso_date, F.lit(" "), padded_time, zone).try_cast("timestamp")
