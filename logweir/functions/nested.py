"""Null-safe helpers for the map, array and string columns of log records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_counter(counters: Column | str, name: str) -> Column:
    """Look up a counter in a map, defaulting to 0 because servers omit zero-valued counters."""
    return F.zeroifnull(F.try_element_at(counters, F.lit(name)))


def join_array(array_col: Column | str, null_replacement: str | None = None) -> Column:
    """Join array elements with commas, returning '' for a null array.

    Null elements are skipped unless `null_replacement` is given.
    """
    column = F.col(array_col) if isinstance(array_col, str) else array_col
    return null_to_empty(
        F.array_join(column.cast("array<string>"), ",", null_replacement)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
