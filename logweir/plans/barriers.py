"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions Spark will not inline into downstream filters.

    Predicate pushdown inlines a column's definition wherever a filter references it, which would
    run a parser several times per row. A single-row generator blocks that pushdown.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))
