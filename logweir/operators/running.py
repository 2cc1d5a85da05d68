"""Running aggregates that avoid sorting all of a key's rows in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.arithmetic import int_div
from logweir.plans.sizing import materialize_if_large


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block_width: int,
    agg_fn: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add the aggregate of each of `values` over the key's preceding rows; null for the first row.

    `order` must be an integer column that is unique within a key, and `agg_fn` must be able to
    merge its own partial results, like `sum` or `max`. The `order` range is split into blocks of
    `block_width` that are processed in parallel. Each block starts with an extra prefix row that
    holds the aggregate of all preceding blocks.
    """

    def aggregate_preceding(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: agg_fn(name).over(preceding_window) for name in values}
        )

    rows = materialize_if_large(rows, "running-input")
    with_block = rows.withColumns(
        {"_block": int_div(F.col(order), block_width), **values}
    )
    block_aggs = with_block.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name in values)
    )
    prefix_rows = aggregate_preceding(
        block_aggs, Window.partitionBy(*keys).orderBy("_block")
    )
    combined = with_block.unionByName(prefix_rows, allowMissingColumns=True)
    block_window = Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first(order))
    return (
        aggregate_preceding(combined, block_window)
        .filter(F.col(order).isNotNull())
        .drop("_block")
    )
