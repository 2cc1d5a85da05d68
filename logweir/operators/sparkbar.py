"""Render single-line text bar charts (sparklines) per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.arithmetic import int_div, to_wide_decimal

# Bar heights from lowest to highest, U+2581 to U+2588.
BARS = "▁▂▃▄▅▆▇█"


def _peak_cell(metric: str) -> Column:
    """Return the cell with the highest mean. Means are compared as fractions, so ties are exact."""

    def max_by_mean(peak: Column, cell: Column) -> Column:
        return F.when(
            cell[metric] * peak["points"] > peak[metric] * cell["points"], cell
        ).otherwise(peak)

    return F.aggregate("cells", F.col("cells")[0], max_by_mean)


def _render_sparkbar(metric: str) -> Column:
    peak = F.col(metric)

    def render_bar(position: Column) -> Column:
        cell = F.try_element_at("cell_at", position)
        height = int_div(
            cell[metric] * peak["points"] * (len(BARS) - 1),
            peak[metric] * cell["points"],
        )
        bar_char = F.substring(F.lit(BARS), height.cast("int") + 1, 1)
        return F.when(cell[metric] > 0, bar_char).otherwise(" ")

    positions = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1)
    return F.array_join(F.transform(positions, render_bar), "")


def sparkbars(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    metrics: Mapping[str, str],
    width: int,
) -> DataFrame:
    """Render one chart per group and metric. `metrics` maps output names to integer columns.

    Each group's range of the integer column `x` is split into at most `width` buckets. A bar shows
    its bucket's mean relative to the highest mean. Empty or non-positive buckets are blank.
    `points` should be pre-aggregated to one row per group and `x`.
    """
    window = Window.partitionBy(*keys)
    with_bounds = points.withColumns(
        {"start": F.min(x).over(window), "end": F.max(x).over(window)}
    )
    span = F.col("end") - F.col("start") + 1
    length = F.least(span, F.lit(width))
    position = int_div(to_wide_decimal(F.col(x) - F.col("start")) * length, span)
    cells = with_bounds.groupBy(
        *keys, length.alias("length"), position.alias("position")
    ).agg(
        F.count("*").alias("points"),
        *(
            F.sum(to_wide_decimal(F.col(column))).alias(metric)
            for metric, column in metrics.items()
        ),
    )
    charts = cells.groupBy(*keys, "length").agg(
        F.collect_list(F.struct("position", "points", *metrics)).alias("cells")
    )
    with_peaks = charts.withColumns(
        {
            "cell_at": F.map_from_arrays("cells.position", "cells"),
            **{metric: _peak_cell(metric) for metric in metrics},
        }
    )
    return with_peaks.select(
        *keys, *(_render_sparkbar(metric).alias(metric) for metric in metrics)
    )
