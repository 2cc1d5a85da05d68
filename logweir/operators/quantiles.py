"""Exact integer quantiles, computed without collecting a group's values in a single task.

Spark's `percentile` keeps every distinct value of a group in one task's memory. Here the first
pass builds a histogram of narrow bands to find the few that contain a target rank. Later passes
refine only those bands, until single values remain. Every pass uses map-side aggregation, and no
task ranks more than `max_cells` counts per band.

A cell is a histogram bucket of one group's values: it spans `low` to `high`, with `weight` values
inside it, `below` values under it, and `n` values in the whole group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from logweir.plans.scratch import materialize

# Log-scale bands grow by about 3% each, so fewer than 2,800 cover all 64-bit values.
_BAND_SQL = "int(signum(value) * floor(log1p(abs(double(value))) * 32))"

# Broadcast threshold in cells. Above it, the values are shuffled by group and band.
MAX_BROADCAST_CELLS = 200_000


def _neighbour_ranks(level: Fraction) -> tuple[str, str]:
    """Build SQL for the zero-based ranks at the floor and ceiling of level * (n - 1)."""
    numerator = f"(n - 1) * {level.numerator}"
    denominator = level.denominator
    return (
        f"({numerator}) div {denominator}",
        f"({numerator} + {denominator - 1}) div {denominator}",
    )


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN below AND below + weight - 1"


def _interpolated_quantile_sql(level: Fraction) -> str:
    """Build SQL that aggregates a group's single-value cells into an interpolated quantile."""
    ranks = _neighbour_ranks(level)
    lower, upper = (
        f"double(max(if({_contains_rank_sql(rank)}, low, NULL)))" for rank in ranks
    )
    fraction = (
        f"(max(n) - 1) * {level.numerator} % {level.denominator} / {level.denominator}"
    )
    return f"{lower} + ({upper} - {lower}) * ({fraction})"


def _count_cells(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("weight"),
    )


@dataclass(frozen=True)
class _RankSearch:
    """Finds the values at the target ranks. `values` has the columns `keys`, `value` and `band`."""

    values: DataFrame
    keys: Sequence[str]
    ranks: Sequence[str]
    max_cells: int

    @property
    def _is_crowded(self) -> str:
        return f"weight > {self.max_cells} AND high - low >= {self.max_cells}"

    def _wanted(self, cells: DataFrame) -> DataFrame:
        """Rank cells from their parent cell's `base` and keep those containing a target rank."""
        running_window = Window.partitionBy(*self.keys, "base").orderBy("low")
        below = F.sum("weight").over(running_window) + F.expr("base - weight")
        target_cells = cells.withColumn("below", below).filter(
            " OR ".join(map(_contains_rank_sql, self.ranks))
        )
        return target_cells.select(
            *self.keys, "band", "n", "low", "high", "weight", "below"
        )

    def _bands(self) -> DataFrame:
        bands = _count_cells(self.values.groupBy(*self.keys, "band"))
        group_size = F.sum("weight").over(Window.partitionBy(*self.keys))
        return self._wanted(bands.withColumns({"n": group_size, "base": F.lit(0)}))

    def _subdivide(self, cells: DataFrame) -> DataFrame:
        """Split each cell into single values, or equal-width buckets if it may have too many."""
        key_conditions = [f"v.`{key}` <=> c.`{key}`" for key in (*self.keys, "band")]
        join_condition = " AND ".join([*key_conditions, "value BETWEEN low AND high"])
        bucket_width = (
            f"if({self._is_crowded}, (high - low) div {self.max_cells} + 1, 1)"
        )
        bucketed = (
            self.values.alias("v")
            .join(cells.alias("c"), F.expr(join_condition))
            .selectExpr(
                "v.*", "n", "below AS base", f"(value - low) div {bucket_width} AS part"
            )
        )
        return self._wanted(
            _count_cells(bucketed.groupBy(*self.keys, "band", "n", "base", "part"))
        )

    def single_values(self) -> DataFrame:
        """Return the single-value cells that contain the target ranks."""
        cells, needs_split = self._bands(), True
        while needs_split:
            materialized = materialize(cells, "quantile-cells")
            cell_count, needs_split = materialized.selectExpr(
                "count(*)", f"any({self._is_crowded})"
            ).first()
            cells = self._subdivide(
                F.broadcast(materialized)
                if cell_count <= MAX_BROADCAST_CELLS
                else materialized
            )
        return cells


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    max_cells: int = 1_000_000,
) -> DataFrame:
    """Compute the `min`, `max` and each named quantile of an integer column per group.

    Level p of n sorted values is interpolated linearly at the zero-based position p(n - 1).
    Nulls are ignored. `df` is read at least twice and must not change between reads.
    """
    exact_levels = {name: Fraction(str(level)) for name, level in levels.items()}
    if not all(0 <= level <= 1 for level in exact_levels.values()):
        raise ValueError("quantile levels lie between 0 and 1")
    if max_cells < 2:
        raise ValueError("max_cells must be at least 2")
    values = (
        df.select(*keys, F.col(column).cast("bigint").alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("band", F.expr(_BAND_SQL))
    )
    ranks = [
        rank for level in exact_levels.values() for rank in _neighbour_ranks(level)
    ]
    target_cells = _RankSearch(
        values, keys, ["0", *ranks, "n - 1"], max_cells
    ).single_values()
    quantiles = [
        F.expr(_interpolated_quantile_sql(level)).alias(name)
        for name, level in exact_levels.items()
    ]
    return target_cells.groupBy(*keys).agg(
        F.min("low").alias("min"), *quantiles, F.max("low").alias("max")
    )


def timing_quantile(
    df: DataFrame, keys: Sequence[str], column: str, level: float
) -> DataFrame:
    """Compute each group's `row_total` n and nearest-rank `quantile`, at rank ceil(level * n).

    Designed for many groups of integer millisecond timings: rows are pre-aggregated by value, so
    a task processes only a group's distinct timings, regardless of its row count.
    """
    exact_level = Fraction(str(level))
    counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    group_window = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        column,
        F.sum("count").over(group_window.orderBy(column)).alias("reached"),
        F.sum("count").over(group_window).alias("row_total"),
    )
    reaches_rank = (
        F.col("reached") * exact_level.denominator
        >= F.col("row_total") * exact_level.numerator
    )
    return (
        ranked.filter(reaches_rank)
        .groupBy(*keys, "row_total")
        .agg(F.min(column).alias("quantile"))
    )
