"""Reducers that merge rows with the same key: keep the latest, sum, or collapse by sign.

Each reducer converts rows to aggregation states whose merge is associative and commutative.
This enables map-side aggregation, so a hot key shuffles only one row per task, and makes query
results independent of how the table was batched or compacted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reducer(ABC):
    """Base class for reducing rows by `keys`: convert them to states, merge, then finalize."""

    keys: tuple[str, ...]

    def lift(self, df: DataFrame) -> DataFrame:
        """Convert each row to a single-row aggregation state."""
        return df

    def fold(self, states: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Merge states into one partial aggregate per key, also grouping by `within`."""
        return self._fold(states.groupBy(*within, *self.keys))

    @abstractmethod
    def _fold(self, groups: GroupedData) -> DataFrame: ...

    def finish(self, states: DataFrame) -> DataFrame:
        """Finalize merged states into output rows. The result can no longer be merged."""
        return states

    def resolve(self, df: DataFrame) -> DataFrame:
        """Reduce an append-only log to its current rows."""
        return self.finish(self.fold(self.lift(df)))


@dataclass(frozen=True)
class LatestRecordReducer(Reducer):
    """Deduplicates by key, keeping the entire row with the greatest `order`, including nulls.

    Attributes:
        order: columns that order a key's rows. Required because Spark has no insertion order.
        values: the other columns to take from the latest row.
        count_as: if set, the output column for the total number of rows seen for the key.
        tombstone: if set, the boolean in `values` that marks a delete. Tombstones stay in the
            state, so a late-arriving older row cannot restore a deleted key.
    """

    order: tuple[str, ...]
    values: tuple[str, ...]
    count_as: str | None = None
    tombstone: str | None = None

    def lift(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.count_as, F.lit(1).cast("bigint"))
            if self.count_as
            else df
        )

    def _fold(self, groups: GroupedData) -> DataFrame:
        latest = F.max_by(F.struct(*self.order, *self.values), F.struct(*self.order))
        counts = [F.sum(self.count_as).alias(self.count_as)] if self.count_as else []
        return (
            groups.agg(latest.alias("_latest"), *counts)
            .select("*", "_latest.*")
            .drop("_latest")
        )

    def finish(self, states: DataFrame) -> DataFrame:
        if self.tombstone is None:
            return states
        return states.filter(~F.col(self.tombstone)).drop(self.tombstone)


@dataclass(frozen=True)
class TotalsReducer(Reducer):
    """Computes the sum of `sums`, the min of `minimums` and the max of `maximums` per key.

    With `drop_zeros`, keys whose sums are all zero are excluded from the output.
    """

    sums: tuple[str, ...]
    minimums: tuple[str, ...] = ()
    maximums: tuple[str, ...] = ()
    drop_zeros: bool = False

    def _fold(self, groups: GroupedData) -> DataFrame:
        aggs = ((F.sum, self.sums), (F.min, self.minimums), (F.max, self.maximums))
        return groups.agg(
            *(agg_fn(name).alias(name) for agg_fn, names in aggs for name in names)
        )

    def finish(self, states: DataFrame) -> DataFrame:
        if not self.drop_zeros:
            return states
        return states.filter(reduce(or_, (F.col(name) != 0 for name in self.sums)))


@dataclass(frozen=True)
class SignCollapseReducer(Reducer):
    """Collapses rows by sign: 1 sets a key's values, -1 cancels, and other signs are ignored.

    The state holds `net_sign`, the `last_seq` and `last_sign` of the key's latest row, and the
    `state_seq` and `values` of its latest row with sign 1.
    """

    sign: str
    order: str
    values: tuple[str, ...]

    @staticmethod
    def is_alive() -> Column:
        """Return whether the net sign is positive, or is zero and the latest row has sign 1."""
        net_sign = F.col("net_sign")
        return (net_sign > 0) | ((net_sign == 0) & (F.col("last_sign") == 1))

    def has_valid_sign(self) -> Column:
        return F.col(self.sign).isin(1, -1)

    def lift(self, df: DataFrame) -> DataFrame:
        sign, order = F.col(self.sign), F.col(self.order)
        state = {
            "net_sign": sign.cast("bigint"),
            "last_seq": order,
            "last_sign": sign,
            "state_seq": F.when(sign == 1, order),
            **{name: F.when(sign == 1, F.col(name)) for name in self.values},
        }
        return (
            df.filter(self.has_valid_sign())
            .withColumns(state)
            .drop(self.sign, self.order)
        )

    def _fold(self, groups: GroupedData) -> DataFrame:
        return groups.agg(
            F.sum("net_sign").alias("net_sign"),
            F.max("last_seq").alias("last_seq"),
            F.max_by("last_sign", "last_seq").alias("last_sign"),
            F.max("state_seq").alias("state_seq"),
            *(F.max_by(name, "state_seq").alias(name) for name in self.values),
        )

    def finish(self, states: DataFrame) -> DataFrame:
        active = states.filter(self.is_alive())
        return active.select(
            *self.keys, F.col("state_seq").alias(self.order), *self.values
        )
