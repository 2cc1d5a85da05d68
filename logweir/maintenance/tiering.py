"""Storage tiering: move aging rows to cheaper storage while exposing them as a single table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.utc import timestamp_literal
from logweir.maintenance.mutations import apply_mutations
from logweir.plans.concurrency import run_concurrently
from logweir.plans.settings import prunable_timestamps
from logweir.plans.sizing import scale_shuffle_partitions
from logweir.storage import Storage
from logweir.tables.table import Table
from logweir.tables.versions import FileGroup, group_by_volume


@dataclass(frozen=True)
class Tier:
    """A storage tier for rows at least `from_age` old. `location` defaults to the table folder."""

    name: str
    from_age: timedelta = timedelta(0)
    location: str | None = None


class TieredTable:
    """A table with age-based storage tiers. Future and null timestamps go to the hottest tier.

    A single version file lists the folders of all tiers, so moves are atomic: a row is never
    missing or visible in two tiers.
    """

    def __init__(self, table: Table, column: str, tiers: Sequence[Tier]):
        qualify = Storage(table.spark).qualify
        self.table = table
        self._time = F.col(column)
        self._tiers = [
            replace(tier, location=tier.location and qualify(tier.location))
            for tier in sorted(tiers, key=lambda tier: tier.from_age)
        ]
        if not tiers or len({tier.location for tier in self._tiers}) < len(tiers):
            raise ValueError("give at least one tier, each with a location of its own")

    def _belonging(self, as_of: datetime) -> dict[str | None, Column]:
        """Map each tier location to a time range predicate that supports Parquet data skipping."""
        predicates = {}
        for tier, next_tier in zip_longest(self._tiers, self._tiers[1:]):
            below_max_age = (
                self._time > timestamp_literal(as_of - next_tier.from_age)
                if next_tier
                else F.lit(True)
            )
            if tier is self._tiers[0]:
                predicates[tier.location] = self._time.isNull() | below_max_age
            else:
                meets_min_age = self._time.isNotNull() & (
                    self._time <= timestamp_literal(as_of - tier.from_age)
                )
                predicates[tier.location] = meets_min_age & below_max_age
        return predicates

    def _stage(self, df: DataFrame, as_of: datetime) -> list[FileGroup]:
        writes = [
            partial(self.table.stage, df.filter(predicate), volume=location)
            for location, predicate in self._belonging(as_of).items()
        ]
        with prunable_timestamps(df.sparkSession), scale_shuffle_partitions(df):
            return list(chain.from_iterable(run_concurrently(df.sparkSession, writes)))

    def append(self, df: DataFrame, as_of: datetime) -> None:
        """Append each row directly to the tier matching its age."""
        self.table.commit(add=self._stage(df, as_of))

    def apply_rules(self, as_of: datetime) -> None:
        """Move rows that are in the wrong tier because they aged or the rules changed."""
        apply_mutations(self.table)
        predicates = self._belonging(as_of)
        scans = [
            partial(
                self.table.folders_with,
                ~predicates.get(location, F.lit(False)),
                folders,
            )
            for location, folders in group_by_volume(self.table.folders).items()
        ]
        if misplaced := list(
            chain.from_iterable(run_concurrently(self.table.spark, scans))
        ):
            staged = self._stage(self.table.read(folders=misplaced), as_of)
            self.table.commit(add=staged, drop=misplaced)

    def read(self) -> DataFrame:
        """Read all rows with their current `tier`, or null if that tier is no longer configured."""
        tier_names = {tier.location: tier.name for tier in self._tiers}
        tier_dfs = [
            self.table.read(folders=folders).withColumn(
                "tier", F.lit(tier_names.get(location)).cast("string")
            )
            for location, folders in (
                group_by_volume(self.table.folders) or {None: []}
            ).items()
        ]
        return reduce(DataFrame.union, tier_dfs)


def move_aged_rows(
    table: Table, column: str, tiers: Sequence[Tier], as_of: datetime
) -> None:
    """Move a table's rows to the tiers matching their age at `as_of`."""
    TieredTable(table, column, tiers).apply_rules(as_of)
