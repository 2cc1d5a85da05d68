"""Companion tables, such as indexes and sorted copies, derived per folder from a base table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from logweir.tables.spec import TableSpec
from logweir.tables.table import FOLDER_KEY, Table
from logweir.tables.versions import FileGroup

SOURCE_FOLDER = "source_folder"


@dataclass(frozen=True)
class Coverage:
    """A snapshot of how much of the base table a companion table covers."""

    covered: list[FileGroup]
    """Base table folders covered by the companion table."""

    uncovered: list[FileGroup]
    """Base table folders not yet covered."""

    current: list[FileGroup]
    """Companion table folders derived from `covered`."""

    stale: list[FileGroup]
    """Companion table folders whose source folder is no longer in the base table."""


class CompanionTable(ABC):
    """A derived table with one partition per base table folder.

    Folders are immutable, so derived data stays valid while its source folder is in the base table.
    Readers use the companion for covered folders and fall back to the base table for the rest, so
    results are complete even when the companion is out of date.
    """

    def __init__(self, table: Table, location: str, spec: TableSpec):
        columns = f"{spec.columns}, {SOURCE_FOLDER} string"
        spec = replace(spec, columns=columns, partition_by=SOURCE_FOLDER)
        self.table = table
        self.side = Table.create(table.spark, location, spec, if_exists="keep")
        if self.side.spec != spec:
            raise FileExistsError(
                f"the table at {location} was built for something else"
            )

    @abstractmethod
    def _derive(self, df: DataFrame) -> DataFrame:
        """Derive companion rows from a base table scan, preserving SOURCE_FOLDER."""

    def coverage(self) -> Coverage:
        """Compare the two tables' folder lists. No data is read."""
        base_folders = self.table.folders
        companion_folders = self.side.folders
        base_keys = {folder.key for folder in base_folders}
        covered_keys = {folder.partition for folder in companion_folders}
        return Coverage(
            covered=[folder for folder in base_folders if folder.key in covered_keys],
            uncovered=[
                folder for folder in base_folders if folder.key not in covered_keys
            ],
            current=[
                folder for folder in companion_folders if folder.partition in base_keys
            ],
            stale=[
                folder
                for folder in companion_folders
                if folder.partition not in base_keys
            ],
        )

    def refresh(self) -> None:
        """Refresh incrementally after inserts, compactions and expiry. Only new folders are read."""
        coverage = self.coverage()
        staged = []
        if coverage.uncovered:
            df = self.table.scan(coverage.uncovered).withColumnRenamed(
                FOLDER_KEY, SOURCE_FOLDER
            )
            staged = self.side.stage(self._derive(df))
        self.side.commit(add=staged, drop=coverage.stale)
