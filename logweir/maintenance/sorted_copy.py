"""A secondary copy of a table, sorted for lookups by a different key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.maintenance.companions import SOURCE_FOLDER, CompanionTable
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId


class SortedCopy(CompanionTable):
    """A table copy whose files are range-partitioned by `order_by`. `refresh` backfills it."""

    def __init__(self, table: Table, location: str, order_by: Sequence[str]):
        spec = TableSpec(
            table.spec.columns, tuple(order_by), spread=WriteDistribution.BY_KEY_RANGE
        )
        super().__init__(table, location, spec)

    def _derive(self, df: DataFrame) -> DataFrame:
        return df

    def append(
        self, df: DataFrame, transaction_id: TransactionId | None = None
    ) -> None:
        """Append rows to the base table and refresh the copy."""
        self.table.append(df, transaction_id)
        self.refresh()

    def read(self) -> DataFrame:
        """Read all rows, falling back to the base table for folders not yet copied."""
        coverage = self.coverage()
        copied = self.side.read(folders=coverage.current).drop(SOURCE_FOLDER)
        return copied.union(self.table.read(folders=coverage.uncovered))

    def lookup(self, column: str, value: object) -> DataFrame:
        """Return rows matching `value`, using the copy only if `column` is its leading sort key."""
        df = self.read() if column == self.side.spec.order_by[0] else self.table.read()
        return df.filter(F.col(column) == F.lit(value))


def find_in_copy(table: Table, copy: str, column: str, value: str) -> DataFrame:
    """Refresh the copy sorted by `column` and return the rows matching `value`."""
    sorted_copy = SortedCopy(table, copy, [column])
    sorted_copy.refresh()
    return sorted_copy.lookup(column, F.lit(value).cast(table.spec.types[column]))
