"""Tables whose rows are reduced by key: upserts, running totals and sign-based collapsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.reducers import Reducer
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import FOLDER_KEY, Table
from logweir.tables.versions import FileGroup, TransactionId


def _is_reduced(partition: Sequence[FileGroup]) -> bool:
    return all(group.folded for group in partition)


class KeyedTable:
    """A table that stores a reducer's states.

    Appending writes only the new rows and defers reduction to readers or a later compaction
    (merge-on-read). Merging reduces immediately and rewrites only the file groups that contain
    incoming keys (copy-on-write). The table may be partitioned by any value derived from the key.
    """

    def __init__(self, table: Table, reducer: Reducer):
        self.table = table
        self.reducer = reducer

    @classmethod
    def by_key_range(
        cls, spark: SparkSession, location: str, schema_ddl: str, reducer: Reducer
    ) -> "KeyedTable":
        """Get or create a merge-optimized table with a separately replaceable file per key range."""
        spec = TableSpec(
            schema_ddl, order_by=reducer.keys, spread=WriteDistribution.FOLDER_PER_RANGE
        )
        return cls(Table.create(spark, location, spec, if_exists="keep"), reducer)

    def append(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Insert the rows as one partial state per key."""
        self.table.append(self.reducer.fold(self.reducer.lift(df)), txn_id)

    def append_each(self, df: DataFrame, insert_no_col: str) -> None:
        """Commit a separate insert for each value of `insert_no_col`."""
        states_df = self.reducer.fold(self.reducer.lift(df), within=[insert_no_col])
        self.table.append_each(states_df, insert_no_col)

    def _stored(self, file_groups: Sequence[FileGroup]) -> DataFrame:
        """Read the states in the given file groups without reducing them; keys may repeat."""
        return self.table.read(folders=file_groups).select(
            self.table.spec.input_schema.names
        )

    def _scan_keys_of(
        self, df: DataFrame, file_groups: Sequence[FileGroup]
    ) -> DataFrame:
        """Return the stored rows whose keys appear in `df`.

        Files are sorted by key, so the scan skips data outside the range of those keys.
        """
        keys_df = df.select(*self.reducer.keys)
        stored_df = self.table.scan(file_groups)
        leading_key = F.col(self.reducer.keys[0])
        min_key, max_key = (
            keys_df.agg(agg_fn(leading_key)).scalar() for agg_fn in (F.min, F.max)
        )
        in_range_df = stored_df.filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        ).alias("stored")
        join_conditions = [
            F.expr(f"stored.`{key}` <=> new.`{key}`") for key in self.reducer.keys
        ]
        return in_range_df.join(
            keys_df.distinct().alias("new"), join_conditions, "left_semi"
        )

    def merge(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Merge rows into the table, leaving one row per key. Idempotent if `txn_id` is given."""
        if self.table.has_applied(txn_id):
            return
        replaced_groups = [group for group in self.table.folders if not group.folded]
        appended_df = self._stored(replaced_groups)
        states_df = self.reducer.lift(df).select(appended_df.columns).union(appended_df)
        if reduced_groups := [group for group in self.table.folders if group.folded]:
            group_keys_df = (
                self._scan_keys_of(states_df, reduced_groups)
                .select(FOLDER_KEY)
                .distinct()
            )
            group_keys = {row[FOLDER_KEY] for row in group_keys_df.collect()}
            matched_groups = [
                group for group in reduced_groups if group.key in group_keys
            ]
            states_df = states_df.union(self._stored(matched_groups))
            replaced_groups = replaced_groups + matched_groups
        self._fold_into(replaced_groups, states_df, txn_id)

    def _fold_into(
        self,
        replaced_groups: Sequence[FileGroup],
        states_df: DataFrame,
        txn_id: TransactionId | None = None,
    ) -> None:
        """Reduce and stage the states, then atomically replace the given file groups with them."""
        staged_groups = self.table.stage(self.reducer.fold(states_df))
        self.table.commit(
            [group._replace(folded=True) for group in staged_groups],
            replaced_groups,
            txn_id,
        )

    def compact(self, min_growth: float = 0) -> None:
        """Reduce the stored states to one row per key, retaining cancelled and deleted keys.

        With `min_growth`, a partition is skipped until its other file groups total that fraction
        of its largest one. This keeps the total rewrite cost proportional to the data appended.
        """
        groups_to_compact = []
        for file_groups in self.table.partitions.values():
            *other_sizes, largest_size = sorted(
                group.size_bytes for group in file_groups
            )
            if (
                not _is_reduced(file_groups)
                and sum(other_sizes) >= min_growth * largest_size
            ):
                groups_to_compact += file_groups
        if groups_to_compact:
            self._fold_into(groups_to_compact, self._stored(groups_to_compact))

    def states(self) -> DataFrame:
        """Return one state per key. Already reduced partitions are read without a shuffle."""
        reduced_groups, unreduced_groups = [], []
        for file_groups in self.table.partitions.values():
            (reduced_groups if _is_reduced(file_groups) else unreduced_groups).extend(
                file_groups
            )
        return self._stored(reduced_groups).unionByName(
            self.reducer.fold(self._stored(unreduced_groups))
        )

    def partial_states_of(self, df: DataFrame) -> DataFrame:
        """Return the stored, unreduced states for the keys in `df`."""
        return self._scan_keys_of(df, self.table.folders).select(
            self._stored([]).columns
        )

    def read(self) -> DataFrame:
        """Return the current rows by finalizing the reduced states."""
        return self.reducer.finish(self.states())
