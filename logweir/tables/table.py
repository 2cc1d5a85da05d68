"""Create, append to, rewrite and read versioned Parquet tables."""

import logging
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans.concurrency import run_concurrently
from logweir.plans.settings import limit_listing_parallelism, prunable_timestamps
from logweir.plans.sizing import scale_shuffle_partitions
from logweir.storage import Journal, Storage, escape_glob
from logweir.tables.spec import WriteDistribution, TableSpec, empty_dataframe
from logweir.tables.versions import (
    FileGroup,
    TransactionId,
    TableVersion,
    VersionLog,
    group_by_partition,
    group_by_volume,
)
from logweir.tables.writer import write_sorted
from logweir.tables.written import WrittenFileTracker

log = logging.getLogger(__name__)

# Internal partition columns above the table's own partition level. These names are reserved.
WRITE_ID = "write_id"
INSERT_NO = "insert_no"

# Metadata columns that `Table.scan` adds to identify where a row is stored.
FOLDER_KEY = "folder_key"
DATA_FILE = "data_file"

# Target data file size for rewrites.
TARGET_FILE_BYTES = 256 * 2**20

# The writer ID whose transaction sequence number counts the applied mutations.
MUTATIONS = "mutations"

Transform = Callable[[DataFrame], DataFrame]
IfExists = Literal["fail", "keep", "replace"]


def _get_partition_columns(spec: TableSpec) -> list[str]:
    return [WRITE_ID, INSERT_NO, *filter(None, [spec.partition_by])]


class Table:
    """A versioned Parquet table on local or object storage. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._storage = Storage(spark)
        self.location = self._storage.qualify(location)
        self._versions = VersionLog(self._storage, self.location)
        self.mutations = Journal(self._storage, f"{self.location}/_mutations")
        self._written = WrittenFileTracker(self._storage, self.location)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        if_exists: IfExists = "fail",
    ) -> "Table":
        """Create an empty table. If one exists, fail, keep it or replace it, per `if_exists`."""
        spec.validate()
        if reserved := {WRITE_ID, INSERT_NO, FOLDER_KEY, DATA_FILE}.intersection(
            spec.schema.names
        ):
            raise ValueError(f"column names {sorted(reserved)} are reserved")
        table = cls(spark, location)
        current_version = table._versions.latest()
        if current_version is None:
            table._versions.publish(TableVersion(1, uuid.uuid4().hex[:12], spec))
        elif if_exists == "replace":
            applied = {MUTATIONS: table.mutations.count()}
            empty_version = TableVersion(
                current_version.number + 1,
                current_version.table_id,
                spec,
                applied=applied,
            )
            table._publish(current_version, empty_version)
        elif if_exists != "keep":
            raise FileExistsError(f"there already is a table at {location}")
        return table

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Table":
        """Open the table at `location`. Raise FileNotFoundError if it does not exist."""
        table = cls(spark, location)
        table._current()
        return table

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> "Table | None":
        """Return the table at `location`, or None if it does not exist."""
        table = cls(spark, location)
        return (
            table
            if not table._storage.is_file(location) and table._versions.latest()
            else None
        )

    def _current(self) -> TableVersion:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return version

    @property
    def spec(self) -> TableSpec:
        return self._current().spec

    @property
    def folders(self) -> tuple[FileGroup, ...]:
        return self._current().folders

    @property
    def partitions(self) -> dict[str | None, list[FileGroup]]:
        """File groups by partition value. An unpartitioned table has the single key None."""
        return group_by_partition(self.folders)

    def partition_folders(self, values: Iterable[object]) -> list[FileGroup]:
        """Return the file groups for the given partition values."""
        if self.spec.partition_by is None:
            raise ValueError(f"the table at {self.location} is not partitioned")
        partition_values = {None if value is None else str(value) for value in values}
        return [group for group in self.folders if group.partition in partition_values]

    def folders_with(
        self, condition: Column, folders: Sequence[FileGroup]
    ) -> list[FileGroup]:
        """Return the file groups in `folders` that contain a row matching the condition."""
        group_keys_df = (
            self.scan(folders).filter(condition).select(FOLDER_KEY).distinct()
        )
        group_keys = {row[FOLDER_KEY] for row in group_keys_df.collect()}
        return [group for group in folders if group.key in group_keys]

    @property
    def _write_prefix(self) -> str:
        """The prefix that identifies this table's directories on a shared volume."""
        return f"{WRITE_ID}={self._current().table_id}-"

    def _root(self, volume: str | None) -> str:
        return volume or f"{self.location}/data"

    def location_of(self, file_group: FileGroup) -> str:
        return f"{self._root(file_group.volume)}/{file_group.path}"

    def scan(self, folders: Iterable[FileGroup]) -> DataFrame:
        """Read the given file groups, adding the FOLDER_KEY and DATA_FILE metadata columns."""
        return self._scan((group.volume, self.location_of(group)) for group in folders)

    def _scan(self, locations: Iterable[tuple[str | None, str]]) -> DataFrame:
        spec = self.spec
        paths_by_volume: dict[str | None, list[str]] = {}
        for volume, location in locations:
            paths_by_volume.setdefault(volume, []).append(escape_glob(location))
        if not paths_by_volume:
            return empty_dataframe(
                self.spark, f"{spec.columns}, {FOLDER_KEY} string, {DATA_FILE} string"
            )
        partition_columns = _get_partition_columns(spec)
        metadata_columns = [
            F.concat_ws(
                "_", *(F.col(name).cast("string") for name in partition_columns)
            ).alias(FOLDER_KEY),
            F.col("_metadata.file_name").alias(DATA_FILE),
        ]
        read_schema = f"{spec.columns}, {WRITE_ID} string, {INSERT_NO} bigint"
        with limit_listing_parallelism(self.spark):
            volume_dfs = [
                self.spark.read.schema(read_schema)
                .option("basePath", self._root(volume))
                .parquet(*paths)
                for volume, paths in paths_by_volume.items()
            ]
        return reduce(
            DataFrame.union,
            [df.select(*spec.schema.names, *metadata_columns) for df in volume_dfs],
        )

    def read(
        self, *aliases: str, folders: Iterable[FileGroup] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or just `folders`, adding the requested alias columns."""
        spec = self.spec
        alias_columns = [F.expr(spec.aliases[name]).alias(name) for name in aliases]
        df = self.scan(self.folders if folders is None else folders)
        return df.select(*spec.schema.names, *alias_columns)

    def read_files(self, files: Iterable[tuple[FileGroup, str]]) -> DataFrame:
        """Read individual data files, given as (file group, file name) pairs."""
        locations = (
            (group.volume, f"{self.location_of(group)}/{name}") for group, name in files
        )
        return self._scan(locations).drop(FOLDER_KEY, DATA_FILE)

    def stage(
        self,
        df: DataFrame,
        insert_no_col: str | None = None,
        volume: str | None = None,
        distribution: WriteDistribution | None = None,
        num_tasks: int | None = None,
    ) -> list[FileGroup]:
        """Write rows to new file groups, invisible until committed. Columns are matched by name."""
        spec = self.spec
        default_distribution = (
            WriteDistribution.BY_KEY_RANGE
            if spec.partition_by
            else WriteDistribution.AS_IS
        )
        distribution = distribution or spec.spread or default_distribution
        group_no = (
            F.spark_partition_id()
            if distribution is WriteDistribution.FOLDER_PER_RANGE
            else F.lit(0)
        )
        volume = volume and self._storage.qualify(volume)
        write_path = self._written.new_write(self._root(volume), self._write_prefix)
        partition_columns = _get_partition_columns(spec)[1:]
        if insert_no_col:
            df = df.withColumn(INSERT_NO, F.zeroifnull(insert_no_col).cast("bigint"))
        write_sorted(
            spec.conform(df, keep=[INSERT_NO] if insert_no_col else []),
            write_path,
            spec.order_by,
            partition_by=partition_columns if insert_no_col else partition_columns[1:],
            spread=distribution,
            codec=spec.codec,
            static_partitions=None if insert_no_col else {INSERT_NO: group_no},
            tasks=num_tasks,
        )
        return self._folders_of(write_path, volume)

    def _folders_of(self, write_path: str, volume: str | None) -> list[FileGroup]:
        """Build a completed write's file groups from one listing and track its files for this run."""
        sizes_by_dir: dict[str, dict[str, int]] = {}
        for path, size in sorted(self._storage.list_files(write_path).items()):
            if path.startswith(f"{INSERT_NO}="):
                sizes_by_dir.setdefault(posixpath.dirname(path), {})[
                    posixpath.basename(path)
                ] = size
        file_groups = []
        write_dir = posixpath.basename(write_path)
        for path, file_sizes in sizes_by_dir.items():
            self._written.note(f"{write_path}/{path}", file_sizes)
            file_groups.append(
                FileGroup(
                    f"{write_dir}/{path}",
                    volume,
                    len(file_sizes),
                    sum(file_sizes.values()),
                )
            )
        return file_groups

    def take_over(
        self, source: "Table", staged_groups: Sequence[FileGroup]
    ) -> list[FileGroup]:
        """Move one staged insert here from a table with the same spec, without committing it."""
        if not staged_groups:
            return []
        write_dir, insert_dir = staged_groups[0].path.split("/")[:2]
        target_path = self._written.new_write(self._root(None), self._write_prefix)
        self._storage.make_folder(target_path)
        self._storage.rename(
            f"{source._root(None)}/{write_dir}/{insert_dir}",
            f"{target_path}/{insert_dir}",
        )
        return self._folders_of(target_path, None)

    def last_applied(self, writer_id: str) -> int:
        """Return the sequence number of a writer's last committed transaction, or 0."""
        return self._current().applied.get(writer_id, 0)

    def has_applied(self, ticket: TransactionId | None) -> bool:
        """Return whether the given transaction has already been committed."""
        if ticket is None:
            return False
        last_sequence = self._current().applied.get(ticket.writer)
        return last_sequence is not None and last_sequence >= ticket.sequence

    def commit(
        self,
        add: Sequence[FileGroup] = (),
        drop: Iterable[FileGroup] | None = None,
        ticket: TransactionId | None = None,
    ) -> None:
        """Atomically add staged file groups and drop existing ones.

        Without `drop`, the commit is an insert and is propagated to the table's views. With
        `drop`, even an empty one, it is treated as a rewrite of existing rows.
        """
        current_version = self._current()
        dropped_groups = set(drop or ())
        if not dropped_groups.issubset(current_version.folders):
            raise RuntimeError(f"another writer changed the table at {self.location}")
        if not (add or dropped_groups or ticket):
            return
        is_non_mutation_rewrite = (
            add and dropped_groups and not (ticket and ticket.writer == MUTATIONS)
        )
        if is_non_mutation_rewrite and self.mutations.count() > self.last_applied(
            MUTATIONS
        ):
            raise RuntimeError(
                f"first apply the pending mutations of the table at {self.location}"
            )
        retained_groups = [
            group for group in current_version.folders if group not in dropped_groups
        ]
        applied = (
            {**current_version.applied, ticket.writer: ticket.sequence}
            if ticket
            else current_version.applied
        )
        next_version = replace(
            current_version,
            number=current_version.number + 1,
            folders=(*retained_groups, *add),
            applied=applied,
            inserted=tuple(add) if drop is None else (),
        )
        self._publish(current_version, next_version)

    def _publish(
        self, current_version: TableVersion, next_version: TableVersion
    ) -> None:
        self._versions.publish(next_version)
        current_groups = set(current_version.folders)
        next_groups = set(next_version.folders)
        added = next_groups - current_groups
        dropped = current_groups - next_groups
        self._written.switch(
            map(self.location_of, added), map(self.location_of, dropped)
        )
        log.info(
            "%s is at version %d: %d folders added, %d dropped",
            self.location,
            next_version.number,
            len(added),
            len(dropped),
        )

    def append(self, df: DataFrame, ticket: TransactionId | None = None) -> None:
        """Insert rows. Idempotent if a transaction ID is given."""
        append_to_tables([(self, df)], ticket)

    def append_each(self, df: DataFrame, insert_no_col: str) -> None:
        """Commit one insert per value of the integer column `insert_no_col`, in ascending order.

        Each insert gets its own files and its own commit, but the input is read only once.
        """
        staged_groups = self.stage(df, insert_no_col)
        sorted_groups = sorted(staged_groups, key=lambda group: group.insert_no)
        for _, insert_groups in groupby(
            sorted_groups, key=lambda group: group.insert_no
        ):
            self.commit(add=list(insert_groups))

    def stage_rewrite(
        self,
        folders: Sequence[FileGroup],
        transform: Transform | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> list[FileGroup]:
        """Stage file groups as range-partitioned files of the target size on their original volume."""
        is_folder_per_range = self.spec.spread is WriteDistribution.FOLDER_PER_RANGE
        distribution = (
            WriteDistribution.FOLDER_PER_RANGE
            if is_folder_per_range
            else WriteDistribution.BY_KEY_RANGE
        )
        staged_groups = []
        for volume, volume_groups in group_by_volume(folders).items():
            df = self.read(folders=volume_groups)
            num_tasks = math.ceil(
                sum(group.size_bytes for group in volume_groups) / target_file_bytes
            )
            staged_groups += self.stage(
                transform(df) if transform else df,
                None,
                volume,
                distribution,
                num_tasks,
            )
        return [group._replace(compacted=True) for group in staged_groups]

    def rewrite(
        self,
        folders: Sequence[FileGroup],
        transform: Transform | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Rewrite file groups and commit the result. `transform` may only filter or reduce rows."""
        is_reduced = all(group.folded for group in folders)
        staged_groups = self.stage_rewrite(folders, transform, target_file_bytes)
        self.commit(
            add=[group._replace(folded=is_reduced) for group in staged_groups],
            drop=folders,
        )

    def truncate(self) -> None:
        """Remove all rows, keeping the table definition."""
        self.commit(drop=self.folders)

    def purge(self, grace_seconds: float = 0) -> int:
        """Delete files this run wrote and dropped at least `grace_seconds` ago; return bytes freed.

        A reader still using an older version fails once its files are deleted.
        """
        return self._written.delete_unused(grace_seconds)

    def unused_folders(self, volumes: Sequence[str] = ()) -> list[str]:
        """List orphaned directories (dropped or never committed) for storage cleanup to remove.

        Searches every volume the table has ever committed to, plus any extra `volumes`.
        Call only when no writer is active, since in-progress writes are also uncommitted.
        """
        active_groups = self.folders
        level_patterns = [self._write_prefix + "*", f"{INSERT_NO}=*", "*=*"]
        roots = set(
            map(
                self._root,
                (None, *self._current().volumes, *group_by_volume(active_groups)),
            )
        )
        active_paths = roots.union(map(self._storage.qualify, volumes))
        existing_paths = {
            f"{root}/{path}"
            for root in active_paths
            for pattern in accumulate(level_patterns, posixpath.join)
            for path in self._storage.find(root, pattern)
        }
        for group in active_groups:
            parts = group.path.split("/")
            active_paths.update(
                accumulate(parts, posixpath.join, initial=self._root(group.volume))
            )
        return sorted(
            path
            for path in existing_paths - active_paths
            if posixpath.dirname(path) in active_paths
        )


def append_to_tables(
    inserts: Sequence[tuple[Table, DataFrame]], ticket: TransactionId | None = None
) -> None:
    """Stage writes to several tables concurrently, then commit them in the given order.

    Tables that have already committed the transaction are skipped, so a retry after a failure
    between commits completes the remaining tables without duplicating rows.
    """
    pending = [(table, df) for table, df in inserts if not table.has_applied(ticket)]
    if not pending:
        return
    spark = pending[0][1].sparkSession
    with prunable_timestamps(spark), scale_shuffle_partitions(
        *(df for _, df in pending)
    ):
        staged_writes = run_concurrently(
            spark, [partial(table.stage, df) for table, df in pending]
        )
    for (table, _), file_groups in zip(pending, staged_writes, strict=True):
        table.commit(add=file_groups, ticket=ticket)
