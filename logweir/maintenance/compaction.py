"""Compact small files into larger files with non-overlapping sort key ranges."""

from itertools import accumulate

from logweir.maintenance.mutations import apply_mutations
from logweir.operators.reducers import Reducer
from logweir.tables.table import TARGET_FILE_BYTES, Table
from logweir.tables.versions import FileGroup, group_by_volume


def _group_by_partition_and_volume(table: Table) -> list[list[FileGroup]]:
    """Group the table's folders by partition and volume."""
    return [
        group
        for folders in table.partitions.values()
        for group in group_by_volume(folders).values()
    ]


def _is_compact(folders: list[FileGroup]) -> bool:
    is_single_rewrite = (
        len({folder.write_id for folder in folders}) == 1 and folders[0].compacted
    )
    return is_single_rewrite or sum(folder.file_total for folder in folders) == 1


def compact(
    table: Table, file_bytes: int = TARGET_FILE_BYTES, *, reducer: Reducer | None = None
) -> None:
    """Rewrite each uncompacted partition into files of about `file_bytes`.

    If a reducer is given, rows are also reduced by key.
    """
    apply_mutations(table)
    to_compact = [
        folder
        for group in _group_by_partition_and_volume(table)
        if not _is_compact(group)
        for folder in group
    ]
    table.rewrite(to_compact, reducer and reducer.fold, file_bytes)


def _select_similar_sized_folders(folders: list[FileGroup]) -> list[FileGroup]:
    """Select the smallest folders, through the last one no larger than its predecessors combined."""
    by_size = sorted(folders, key=lambda folder: folder.size_bytes)
    running_totals = accumulate(folder.size_bytes for folder in by_size)
    eligible_idx = [
        i
        for i, total in enumerate(running_totals)
        if 2 * by_size[i].size_bytes <= total
    ]
    return by_size[: eligible_idx[-1] + 1] if eligible_idx else []


def compact_recent(
    table: Table, min_folders: int, reducer: Reducer | None = None
) -> None:
    """Run a size-tiered compaction that is cheap enough to use between micro-batches.

    A partition's folders are merged once at least `min_folders` are eligible. Folders larger than
    the rest combined, or holding a single file of at least half the target size, are skipped. This
    limits write amplification: a row is rewritten only when its folder doubles in size.
    """
    apply_mutations(table)
    to_compact = []
    for folders in _group_by_partition_and_volume(table):
        candidates = [
            x
            for x in folders
            if x.file_total > 1 or 2 * x.size_bytes < TARGET_FILE_BYTES
        ]
        if len(selected := _select_similar_sized_folders(candidates)) >= min_folders:
            to_compact += selected
    table.rewrite(to_compact, reducer and reducer.fold)
