import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from logweir.maintenance.cleanup import reclaim_space
from logweir.maintenance.compaction import compact
from logweir.maintenance.retention import expire
from logweir.maintenance.tiering import Tier, move_aged_rows
from logweir.storage import ManagedFolders
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from tests.support import SimulatedCrash, assert_rows_equal, at, make_df

NOW = at("2024-06-03 18:00")
DAY = timedelta(days=1)
NO_GRACE = timedelta(0)
EVENTS_SPEC = TableSpec("age int, time timestamp", ("time",))


@pytest.fixture
def location(spark, tmp_path):
    table = Table.create(spark, str(tmp_path / "hot"), EVENTS_SPEC)
    for age in (0, 5, 40):
        table.append(make_df(spark, EVENTS_SPEC.columns, [(age, NOW - age * DAY)]))
    return str(tmp_path / "hot")


def get_parquet_file_sizes(directory: Path) -> dict[str, int]:
    return {file.name: file.stat().st_size for file in directory.rglob("*.parquet")}


def get_active_files(table: Table) -> set[str]:
    return {Path(file).name for file in table.read().inputFiles()}


def test_cleanup_after_separate_jobs_keeps_only_active_files_on_all_tiers(
    spark, location, tmp_path
):
    tiers = [Tier("hot"), Tier("cold", 2 * DAY, str(tmp_path / "cold"))]
    compact(Table.open(spark, location))
    move_aged_rows(Table.open(spark, location), "time", tiers, NOW)
    expire(Table.open(spark, location), "time", 30 * DAY, NOW, grace=DAY)
    sizes_before = get_parquet_file_sizes(tmp_path)
    assert (
        reclaim_space(spark, location, DAY).freed_bytes == 0
        and get_parquet_file_sizes(tmp_path) == sizes_before
    )

    result = reclaim_space(spark, location, NO_GRACE)
    table = Table.open(spark, location)
    assert get_parquet_file_sizes(tmp_path).keys() == get_active_files(table)
    assert result == (
        sum(sizes_before.values()) - sum(get_parquet_file_sizes(tmp_path).values()),
        [],
    )
    assert reclaim_space(spark, location, NO_GRACE) == (0, [])
    assert_rows_equal(table.read().select("age"), [(0,), (5,)])


def test_cleanup_preserves_unmanaged_file_in_dropped_folder(spark, location):
    table = Table.open(spark, location)
    Path(location, "data", table.folders[0].path, "foreign.parquet").write_text(
        "not ours"
    )
    table.truncate()
    assert len(reclaim_space(spark, location, NO_GRACE).left_over) == 1
    assert get_parquet_file_sizes(Path(location)).keys() == {"foreign.parquet"}


def test_files_from_previous_run_are_reported_but_not_deleted(
    spark, location, tmp_path
):
    # Copy the table to simulate one written by a previous run.
    copy_path = shutil.copytree(location, tmp_path / "copy")
    Table.open(spark, str(copy_path)).truncate()
    result = reclaim_space(spark, str(copy_path), NO_GRACE)
    assert result.freed_bytes == 0 and len(result.left_over) == 3
    assert get_parquet_file_sizes(copy_path) == get_parquet_file_sizes(Path(location))


def test_cleanup_preserves_re_added_folders(spark, location):
    table = Table.open(spark, location)
    first, second, _ = table.folders
    table.commit(add=[first._replace(compacted=True)], drop=[first, second])
    table.commit(add=[second], drop=[])
    assert reclaim_space(spark, location, NO_GRACE) == (0, [])
    assert_rows_equal(table.read().select("age"), [(0,), (5,), (40,)])


def test_interrupted_cleanup_leaves_table_readable_and_can_be_retried(spark, location):
    table = Table.open(spark, location)
    original_remove = ManagedFolders.remove
    compact(table)

    def remove_then_crash(folders: ManagedFolders, path: str) -> None:
        original_remove(folders, path)
        raise SimulatedCrash

    with patch.object(ManagedFolders, "remove", remove_then_crash), pytest.raises(
        SimulatedCrash
    ):
        reclaim_space(spark, location, NO_GRACE)
    assert_rows_equal(table.read().select("age"), [(0,), (5,), (40,)])
    assert get_parquet_file_sizes(Path(location)).keys() > get_active_files(table)
    reclaim_space(spark, location, NO_GRACE)
    assert get_parquet_file_sizes(Path(location)).keys() == get_active_files(table)
