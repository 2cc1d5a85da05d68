from datetime import date, timedelta
from unittest.mock import patch

import pytest

from logweir.maintenance import backup
from logweir.maintenance.compaction import compact, compact_recent
from logweir.maintenance.inventory import take_inventory
from logweir.maintenance.mutations import (
    apply_mutations,
    list_mutations,
    submit_mutation,
)
from logweir.maintenance.retention import expire
from logweir.maintenance.skipping import TokenIndex, ValueSetIndex
from logweir.maintenance.sorted_copy import SortedCopy
from logweir.maintenance.tiering import Tier, TieredTable
from logweir.reports.fleet import column_compression
from logweir.reports.storage import database_summary
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from tests.support import (
    assert_files_sorted,
    assert_rows_equal,
    at,
    make_df,
    stop_before_commit,
)

NOW = at("2024-06-03 18:00")


@pytest.fixture
def filled(spark, tmp_path):
    """Return a factory that creates a table and appends each batch of rows separately."""

    def create_table(spec, *batches):
        table = Table.create(spark, str(tmp_path / "db" / "table"), spec)
        for rows in batches:
            table.append(make_df(spark, spec.columns, rows))
        return table

    return create_table


def test_compaction_merges_only_fragmented_partitions_and_is_idempotent(filled):
    batches = [[(1, 3), (1, None), (2, 9)], [(1, 3), (1, 1)]]
    table = filled(TableSpec("part int, key int", ("key",), "part"), *batches)
    unfragmented_partition = table.partitions["2"]
    with stop_before_commit():
        compact(table)
    assert_rows_equal(table.read(), batches[0] + batches[1])

    compact(table)
    compacted_folders = table.folders
    assert [folder.file_total for folder in compacted_folders] == [
        1,
        1,
    ] and table.partitions["2"] == unfragmented_partition
    assert_rows_equal(table.read(), batches[0] + batches[1])
    assert_files_sorted(table)
    compact(table)
    assert table.folders == compacted_folders


def test_compact_recent_skips_large_folder_and_compact_honors_target_file_size(
    spark, filled
):
    table = filled(TableSpec("key bigint", ("key",)), [(1,)], [(2,)], [(3,)])
    table.append(spark.range(0, 40_000, 1, 2).selectExpr("xxhash64(id) AS key"))
    large_folder = table.folders[-1]
    compact_recent(table, min_folders=3)
    assert len(table.folders) == 2 and large_folder in table.folders
    files_before = table.read().inputFiles()
    compact(table, file_bytes=large_folder.size_bytes // 4)
    files_after = table.read().inputFiles()
    assert (
        len(files_after) == 5
        and not set(files_after) & set(files_before)
        and table.read().count() == 40_003
    )


def test_mutations_apply_in_order_to_preexisting_rows_only(spark, filled):
    table = filled(
        TableSpec("day int, n int", partition_by="day"), [(1, 1), (1, None), (2, 9)]
    )
    unaffected_partition = table.partitions["2"]
    submit_mutation(table, "n = 1", ["n = n + 1"])
    table.append(make_df(spark, table.spec.columns, [(1, 1), (1, 2), (1, 4)]))
    submit_mutation(table, "n = 2", delete=True)
    submit_mutation(table, "n = 4", ["day = n", "n = day"])
    table.append(make_df(spark, table.spec.columns, [(1, 2)]))
    with pytest.raises(RuntimeError, match="pending mutations"):
        table.rewrite(table.folders)
    with stop_before_commit():
        apply_mutations(table)
    assert_rows_equal(list_mutations(table).select("is_done"), [(False,)] * 3)
    for _ in range(2):
        apply_mutations(Table.open(spark, table.location))
        assert_rows_equal(table.read(), [(1, None), (2, 9), (1, 1), (4, 1), (1, 2)])
    assert table.partitions["2"] == unaffected_partition
    assert_rows_equal(list_mutations(table).select("is_done"), [(True,)] * 3)


def test_retention_deletes_expired_partitions_from_storage(filled, tmp_path):
    retained_rows = [(date(2024, 5, 5), 2), (date(2030, 1, 1), 3), (None, 4)]
    table = filled(
        TableSpec("day date, n int", partition_by="day"),
        [(date(2024, 5, 4), 1), *retained_rows],
    )
    for _ in range(2):
        expire(table, "day", timedelta(days=30), NOW)
        assert_rows_equal(table.read(), retained_rows)
    assert not list(tmp_path.rglob("day=2024-05-04"))


def test_retention_by_time_rewrites_only_folders_with_expired_rows(filled):
    hour = timedelta(hours=1)
    retained_rows = [(NOW - hour + timedelta(microseconds=1),), (None,)]
    table = filled(
        TableSpec("time timestamp"), [(NOW,)], [(NOW - hour,), *retained_rows]
    )
    unexpired_folder = table.folders[0]
    expire(table, "time", hour, NOW)
    assert_rows_equal(table.read(), [(NOW,), *retained_rows])
    assert unexpired_folder in table.folders


def test_rows_move_between_tiers_as_rules_and_time_change(filled, tmp_path):
    ages = [-5, 9, 10, 19, 20]
    rows = [(age, NOW - timedelta(seconds=age)) for age in ages] + [(None, None)]
    table = filled(TableSpec("age int, time timestamp", ("time",)), rows)
    warm = Tier("warm", timedelta(seconds=10), str(tmp_path / "warm"))
    cold = Tier("cold", timedelta(seconds=20), str(tmp_path / "cold"))

    def assert_tiers(tiered_table, *expected_tiers):
        assert_rows_equal(
            tiered_table.read().drop("time"),
            zip([*ages, None], expected_tiers, strict=True),
        )

    two_tier_table = TieredTable(table, "time", [Tier("hot"), cold])
    two_tier_table.apply_rules(NOW)
    assert_tiers(two_tier_table, "hot", "hot", "hot", "hot", "cold", "hot")

    three_tier_table = TieredTable(table, "time", [cold, warm, Tier("hot")])
    with stop_before_commit():
        three_tier_table.apply_rules(NOW)
    assert_tiers(three_tier_table, "hot", "hot", "hot", "hot", "cold", "hot")
    three_tier_table.apply_rules(NOW)
    folders_before_rerun = table.folders
    three_tier_table.apply_rules(NOW)
    assert table.folders == folders_before_rerun
    assert_tiers(three_tier_table, "hot", "hot", "warm", "warm", "cold", "hot")
    assert_files_sorted(table)

    two_tier_table.apply_rules(NOW + timedelta(seconds=1))
    compact(table)
    assert len(table.folders) == 2
    assert_tiers(two_tier_table, "hot", "hot", "hot", "cold", "cold", "hot")


NESTED_SPEC = TableSpec(
    "day int, a string, b string, counters map<string,array<int>>", partition_by="day"
)


def test_partition_backup_is_complete_and_restorable(spark, filled, tmp_path):
    first_day_rows = [
        (1, "x", None, [("k", [1, None])]),
        (1, None, None, None),
        (1, None, None, None),
    ]
    table = filled(NESTED_SPEC, [*first_day_rows, (2, "y", "y", [])])
    destination = str(tmp_path / "backup")
    with stop_before_commit():
        backup.back_up_partition(table, "1", destination)
    backup_table = backup.back_up_partition(table, "1", destination)
    assert_rows_equal(
        spark.read.parquet(*backup_table.read().inputFiles()), first_day_rows
    )
    with pytest.raises(FileExistsError):
        backup.back_up_partition(table, "2", destination)
    assert (
        backup.back_up_partition(table, "3", str(tmp_path / "empty")).read().isEmpty()
    )

    table.append(make_df(spark, NESTED_SPEC.columns, [(1, "unwanted", None, None)]))
    backup.restore_partition(table, backup_table)
    assert_rows_equal(table.read(), [*first_day_rows, (2, "y", "y", [])])


def test_verification_detects_changed_null_positions_and_duplicate_counts(spark):
    row = (1, "x", None, [("k", [1, None])])
    other_row = (1, "y", None, [])
    original_df = make_df(spark, NESTED_SPEC.columns, [row, row, other_row])
    variants = [other_row, (1, None, "x", row[3]), (1, "x", None, [("k", [None, 1])])]
    for changed_row in variants:
        assert not backup.same_rows(
            original_df,
            make_df(spark, NESTED_SPEC.columns, [row, changed_row, other_row]),
        )
    assert backup.same_rows(
        original_df, make_df(spark, NESTED_SPEC.columns, [other_row, row, row])
    )


def test_backup_is_not_committed_when_verification_fails(spark, filled, tmp_path):
    table = filled(NESTED_SPEC, [(1, "x", None, None)])
    failing_check = patch.object(backup, "same_rows", return_value=False)
    with failing_check, pytest.raises(backup.BackupMismatch):
        backup.back_up_partition(table, "1", str(tmp_path / "backup"))
    assert Table.open(spark, str(tmp_path / "backup")).read().isEmpty()


def test_sorted_copy_lookup_returns_all_matches_even_when_stale(
    spark, filled, tmp_path
):
    spec = TableSpec("agent string, name string", order_by=("agent",))
    table = filled(spec, [("b", "test"), ("a", "Test")])
    sorted_copy = SortedCopy(table, str(tmp_path / "by_name"), ["name"])
    sorted_copy.append(make_df(spark, spec.columns, [("c", "test"), ("d", "a")]))
    assert all(
        "/by_name/" in file for file in sorted_copy.lookup("name", "test").inputFiles()
    )
    assert_files_sorted(sorted_copy.side)

    matches = [("b", "test"), ("c", "test"), ("c", "test")]
    table.append(make_df(spark, spec.columns, [("c", "test")]))
    assert_rows_equal(sorted_copy.lookup("name", "test"), matches)
    compact(table)
    assert_rows_equal(sorted_copy.lookup("name", "test"), matches)
    sorted_copy.refresh()
    assert_rows_equal(sorted_copy.lookup("name", "test"), matches)
    assert sorted_copy.side.read().count() == 5
    assert_rows_equal(sorted_copy.lookup("agent", "a"), [("a", "Test")])


def test_value_set_index_skips_files_unless_overflowed_or_unindexed(
    spark, filled, tmp_path
):
    table = filled(TableSpec("id bigint, code bigint", ("id",)))
    code_expr = "CASE id div 100 WHEN 0 THEN 1000 + id WHEN 1 THEN NULL ELSE id div 25 END AS code"
    table.append(spark.range(0, 1000, numPartitions=10).selectExpr("id", code_expr))
    index = ValueSetIndex(table, str(tmp_path / "index"), "code", max_values=4)
    index.refresh()
    table.append(
        spark.range(0, 1, numPartitions=1).selectExpr("-1 AS id", "12 AS code")
    )

    result = index.lookup([12, 39])
    expected = [(-1, 12), *((n, n // 25) for n in range(1000) if n // 25 in (12, 39))]
    assert_rows_equal(result, expected)
    assert len(result.inputFiles()) == 4
    assert (
        len(index.lookup(range(8, 40)).inputFiles())
        == len(table.read().inputFiles()) - 1
    )
    with pytest.raises(FileExistsError):
        ValueSetIndex(table, str(tmp_path / "index"), "id")


def test_token_index_skips_files_for_tokens_but_not_for_substrings(
    spark, filled, tmp_path
):
    table = filled(TableSpec("id bigint, route string"))
    route_expr = "if(id = 5, NULL, concat('all,t', id, '_é', id % 7)) AS route"
    table.append(spark.range(0, 40_000, numPartitions=20).selectExpr("id", route_expr))
    index = TokenIndex(table, str(tmp_path / "index"), "route")
    index.refresh()

    for row_id in (0, 3_999, 39_999):
        result = index.lookup(f"t{row_id}")
        assert_rows_equal(result.select("id"), [(row_id,)])
        assert len(result.inputFiles()) <= 2
    assert index.lookup("all").count() == 39_999
    assert index.search_substring("t3999").count() == 11
    table.append(make_df(spark, table.spec.columns, [(-1, "late")]))
    assert_rows_equal(index.lookup("late"), [(-1, "late")])
    index.refresh()
    assert_rows_equal(index.lookup("late"), [(-1, "late")])


def test_storage_reports_from_inventory(filled, tmp_path):
    long_text = "z" * 100_000
    table = filled(
        NESTED_SPEC,
        [(1, long_text, "", None), (1, None, "", [])],
        [(2, None, "", None)],
    )
    inventory = take_inventory(table, str(tmp_path / "listings"))
    column_stats_df = inventory.columns.read().filter("partition_name = '1'")
    assert_rows_equal(
        column_stats_df.select("col_name", "row_total", "null_total"),
        [("a", 2, 1), ("b", 2, 0), ("counters", 2, 1)],
    )
    files_df = inventory.files.read()
    summary = database_summary(files_df, "db").first()
    assert (
        summary["part_count"],
        summary["partition_count"],
        summary["row_total"],
    ) == (2, 2, 3)
    assert_rows_equal(
        files_df.select("bytes_on_disk"),
        [(folder.size_bytes,) for folder in table.folders],
    )
    compression = column_compression(inventory.columns.read(), "db").first()
    assert compression["compressed_bytes"] == summary["compressed_bytes"]
    assert compression["ratio"] < 0.5
