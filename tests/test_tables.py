import json
import shutil
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from logweir.functions.utc import utc_date_sql
from logweir.maintenance.compaction import compact
from logweir.operators.reducers import LatestRecordReducer, TotalsReducer
from logweir.storage import ManagedFolders, Storage
from logweir.tables.keyed import KeyedTable
from logweir.tables.sharded import ShardedTable
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table, append_to_tables
from logweir.tables.versions import CHECKPOINT_INTERVAL, FileGroup, TransactionId
from tests.support import (
    assert_files_sorted,
    assert_rows_equal,
    at,
    make_df,
    get_physical_plan,
    stop_before_commit,
)

NUMBERS_SPEC = TableSpec("id bigint", order_by=("id",))

EVENTS_SPEC = TableSpec(
    "time timestamp, uid bigint, day date",
    order_by=("uid",),
    partition_by="day",
    derived={"day": utc_date_sql("time")},
    aliases={"next_uid": "uid + 1"},
)


def ids(*values):
    return [(value,) for value in values]


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "odd [name] {1}+%")


def test_create_keep_replace_and_truncate(spark, location):
    table = Table.create(spark, location, NUMBERS_SPEC)
    table.append(spark.range(2))
    with pytest.raises(FileExistsError):
        Table.create(spark, location, EVENTS_SPEC)
    assert_rows_equal(
        Table.create(spark, location, NUMBERS_SPEC, "keep").read(), ids(0, 1)
    )
    table.truncate()
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.append(spark.range(1))
    Table.create(spark, location, EVENTS_SPEC, "replace")
    assert table.spec == EVENTS_SPEC and table.read().isEmpty()


def test_invalid_specs_and_missing_tables_raise(spark, location):
    with pytest.raises(ValueError, match="no column named di"):
        Table.create(spark, location, replace(NUMBERS_SPEC, order_by=("di",)))
    with pytest.raises(ValueError, match="reserved"):
        Table.create(spark, location, TableSpec("write_id int"))
    with pytest.raises(FileNotFoundError):
        Table.open(spark, location)


@pytest.mark.parametrize("spread", [None, *WriteDistribution])
def test_files_are_partitioned_sorted_compressed_and_prunable(
    spark, tmp_path, configure, spread
):
    configure("spark.sql.parquet.outputTimestampType", "INT96")
    rows = [(at(f"2020-01-0{uid % 2 + 1} 23:30"), uid) for uid in range(50, 0, -1)] + [
        (None, 0)
    ]
    table = Table.create(spark, str(tmp_path), replace(EVENTS_SPEC, spread=spread))
    table.append(make_df(spark, "time timestamp, uid int", rows).select("uid", "time"))

    assert table.partitions.keys() == {"2020-01-01", "2020-01-02", None}
    expected = [(time, uid, time and time.date(), uid + 1) for time, uid in rows]
    assert_rows_equal(table.read("next_uid"), expected)
    assert_files_sorted(table)
    footer = pq.read_metadata(min(table.read().inputFiles()))
    time_chunk = footer.row_group(0).column(0)
    assert footer.schema.names == ["time", "uid"]
    assert time_chunk.compression == "ZSTD" and time_chunk.statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    single_day_df = table.read().filter(f"day = '{date(2020, 1, 1)}'")
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


@pytest.mark.parametrize(
    "spread", [WriteDistribution.BY_SIZE, WriteDistribution.BY_KEY_RANGE]
)
def test_identical_rows_in_skewed_partition_are_split_across_tasks(
    spark, tmp_path, configure, spread
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    spec = TableSpec("part int, key int", ("key",), partition_by="part", spread=spread)
    table = Table.create(spark, str(tmp_path), spec)
    table.append(
        spark.range(0, 400_000, numPartitions=16).selectExpr("1 AS part", "7 AS key")
    )
    row_counts = [pq.read_metadata(file).num_rows for file in table.read().inputFiles()]
    assert sum(row_counts) == 400_000 and max(row_counts) <= 100_000


def test_append_with_transaction_id_is_idempotent(spark, location):
    Table.create(spark, location, NUMBERS_SPEC)
    for row_id, txn_id in enumerate([("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]):
        Table.open(spark, location).append(
            spark.range(row_id, row_id + 1), TransactionId(*txn_id)
        )
    assert_rows_equal(Table.open(spark, location).read(), ids(0, 2, 3))


def test_open_loads_latest_version(spark, location):
    table = Table.create(spark, location, NUMBERS_SPEC)
    for sequence in range(20):
        table.commit(ticket=TransactionId("writer", sequence))
        reopened = Table.open(spark, location)
        assert reopened.has_applied(TransactionId("writer", sequence))
        assert not reopened.has_applied(TransactionId("writer", sequence + 1))


def test_uncommitted_write_is_invisible_and_listed_as_unused(spark, location):
    table = Table.create(spark, location, NUMBERS_SPEC)
    table.append(spark.range(1))
    with stop_before_commit():
        table.append(spark.range(5, 9))
    assert_rows_equal(table.read(), ids(0))
    assert len(table.unused_folders()) == 1


def test_rewrite_of_concurrently_dropped_file_groups_raises(spark, location):
    table = Table.create(spark, location, NUMBERS_SPEC)
    table.append(spark.range(3))
    file_groups = table.folders
    Table.open(spark, location).truncate()
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(file_groups)


def test_commits_log_deltas_and_readers_reconstruct_every_version(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), NUMBERS_SPEC)
    lagging_reader = Table.open(spark, str(tmp_path))
    for step in range(2 * CHECKPOINT_INTERVAL + 5):
        groups_to_drop = table.folders[:1] if step % 3 == 2 else None
        table.commit(
            [FileGroup(f"write_id={step}/insert_no=0", None, 1, step)], groups_to_drop
        )
        assert Table.open(spark, str(tmp_path)).folders == table.folders
        assert step % 7 or lagging_reader.folders == table.folders
    log_entries = [
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("_versions/*.json"))
    ]
    assert sum("folders" in entry for entry in log_entries) == 3
    assert (
        max(
            len(entry.get("added", [])) + len(entry.get("dropped", []))
            for entry in log_entries
        )
        == 2
    )


def test_purge_deletes_only_files_written_and_dropped_by_current_run(
    spark, location, tmp_path_factory
):
    # Copy a table to simulate one written by a previous run.
    original_dir = tmp_path_factory.mktemp("original")
    Table.create(spark, str(original_dir), NUMBERS_SPEC).append(spark.range(1))
    shutil.copytree(original_dir, location, dirs_exist_ok=True)
    table = Table.open(spark, location)
    table.append(spark.range(1))
    previous_run_path, current_run_path = (
        table.location_of(group) for group in table.folders
    )
    exists = Storage(spark).exists
    table.truncate()
    table.purge(grace_seconds=3600)
    assert exists(previous_run_path) and exists(current_run_path)
    table.purge()
    assert exists(previous_run_path) and not exists(current_run_path)


def test_unused_folders_excludes_live_data_and_other_tables(spark, tmp_path):
    spec = TableSpec("id bigint, part int", partition_by="part")
    volume = f"{tmp_path}/shared"
    table, other_table = (
        Table.create(spark, f"{tmp_path}/{name}", spec) for name in ("one", "other")
    )
    for target in (table, other_table):
        target.commit(
            add=target.stage(
                spark.range(2).selectExpr("id", "id AS part"), volume=volume
            )
        )
    (dropped_group,) = table.partition_folders([0])
    table.commit(drop=[dropped_group])
    assert table.unused_folders() == [table.location_of(dropped_group)]
    table.truncate()
    (write_dir,) = table.unused_folders()
    assert table.location_of(dropped_group) == f"{write_dir}/insert_no=0/part=0"


@pytest.mark.parametrize(("value", "broken"), [(None, "IS NOT NULL"), (-1, "id >= 0")])
def test_constraint_violation_fails_insert(spark, location, value, broken):
    table = Table.create(
        spark, location, TableSpec("id int NOT NULL", checks={"id": "id >= 0"})
    )
    with pytest.raises(Exception, match=broken):
        table.append(make_df(spark, "id int", ids(1, value)))
    assert table.read().isEmpty()


def test_unmanaged_paths_are_never_removed(spark, tmp_path):
    folders = ManagedFolders(Storage(spark))
    managed_path = folders.new(str(tmp_path), "own-")
    for path in (str(tmp_path), f"{managed_path}/..", f"{managed_path}x"):
        with pytest.raises(PermissionError):
            folders.remove(path)
    assert tmp_path.exists()


def test_retry_completes_partially_committed_sharded_insert(spark, tmp_path):
    sharded = ShardedTable.create(spark, str(tmp_path), NUMBERS_SPEC, shard_total=2)
    with stop_before_commit("shard_2"):
        sharded.append(spark.range(100), TransactionId("load", 1))
    assert 0 < sharded.read().count() < 100
    sharded.append(spark.range(100).repartition(3), TransactionId("load", 1))
    assert_rows_equal(sharded.read().drop("shard_no"), ids(*range(100)))


def get_key_ranges(files):
    keys_per_file = [
        pq.read_table(file, columns=["id"], partitioning=None)[0].to_pylist()
        for file in files
    ]
    return sorted((min(keys), max(keys)) for keys in keys_per_file)


def test_many_input_tasks_produce_few_files_with_disjoint_key_ranges(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table.create(
        spark, str(tmp_path), TableSpec("id bigint, day int", ("id",), "day")
    )
    table.append(
        spark.range(0, 9000, 1, 40).selectExpr("xxhash64(id) AS id", "id % 3 AS day")
    )
    assert 8 <= len(table.read().inputFiles()) <= 10
    for file_groups in table.partitions.values():
        ranges = get_key_ranges(table.read(folders=file_groups).inputFiles())
        assert all(prev[1] < curr[0] for prev, curr in pairwise(ranges))


def test_file_count_scales_with_insert_size(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    spec = TableSpec("id bigint, day int", ("id",), "day")
    df = spark.range(100_000).selectExpr("xxhash64(id) AS id", "1 AS day")
    large_table, small_table = (
        Table.create(spark, f"{tmp_path}/{name}", spec) for name in ("large", "small")
    )
    append_to_tables([(large_table, df), (small_table, df.filter("id % 1000 = 0"))])

    ranges = get_key_ranges(large_table.read().inputFiles())
    assert len(ranges) > 30 and all(
        prev[1] < curr[0] for prev, curr in pairwise(ranges)
    )
    assert len(small_table.read().inputFiles()) == 1
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, configure):
    schema = "id bigint, seq bigint"
    reducer = LatestRecordReducer(("id",), ("seq",), ())
    keyed = KeyedTable.by_key_range(spark, str(tmp_path), schema, reducer)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = dict.fromkeys([None, *range(400)], 5)
    keyed.merge(make_df(spark, schema, expected.items()))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(keyed.table.folders) == 8
    for keys, expected_rewrites in [([None], 1), ([0, 399, 1000], 2), ([2000], 0)]:
        files_before = set(keyed.table.read().inputFiles())
        keyed.merge(
            make_df(
                spark, "id int, seq int", [(key, seq) for key in keys for seq in (6, 1)]
            )
        )
        assert (
            len(files_before - set(keyed.table.read().inputFiles()))
            == expected_rewrites
        )
        expected |= dict.fromkeys(keys, 6)
        assert_rows_equal(keyed.table.read(), expected.items())
    assert_files_sorted(keyed.table)
    assert "Exchange" not in get_physical_plan(keyed.read())
    keyed.append(make_df(spark, schema, [(200, 2)]))
    assert_rows_equal(keyed.read(), expected.items())
    keyed.merge(make_df(spark, schema, []))
    assert_rows_equal(keyed.table.read(), expected.items())


def test_keyed_read_is_unaffected_by_compaction(spark, tmp_path):
    spec = TableSpec("key int, amount bigint", order_by=("key",))
    keyed = KeyedTable(
        Table.create(spark, str(tmp_path), spec), TotalsReducer(("key",), ("amount",))
    )
    df = make_df(
        spark, "key int, amount int, batch int", [(1, 1, 1), (1, 2, 2), (2, 1, 2)]
    )
    keyed.append_each(df, "batch")
    assert [group.insert_no for group in keyed.table.folders] == [1, 2]
    compact(keyed.table)
    assert_rows_equal(keyed.read(), [(1, 3), (2, 1)])
    keyed.compact()
    assert_rows_equal(keyed.table.read(), [(1, 3), (2, 1)])
    keyed.append(df)
    assert_rows_equal(keyed.read(), [(1, 6), (2, 2)])


def test_large_partition_is_compacted_only_after_reaching_growth_threshold(
    spark, tmp_path
):
    spec = TableSpec("key bigint, amount bigint", order_by=("key",))
    keyed = KeyedTable(
        Table.create(spark, str(tmp_path), spec), TotalsReducer(("key",), ("amount",))
    )
    for key_count, expected_group_count in [(50_000, 1), (10, 2), (20_000, 1)]:
        keyed.append(
            spark.range(key_count).selectExpr("xxhash64(id) AS key", "1 AS amount")
        )
        keyed.compact(min_growth=0.25)
        assert len(keyed.table.folders) == expected_group_count
    assert_rows_equal(
        keyed.table.read().groupBy("amount").count(),
        [(1, 30_000), (2, 19_990), (3, 10)],
    )
