"""Test the query plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from logweir.plans.concurrency import run_concurrently
from logweir.plans.ranges import sort_evenly
from logweir.plans.scratch import cached, materialize, create_scratch_folder
from logweir.plans.sizing import fits_broadcast, materialize_if_large
from logweir.plans.skew import in_skewed_bucket
from logweir.queries import fleet, query_log, storage
from logweir.queries.catalog import QUERIES, discover_queries
from logweir.reports import statements
from logweir.sources.feeds import read_feed
from tests.support import assert_matches_sql, at, get_physical_plan, to_tuples


@pytest.mark.parametrize("name", discover_queries(query_log, storage, fleet))
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("load_analysis_approx", "GreaterThanOrEqual(event_time", "query_text"),
        ("errors_hourly", "GreaterThan(event_time", "profile_events"),
        ("slow_query_drilldown", "EqualTo(normalized_query_hash", "query_text"),
        ("parts_per_partition", "EqualTo(table_name,trips)", "part_name"),
        ("new_parts_per_minute", "EqualTo(part_log.event_type,NewPart)", "db_name"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, unread
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert any(pushed in line for line in re.findall("PushedFilters.*", plan))
    assert not any(unread in line for line in re.findall("ReadSchema.*", plan))


def test_load_report_scans_query_log_once(spark, sample_dir):
    with patch(
        "logweir.reports.load.materialize", wraps=materialize
    ) as materialize_spy:
        report_df = query_log.load_analysis(spark, sample_dir)
    first_pass_plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert (
        first_pass_plan.count("ReadSchema") == 1 and "query_text" not in first_pass_plan
    )
    assert "GreaterThanOrEqual(event_time" in first_pass_plan
    assert not any("query_log" in file for file in report_df.inputFiles())


def test_latency_trend_pushes_time_filter_to_query_text_scans(spark, sample_dir):
    plan = get_physical_plan(query_log.latency_trend(spark, sample_dir))
    scan_filters = re.findall("PushedFilters(.*)\nReadSchema.*query_text", plan)
    assert scan_filters and all(
        "LessThan(event_time" in filters for filters in scan_filters
    )


def test_distributed_query_cost_uses_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_physical_plan(query_log.distributed_query_cost(spark, sample_dir))
    operators = re.findall(
        r"^\(\d+\) (Scan|\w*Exchange|Sort|\w*HashAggregate)\b", plan, re.MULTILINE
    )
    assert operators == ["Scan", "Exchange", "Sort"]


def test_skewed_statement_is_not_shuffled_to_single_task(spark, sample_dir, tmp_path):
    is_hot = F.pmod(F.xxhash64("query_id"), F.lit(5)) == 0
    hot_key = {"initial_query_id": "hot", "initial_query_start_time": at("2024-06-01")}
    log_df = read_feed(spark, sample_dir, "query_log").withColumns(
        {
            name: F.when(is_hot, value).otherwise(F.col(name))
            for name, value in hot_key.items()
        }
    )
    log_df.write.parquet(f"{tmp_path}/query_log.parquet")
    with patch.object(
        statements, "_subtotals_per_run", wraps=statements._subtotals_per_run
    ) as spy:
        costs_df = query_log.distributed_query_cost(spark, str(tmp_path))
    non_skewed_df = spy.call_args.args[0]
    assert (
        not non_skewed_df.isEmpty()
        and non_skewed_df.where("initial_query_id = 'hot'").isEmpty()
    )
    assert (
        assert_matches_sql(
            costs_df, query_log.DISTRIBUTED_QUERY_COST_SQL, str(tmp_path)
        )
        > 1
    )


@pytest.mark.parametrize("key", ["-1", "null"])
@pytest.mark.parametrize(("partitions", "is_hot"), [(2, False), (200, True)])
def test_skew_threshold_decreases_with_more_partitions(
    spark, configure, key, partitions, is_hot
):
    configure("spark.sql.shuffle.partitions", str(partitions))
    df = spark.range(100_000).selectExpr(f"if(id < 300, {key}, id) AS key")
    is_skewed = in_skewed_bucket(df, "key")
    skewed_count = df.where(is_skewed).count()
    assert 300 <= skewed_count < 400 if is_hot else skewed_count == 0
    assert df.where(~is_skewed).count() == 100_000 - skewed_count


def test_sort_evenly_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 64_000, 1, 64).selectExpr("if(id % 2 = 0, 1000, id) AS key")
    sorted_rows = to_tuples(
        sort_evenly(df, "key").withColumn("task", F.spark_partition_id())
    )
    assert [key for key, _ in sorted_rows] == sorted(key for key, _ in sorted_rows)
    assert len({partition_id for key, partition_id in sorted_rows if key == 1000}) >= 3


def test_small_aggregate_is_broadcastable_after_materialization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100KB")
    df = spark.range(500_000)
    small_df, large_df = (
        df.selectExpr(f"xxhash64(id % {n})").distinct() for n in (3, 500_000)
    )
    assert not fits_broadcast(small_df) and fits_broadcast(
        materialize_if_large(small_df, "test")
    )
    assert not fits_broadcast(materialize_if_large(large_df, "test"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = Mock(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")


def test_small_cached_batch_is_coalesced_and_unpersisted(spark, configure):
    configure("spark.sql.shuffle.partitions", "200")
    with cached(spark.range(100).selectExpr("id % 50").distinct()) as batch_df:
        assert batch_df.select(F.spark_partition_id()).distinct().count() == 1
    assert not batch_df.storageLevel.useMemory


def test_concurrent_jobs_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "caller")
    assert (
        run_concurrently(spark, [lambda: context.getLocalProperty("owner")] * 2)
        == ["caller"] * 2
    )
    context.setLocalProperty("owner", None)
