"""Tests for reports using small synthetic inputs and hand-calculated expected results."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from logweir.queries import upkeep
from logweir.reports import fleet, load, statements, storage, topics
from logweir.reports.log_rows import BYTES_FROM_CACHE, BYTES_FROM_STORAGE
from logweir.sources import schemas
from tests.support import assert_rows_equal, at, make_df

NOW = at("2024-06-03 18:00")


def today_at(time: str):
    return at(f"2024-06-03 {time}")


def run(query_id: str, ended, duration_ms: int, **overrides) -> dict:
    return {
        "query_id": query_id,
        "host": "h",
        "log_type": "QueryFinish",
        "user_name": "u",
        "normalized_query_hash": 1,
        "event_date": ended.date(),
        "event_time": ended,
        "event_time_microseconds": ended,
        "query_duration_ms": duration_ms,
        "memory_usage": 10,
        **overrides,
    }


def test_concurrency_peaks_count_queries_in_every_hour_they_span(spark):
    minute_ms = 60_000
    rows = [run(query_id, today_at("10:10"), 20 * minute_ms) for query_id in "abcc"]
    rows += [
        run("d", today_at("10:31"), minute_ms),
        run("e", today_at("14:30"), 120 * minute_ms),
    ]
    rows += [run("f", today_at("17:00"), 60 * minute_ms)]
    peaks = [(9, 3, 3), (10, 1, 3), (12, 1, 1), (13, 0, 1), (14, 0, 1), (16, 1, 1)]
    assert_rows_equal(
        load.concurrency_peaks(make_df(spark, schemas.QUERY_LOG, rows)),
        [
            ("h", today_at(f"{hour:02d}:00"), started, peak, 10 * peak)
            for hour, started, peak in peaks
        ],
    )


def test_latency_is_compared_with_previous_week(spark):
    baseline_time = NOW - timedelta(days=1, seconds=1)
    rows = [run(f"old{ms}", baseline_time, ms, read_rows=10) for ms in range(1, 11)]
    rows += [
        run(f"new{ms}", NOW - timedelta(days=1), ms, read_rows=25) for ms in (9, 18, 18)
    ]
    rows += [run("only recent", NOW, 5, normalized_query_hash=2, read_rows=1)]
    result_df = load.latency_changes(make_df(spark, schemas.QUERY_LOG, rows), NOW)
    assert_rows_equal(result_df, [(1, 10, 2, 9, 18, 2.0, 1, 2.5)])


def test_cache_usage_aggregates_finished_queries(spark):
    rows = [
        run(
            "a",
            NOW,
            1,
            profile_events=[(BYTES_FROM_CACHE, 30), (BYTES_FROM_STORAGE, 4)],
        ),
        run("b", NOW, 1, profile_events=[(BYTES_FROM_STORAGE, 6)]),
        run(
            "c", NOW, 1, profile_events=[(BYTES_FROM_CACHE, 99)], log_type="QueryStart"
        ),
        run("d", NOW, 1, host="idle"),
    ]
    result_df = load.cache_use(make_df(spark, schemas.QUERY_LOG, rows)).drop(
        "event_date"
    )
    assert_rows_equal(result_df, [("h", 30, 10, 0.75), ("idle", 0, 0, None)])


def test_query_is_lost_after_one_hour_without_end_event_on_same_host(spark):
    start_times = {
        "ended": "10:00",
        "elsewhere": "10:00",
        "due": "17:00",
        "recent": "17:00:01",
    }
    rows = [
        run(query_id, today_at(time), 0, log_type="QueryStart")
        for query_id, time in start_times.items()
    ]
    rows += [run("ended", NOW, 1), run("elsewhere", NOW, 1, host="other")]
    result_df = statements.lost_runs(make_df(spark, schemas.QUERY_LOG, rows), NOW)
    assert_rows_equal(result_df.select("query_id"), [("elsewhere",), ("due",)])


@pytest.mark.parametrize("copies", [1, 2, 300], ids=["once", "twice", "crowded"])
def test_statement_costs_with_nulls_ties_and_reused_ids(spark, configure, copies):
    def make_subquery(
        initial_query_id, host, duration_ms, query_id="q", ended=NOW, **overrides
    ) -> dict:
        defaults = {
            "initial_query_id": initial_query_id,
            "initial_query_start_time": NOW,
            "host": host,
        }
        return run(query_id, ended, duration_ms, **defaults | overrides)

    configure("spark.sql.shuffle.partitions", "64")
    variants = [
        {},
        {"query_id": None},
        {"ended": today_at("17:00")},
        {"memory_usage": 5},
    ]
    variants += [{"read_rows": 7}, {"exception_text": ""}, {"exception_text": "failed"}]
    variants += [
        {"log_type": log_type}
        for log_type in ("ExceptionBeforeStart", "QueryStart", None)
    ]
    rows = [make_subquery("reused", "a", 1, **variant) for variant in variants]
    rows += [make_subquery("reused", "a", 2), make_subquery("reused", "B", 2)]
    rows += [
        make_subquery("reused", "c", 9, initial_query_start_time=today_at("12:00"))
    ]
    rows += [make_subquery("one host", "a", 1), make_subquery("one host", "a", 2)]
    rows += [
        make_subquery(None, host, 3, initial_query_start_time=None)
        for host in (None, "")
    ]
    rows += [
        make_subquery("partly timed", "a", None),
        make_subquery("partly timed", "a", 1),
    ]
    rows += [
        make_subquery("partly timed", "b", 2),
        make_subquery("untimed", "a", 4),
        make_subquery("untimed", "b", None),
    ]
    assert_rows_equal(
        statements.fan_out_costs(make_df(spark, schemas.QUERY_LOG, rows * copies)),
        [
            ("reused", NOW, 10, 2, 1, 7, 95, 2, "B"),
            (None, None, 2, 2, 0, None, 20, 3, None),
            ("partly timed", NOW, 3, 2, 0, None, 30, 2, "b"),
            ("untimed", NOW, 2, 2, 0, None, 20, 4, "b"),
        ],
    )


@pytest.mark.parametrize("hosts", ["", "ab"])
def test_statement_costs_are_empty_without_completed_queries(spark, hosts):
    rows = [run("q", NOW, 0, host=host, log_type="QueryStart") for host in hosts]
    assert_rows_equal(
        statements.fan_out_costs(make_df(spark, schemas.QUERY_LOG, rows)), []
    )


def test_replica_balance_reports_share_of_shard_selects(spark):
    rows = [
        run("q", NOW, 1, host=host, query_kind="Select", read_rows=2) for host in "aaab"
    ]
    parts_df = make_df(
        spark,
        schemas.STORAGE_PARTS,
        [{"shard_name": "s", "host": host} for host in "aabc"],
    )
    result_df = storage.replica_balance(
        make_df(spark, schemas.QUERY_LOG, rows), parts_df
    ).drop("shard_name")
    assert_rows_equal(
        result_df, [("a", 3, 3, 6, 0.75), ("b", 3, 1, 2, 0.25), ("c", 3, 0, 0, 0.0)]
    )


def test_detects_gaps_between_received_offsets(spark):
    rows = [
        {"topic": "t", "partition_no": 0, "msg_offset": n}
        for n in (5, 5, 5, 6, 9, 10**9)
    ]
    result_df = topics.delivery_gaps(make_df(spark, schemas.TOPIC_MESSAGES, rows))
    assert_rows_equal(result_df, [("t", 0, 4, 2, 2, 10**9 - 8, 10**9 - 10)])


def test_downtimes_distinguish_shutdowns_from_crashes(spark):
    def make_log_row(time: str, message: str) -> dict:
        entry = {
            "thread_name": "server-main",
            "logger_name": "Application",
            "message": message,
        }
        return {
            "host": "h",
            "kind": "text_log",
            "event_time": today_at(time),
            "text_log": entry,
        }

    rows = [
        make_log_row(time, fleet.STARTUP_KEYWORD)
        for time in ("01:00", "03:01", "09:00")
    ]
    rows.append(make_log_row("02:59", fleet.SHUTDOWN_KEYWORD))
    result_df = fleet.downtimes(make_df(spark, schemas.NODE_TELEMETRY, rows)).drop(
        "host"
    )
    expected = [
        ("01:00", "unknown", None),
        ("03:01", "shutdown", 120),
        ("09:00", "crash", None),
    ]
    assert_rows_equal(result_df, [(today_at(time), *rest) for time, *rest in expected])


def test_write_amplification_is_ratio_of_written_to_inserted_bytes(spark):
    events = [("NewPart", 6), ("NewPart", 4), ("MergeParts", 25), ("RemovePart", 99)]
    rows = [
        {
            "kind": "part_log",
            "part_log": {"event_type": event_type, "size_in_bytes": size},
        }
        for event_type, size in events
    ]
    result_df = fleet.write_amplification(make_df(spark, schemas.NODE_TELEMETRY, rows))
    assert_rows_equal(result_df.select("inserted_bytes", "amplification"), [(10, 3.5)])


def test_dropped_partition_is_missing_until_restored(spark, sample_dir):
    def count_partition_rows() -> int:
        df = upkeep.restore_from_backup(spark, sample_dir)
        return df.filter("partition_date = '2024-06-01'").count()

    with patch.object(upkeep, "restore_partition"):
        assert count_partition_rows() == 0
    assert count_partition_rows() > 0
