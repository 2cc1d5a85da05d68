"""Tests for file queue ingestion against real directories. All file contents are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logweir.jobs import file_drops, quarantine
from logweir.reports.fleet import file_timings
from logweir.sources import schemas
from tests.support import (
    make_arrow_table,
    assert_files_sorted,
    assert_rows_equal,
    at,
    stop_before_commit,
)


class FileQueueHarness:
    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        self.source = base_dir / "the bucket"
        self.target = str(base_dir / "target")

    def drop(self, name, *lines) -> Path:
        path = self.source / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        return path

    def poll(self, job, progress="progress"):
        locations = str(self.source), self.target, str(self._folder / progress)
        job(self._spark, *locations).awaitTermination()


@pytest.fixture
def bucket(spark, tmp_path):
    return FileQueueHarness(spark, tmp_path)


def make_trade_line(volume):
    return f"2001-02-03 04:05:06, {volume:03d}"


def test_stock_files_are_ingested_exactly_once_in_any_order(spark, bucket):
    bucket.drop(
        "stock/m +%.csv",
        make_trade_line(7),
        make_trade_line(7) + "\r",
        "",
        "2001-02-00 04:05:06, 1",
    )
    bucket.drop("stock/m.csv.tmp", make_trade_line(1))
    bucket.poll(file_drops.ingest_stock)
    bucket.drop("stock/m +%.csv", make_trade_line(2))
    os.utime(bucket.drop("stock/a.csv", make_trade_line(3)), (0, 86_400))
    bucket.drop("stock/z.csv", f"{make_trade_line(4)}\r{make_trade_line(4)}")
    with stop_before_commit("log"):
        bucket.poll(file_drops.ingest_stock)
    bucket.poll(file_drops.ingest_stock)
    bucket.poll(file_drops.ingest_stock, progress="after losing the checkpoint")

    tables = file_drops.STOCK_QUEUE.tables(spark, bucket.target)
    trade_time = at("2001-02-03 04:05:06")
    assert_rows_equal(
        tables.rows.read(),
        [("stock/m +%.csv", trade_time, 7)] * 2 + [("stock/a.csv", trade_time, 3)],
    )
    assert tables.rejects.read().count() == 3
    log_df = tables.log.read().filter("processing_start_time <= processing_end_time")
    assert [entry["poll_no"] for entry in file_timings(log_df).collect()] == [2, 2, 1]
    assert_rows_equal(
        log_df.select(log_df.columns[:5]),
        [
            ("stock/m +%.csv", 1, 2, 2, "Processed"),
            ("stock/a.csv", 2, 1, 0, "Processed"),
            ("stock/z.csv", 2, 0, 1, "Failed"),
        ],
    )


def test_interrupted_recovery_moves_quarantined_lines_exactly_once(spark, bucket):
    bucket.drop(
        "stock/a.csv",
        make_trade_line(1),
        "2001-02-03T04:05:06Z;2",
        "2001-02-03 04:05:06|3",
        "a;b",
    )
    bucket.poll(file_drops.ingest_stock)
    tables = file_drops.STOCK_QUEUE.tables(spark, bucket.target)
    with stop_before_commit("rejects"):
        quarantine.recover_trades(tables.rows, tables.rejects)
    for _ in range(2):
        quarantine.recover_trades(
            tables.rows, tables.rejects, [*quarantine.LENIENT_CORRECTIONS, "[|]=>,"]
        )
        assert_rows_equal(tables.rows.read().select("volume"), [(1,), (2,), (3,)])
        assert_rows_equal(tables.rejects.read().select("line_text"), [("a;b",)])


def test_ordered_queue_skips_out_of_order_filenames(spark, bucket):
    def write_params_file(name):
        bucket.drop(f"params/meta_1_std_{name}.csv", name + "," * 20, "too,short")

    write_params_file("c")
    write_params_file("b")
    bucket.drop("params/meta_9_test_z.csv", "z" + "," * 20)
    bucket.poll(file_drops.ingest_parameters)
    write_params_file("a")
    write_params_file("d")
    with stop_before_commit("rejects"):
        bucket.poll(file_drops.ingest_parameters)
    bucket.poll(file_drops.ingest_parameters)

    tables = file_drops.PARAMETER_QUEUE.tables(spark, bucket.target)
    assert_rows_equal(
        tables.rows.read().select("parameter_id", "tag_id"), [(n, "") for n in "bcd"]
    )
    assert tables.rejects.read().count() == tables.log.read().count() == 3
    assert_files_sorted(tables.rows)


def test_first_poll_without_matching_files_does_not_block_ordered_queue(spark, bucket):
    log_line = '192.0.2.1 - - [10/Oct/2023:13:55:36 +0000] "GET /a HTTP/1.1" 200 512 "-" "Demo/5.0"'
    bucket.drop("logs/z.log.bak", log_line)
    bucket.poll(file_drops.ingest_access_logs)
    bucket.drop("logs/a.log", log_line, "garbage")
    bucket.poll(file_drops.ingest_access_logs)
    requests_df = file_drops.ACCESS_LOG_QUEUE.tables(spark, bucket.target).rows.read()
    assert_rows_equal(
        requests_df,
        [("192.0.2.1", at("2023-10-10 13:55:36"), "GET", "/a", 200, "Demo/5.0")],
    )


def test_news_ingestion_preserves_array_columns(spark, bucket):
    for day, kids in [("0502", [1, None]), ("0430", [9]), ("0501", None)]:
        items = make_arrow_table(
            schemas.NEWS_DROP, [{"update_time": int(day), "kids": kids}]
        )
        pq.write_table(items, bucket.drop(f"news_2024{day}.parquet"))
        bucket.poll(file_drops.ingest_news)
    pq.write_table(
        items.select(["update_time"]), bucket.drop("news_20240503/_late.parquet")
    )
    bucket.poll(file_drops.ingest_news)
    news_df = file_drops.NEWS_QUEUE.tables(spark, bucket.target).rows.read()
    assert_rows_equal(
        news_df.select("update_time", "kids"), [(502, [1, None]), (501, []), (501, [])]
    )
