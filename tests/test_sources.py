"""Test the source readers. No broker or database is running, so Spark's connectors are mocked
and the addresses are placeholders."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from logweir.jobs import fills, readings
from logweir.sources.feeds import read_parquet_stream
from logweir.sources.hosts import read_hosts
from logweir.sources.relational import read_snapshot
from logweir.sources.topics import Subscription
from tests.support import assert_rows_equal, at, write_parquet_file, make_df, to_tuples

KAFKA_RECORD_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"""


def test_kafka_ingest_reads_from_earliest_offset_and_publishes_dead_letters(
    spark, tmp_path
):
    values = [b'1,"2020-05-16 23:55:44",14.2', b"bad"]
    rows = [
        (None, value, "readings", 2, n, at("2024-01-01"))
        for n, value in enumerate(values)
    ]
    stream_df = read_parquet_stream(
        spark,
        write_parquet_file(tmp_path / "topic", KAFKA_RECORD_SCHEMA, rows),
        KAFKA_RECORD_SCHEMA,
    )
    writes = []

    def capture_write(writer, **options):
        writes.append((options, to_tuples(writer._df)))

    with (
        patch.object(DataStreamReader, "load", return_value=stream_df) as mock_load,
        patch.object(DataFrameWriter, "save", capture_write),
    ):
        locations = (
            "kafka://broker.example:9092",
            f"{tmp_path}/target",
            f"{tmp_path}/progress",
        )
        readings.ingest_readings(spark, *locations).awaitTermination()

    broker_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
    }
    read_options = {
        **broker_options,
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    assert read_options.items() <= mock_load.call_args.kwargs.items()
    position = '"topic":"readings","partition":2,"offset":1'
    dead_letter = (
        f'{{{position},"raw":"bad","error":"the record does not have 3 fields"}}'
    )
    assert writes == [
        (broker_options, [("readings-error", f"{{{position}}}", dead_letter)])
    ]
    assert (
        readings.ReadingTables.at(spark, f"{tmp_path}/target").readings.read().count()
        == 1
    )


def test_subscription_requires_either_topics_or_pattern():
    assert Subscription(pattern="a.*").kafka_options() == {"subscribePattern": "a.*"}
    for kwargs in [{}, {"topics": ["a"], "pattern": "a"}]:
        with pytest.raises(ValueError, match="either"):
            Subscription(**kwargs)


def test_jdbc_read_is_partitioned_by_key_range(spark):
    table_df = spark.range(5)
    jdbc_results = [make_df(spark, "low bigint, high bigint", [(3, 900)]), table_df]
    with patch.object(DataFrameReader, "jdbc", side_effect=jdbc_results) as mock_jdbc:
        assert (
            read_snapshot(spark, "jdbc:demo://db.example/school", "pupils", "id", "")
            is table_df
        )
    partition_options = {
        "column": "id",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 16,
    }
    assert partition_options.items() <= mock_jdbc.call_args.kwargs.items()
    assert "fetchsize" in mock_jdbc.call_args.kwargs["properties"]


def test_read_hosts_tags_rows_and_skips_unavailable_hosts_only_when_enabled(
    spark, tmp_path
):
    write_parquet_file(tmp_path / "deep" / "b" / "day=1", "n int", [(2,), (2,)])
    hosts = {
        "a": write_parquet_file(tmp_path / "a", "n int", [(1,)]),
        "a2": write_parquet_file(tmp_path / "a 2%", "n int", [(3,)]),
        "b": f"{tmp_path}/deep/b/",
        "gone": f"{tmp_path}/gone",
    }
    with pytest.raises(FileNotFoundError, match="gone"):
        read_hosts(spark, hosts, "n int")
    df = read_hosts(spark, hosts, "n int", skip_unavailable=True)
    assert_rows_equal(df, [(1, "a"), (3, "a2"), (2, "b"), (2, "b")])


def test_fill_visits_depends_on_seed_but_not_on_batching(spark, tmp_path):
    expected = to_tuples(
        fills.fill_visits(spark, f"{tmp_path}/whole", 50, seed=1).read()
    )
    fills.fill_visits(spark, f"{tmp_path}/split", 13, seed=1)
    assert_rows_equal(
        fills.fill_visits(spark, f"{tmp_path}/split", 37, start=13, seed=1).read(),
        expected,
    )
    assert set(
        to_tuples(fills.fill_visits(spark, f"{tmp_path}/other", 50).read())
    ) != set(expected)
