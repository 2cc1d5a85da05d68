"""Tests for streaming jobs across batches, failures and restarts. All test data is synthetic."""

import json
import time
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from logweir.jobs import (
    audience,
    configured_topics,
    domain_views,
    log_summaries,
    messages,
    orders,
    page_hits,
    readings,
    visits,
)
from logweir.maintenance.compaction import compact
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream
from logweir.streaming import views
from logweir.streaming.counts import get_latest_count
from logweir.streaming.dictionary import RefreshingDictionary
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from tests.models import encode_avro_message
from tests.support import (
    assert_files_sorted,
    assert_rows_equal,
    at,
    write_parquet_file,
    make_df,
    stop_before_commit,
)


class StreamHarness:
    """Run streaming jobs against temporary source, target and checkpoint directories."""

    def __init__(self, spark, base_dir, columns):
        self._spark = spark
        self._folder = base_dir / "source"
        self._columns = columns
        self.target = str(base_dir / "target")
        self.locations = str(self._folder), self.target, str(base_dir / "progress")

    def send(self, *rows):
        write_parquet_file(self._folder, self._columns, rows)

    def run(self, job, **options):
        job(self._spark, *self.locations, **options).awaitTermination()


def make_message(offset, value, topic="readings", partition=0):
    return (
        topic,
        partition,
        offset,
        at(f"2024-01-{abs(offset) % 28 + 1:02d}"),
        None,
        value,
    )


def make_sensor_message(offset, partition=0):
    return make_message(
        offset, f'{offset},"2020-05-31 23:55:44",14.2'.encode(), partition=partition
    )


@pytest.mark.parametrize("stop_at", ["outbox", "positions"])
def test_readings_are_ingested_exactly_once_after_redelivery_and_failure(
    spark, tmp_path, stop_at
):
    harness = StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)
    malformed = make_message(3, b'4,"badmessage",12.3')
    harness.send(
        make_sensor_message(0),
        make_sensor_message(63),
        make_sensor_message(63),
        make_sensor_message(200),
        malformed,
        make_message(9, b"", "other"),
    )
    harness.run(readings.ingest_readings)
    harness.send(
        make_sensor_message(63),
        malformed,
        make_sensor_message(1),
        make_sensor_message(64),
        make_sensor_message(-1),
        make_sensor_message(0, partition=1),
    )
    harness.send(make_message(5, None))
    with stop_before_commit(stop_at):
        harness.run(readings.ingest_readings)
    harness.send(make_sensor_message(64), make_sensor_message(200))
    harness.run(readings.ingest_readings)

    tables = readings.ReadingTables.at(spark, harness.target)
    values = at("2020-05-31 23:55:44"), Decimal("14.20"), 202005, date(2020, 5, 31)
    partition_offsets = [(0, -1), (0, 0), (0, 1), (0, 63), (0, 64), (0, 200), (1, 0)]
    assert_rows_equal(
        tables.readings.read("reading_date"),
        [(p, n, n, *values) for p, n in partition_offsets],
    )
    assert_rows_equal(
        tables.dead_letters(),
        [
            (
                "readings",
                0,
                3,
                '4,"badmessage",12.3',
                "reading_time is no valid timestamp",
            ),
            ("readings", 0, 5, "", "the record is null"),
        ],
    )
    assert_files_sorted(tables.readings)


def test_replay_stops_the_consumer_and_rebuilds_both_tables(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)
    harness.send(
        make_sensor_message(1),
        make_sensor_message(2),
        make_message(7, b"?"),
        make_message(4, b"?", partition=1),
    )
    consumer = readings.ingest_readings(spark, *harness.locations, follow=True)
    consumer.processAllAvailable()
    tables = readings.ReadingTables.at(spark, harness.target)
    tables.readings.append(tables.readings.read())

    harness.run(readings.replay_readings)
    assert not consumer.isActive
    harness.run(readings.ingest_readings)
    expected = [(0, 2, 1, 1, 7, Decimal("28.40")), (1, 0, 1, 4, 4, Decimal("0.00"))]
    assert_rows_equal(readings.reconcile_offsets(tables), expected)


def test_router_sends_each_message_to_one_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)
    user = encode_avro_message(3, 5, "u", "r", "g", 1, "gold")
    pageview = encode_avro_message(2, 6, "u", "p")
    harness.send(
        make_message(1, user, "datagen_users"),
        make_message(2, pageview, "datagen_users"),
    )
    with stop_before_commit("rejected"):
        harness.run(audience.route_topics, pattern="datagen_.*")
    harness.send(
        make_message(1, user, "datagen_users"),
        *(
            make_message(1, pageview, topic)
            for topic in ("datagen_pageviews", "datagen_x", "old_datagen_x")
        ),
    )
    harness.run(audience.route_topics, pattern="datagen_.*")

    def read_table(name):
        return Table.open(spark, f"{harness.target}/{name}").read()

    assert_rows_equal(read_table("datagen_users"), [(0, 1, "u", 5, "g", "r")])
    assert_rows_equal(read_table("datagen_pageviews"), [(0, 1, 6, "u", "p")])
    assert_rows_equal(
        read_table("rejected"),
        [
            (
                "datagen_users",
                0,
                2,
                pageview,
                "datagen_users does not take this schema",
            ),
            ("datagen_x", 0, 1, pageview, "the topic has no table"),
        ],
    )


def test_cascading_rollup_handles_late_rows_and_failure_between_commits(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, schemas.HOURLY_VIEWS)
    harness.send(("a", at("2020-01-01"), 6, 1), ("a", at("2019-02-02"), 2, 1))
    harness.run(domain_views.roll_up_views)
    harness.send(("a", at("2019-02-01"), 3, 2), (None, at("2019-12-31 23:00"), None, 2))
    with stop_before_commit("yearly"):
        harness.run(domain_views.roll_up_views)
    harness.send(("a", at("2019-01-01 10:00"), 1, 3))
    with patch.object(views, "COMPACT_AFTER_INSERTS", 3):
        harness.run(domain_views.roll_up_views)

    monthly = domain_views.monthly_table(spark, harness.target)
    monthly_totals = {
        ("a", 2019, 1): 1,
        ("a", 2019, 2): 5,
        ("a", 2020, 1): 6,
        ("", 2019, 12): 0,
    }
    expected = [
        (domain, date(year, month, 1), n)
        for (domain, year, month), n in monthly_totals.items()
    ]
    assert_rows_equal(monthly.read(), expected)
    assert_rows_equal(monthly.table.read(), expected)
    yearly = domain_views.yearly_table(spark, harness.target)
    assert_rows_equal(yearly.read(), [("a", 2019, 6), ("a", 2020, 6)])


def test_log_views_are_consistent_after_failure_between_commits(spark, tmp_path):
    def make_log_row(log_type, exception_text, query_kind="Select"):
        metrics = {
            "query_duration_ms": 5,
            "memory_usage": 7,
            "event_time": at("2024-06-01 10:59"),
        }
        return {
            "log_type": log_type,
            "exception_text": exception_text,
            "query_kind": query_kind,
            **metrics,
        }

    harness = StreamHarness(spark, tmp_path, schemas.QUERY_LOG)
    harness.send(
        make_log_row("QueryFinish", ""),
        make_log_row("QueryFinish", " "),
        make_log_row("QueryStart", "", "Show"),
    )
    with stop_before_commit("failures"):
        harness.run(log_summaries.summarize_log)
    harness.send(
        make_log_row("QueryFinish", ""),
        make_log_row("ExceptionBeforeStart", "no", "Drop"),
    )
    harness.run(log_summaries.summarize_log)
    hour = at("2024-06-01 10:00")
    expected = [(hour, "Select", 3, 15, 7, 1), (hour, "Drop", 0, 0, None, 1)]
    assert_rows_equal(log_summaries.hourly_summary(spark, harness.target), expected)


def make_cdc_event(lsn, op, order_id, item=None):
    return lsn, op, order_id, None, item, None, None


def test_stale_cdc_events_do_not_overwrite_updates_or_undo_deletes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.ORDER_CHANGES)
    snapshot = [make_cdc_event(100 + key, "snapshot", key, "old") for key in (1, 2, 3)]
    harness.send(
        *snapshot,
        make_cdc_event(20, "update", 1),
        make_cdc_event(21, "delete", 2),
        make_cdc_event(22, "delete", 4),
    )
    harness.run(orders.mirror_orders)
    late_events = [
        make_cdc_event(10, "update", 1, "late"),
        make_cdc_event(11, "update", 2, "late"),
    ]
    harness.send(
        *late_events,
        make_cdc_event(23, "insert", 4, "back"),
        make_cdc_event(24, "DELETE", 3),
    )
    harness.send(
        make_cdc_event(105, "snapshot", 5, "late part"),
        make_cdc_event(106, "snapshot", 2, "late part"),
    )
    harness.run(orders.mirror_orders)
    current_df = orders.get_current_orders(orders.orders_table(spark, harness.target))
    expected = [(1, 20, None), (3, 103, "old"), (4, 23, "back"), (5, 105, "late part")]
    assert_rows_equal(current_df.select("order_id", "lsn", "item"), expected)


def test_backlog_merge_is_idempotent(spark, tmp_path):
    ops = {
        1: ["snapshot"],
        2: ["snapshot", "update"],
        3: ["snapshot", "delete"],
        4: ["insert"],
    }
    rows = [
        make_cdc_event(10 * key + n, op, key)
        for key in ops
        for n, op in enumerate(ops[key])
    ]
    rows += [*rows, make_cdc_event(9, "delete", 5)]
    source = write_parquet_file(tmp_path / "source", schemas.ORDER_CHANGES, rows)
    target = str(tmp_path / "orders")
    outcomes = ["unchanged", "updated", "deleted", "inserted", "transient"]
    report_df = orders.merge_backlog(spark, source, target)
    assert_rows_equal(
        report_df.select("order_id", "outcome"), enumerate(outcomes, start=1)
    )
    orders.merge_backlog(spark, source, target)
    current_df = orders.get_current_orders(orders.orders_table(spark, target))
    assert_rows_equal(current_df.select("order_id", "lsn"), [(1, 10), (2, 21), (4, 40)])


def make_page_hit(seq, page=1, url=None):
    return seq, 1, page, url, None, at(f"2024-06-01 10:00:{59 - seq:02d}")


def test_replayed_upsert_batch_is_idempotent(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.PAGE_HITS)
    harness.send(
        make_page_hit(5), make_page_hit(2, url="/old"), make_page_hit(3, 2, "/b")
    )
    with (
        patch(
            "logweir.streaming.upserts.keep_tidy",
            side_effect=OSError("lost after the commit"),
        ),
        pytest.raises(Exception, match="lost after the commit"),
    ):
        harness.run(page_hits.upsert_hits)
    harness.send(make_page_hit(4, url="/late"))
    harness.run(page_hits.upsert_hits)
    stored_df = page_hits.page_totals_table(spark, harness.target).table.read()
    assert_rows_equal(stored_df, [(1, 5, None, None, 3), (2, 3, "/b", None, 1)])


def test_daily_counts_reflect_date_changes_and_cancellations(spark, tmp_path):
    first_day = date(2024, 7, 4)
    second_day = date(2024, 7, 5)
    harness = StreamHarness(spark, tmp_path, schemas.MESSAGE_STATES)
    harness.send(
        (1, 1, 1, first_day, "Hi", 1),
        (2, 1, 2, first_day, "Hello", 1),
        (9, 1, 3, None, None, -1),
    )
    harness.run(messages.count_messages)
    counts = messages.daily_counts_table(spark, harness.target)
    assert_rows_equal(counts.read(), [(first_day, 2, 7)])

    harness.send(
        (3, 2, 1, second_day, "Bye😀", 1),
        (4, 2, 2, None, None, -1),
        (8, 2, 3, first_day, "late", 1),
    )
    with stop_before_commit("messages"):
        harness.run(messages.count_messages)
    harness.send((10, 3, 4, None, None, 1), (11, 3, 1, first_day, "odd sign", 2))
    harness.run(messages.count_messages)
    assert_rows_equal(counts.read(), [(second_day, 1, 4), (date(1970, 1, 1), 1, 0)])


def test_rows_with_invalid_sign_are_quarantined(spark, tmp_path):
    df = make_df(
        spark,
        schemas.MESSAGE_STATES,
        [(1, 1, 1, None, None, 1), (2, 2, 1, None, "x", 0)],
    )
    assert_rows_equal(
        messages.insert_batches(df, str(tmp_path)).read(),
        [(1, 1, date(1970, 1, 1), "")],
    )
    assert Table.open(spark, f"{tmp_path}/rejects").read().count() == 1


def test_small_inserts_are_batched_up_to_flush_threshold(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.PAGE_HITS)
    for seq in range(20):
        harness.send(make_page_hit(seq))
    harness.run(page_hits.buffer_hits)
    table = Table.open(spark, harness.target)
    assert len(table.read().inputFiles()) == 1
    harness.send(make_page_hit(20))
    harness.send(make_page_hit(21))
    harness.run(page_hits.buffer_hits, flush_bytes=1)
    assert len(table.folders) == 3
    assert_rows_equal(table.read().select("insert_seq"), [(seq,) for seq in range(22)])
    assert_files_sorted(table)


def wait_for_file_groups(table, min_count):
    deadline = time.monotonic() + 60
    while len(table.folders) < min_count and time.monotonic() < deadline:
        time.sleep(0.2)


def test_inserts_are_buffered_until_flush_threshold(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.PAGE_HITS)
    harness.send(make_page_hit(0))
    flush_bytes = int(2.5 * next((tmp_path / "source").iterdir()).stat().st_size)
    query = page_hits.buffer_hits(spark, *harness.locations, True, 3600, flush_bytes)
    table = Table.open(spark, harness.target)
    wait_for_file_groups(table, 1)
    harness.send(make_page_hit(1))
    harness.send(make_page_hit(2))
    time.sleep(2)
    count_before_flush = table.read().count()
    harness.send(make_page_hit(3))
    wait_for_file_groups(table, 2)
    query.stop()
    assert (count_before_flush, table.read().count(), len(table.folders)) == (1, 4, 2)


def test_live_count_tracks_table_across_compaction_and_restart(spark, tmp_path):
    hits = Table.create(spark, f"{tmp_path}/hits", page_hits.HITS_BY_TIME)
    locations = hits.location, f"{tmp_path}/counts", f"{tmp_path}/progress"
    for seq in (1, 2):
        hits.append(make_df(spark, schemas.PAGE_HITS, [make_page_hit(seq)]))
    with stop_before_commit("counts"):
        page_hits.count_live(spark, *locations).awaitTermination()
    page_hits.count_live(spark, *locations).awaitTermination()
    compact(hits)
    hits.append(make_df(spark, schemas.PAGE_HITS, [make_page_hit(3)]))
    query = page_hits.count_live(spark, *locations, follow=True)
    wait_for_file_groups(counts := Table.open(spark, locations[1]), 2)
    query.stop()
    assert_rows_equal(counts.read().select("row_total"), [(2,), (3,)])


def test_live_count_tracks_parquet_directory(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.PAGE_HITS)
    for seq in (1, 3):
        harness.send(make_page_hit(seq), make_page_hit(seq + 1))
        harness.run(page_hits.count_live)
    assert get_latest_count(Table.open(spark, harness.target)).first()["row_total"] == 4


def test_lookup_loads_from_compacted_table(spark, tmp_path):
    students = Table.create(spark, str(tmp_path), TableSpec(schemas.STUDENTS))
    students.append(
        make_df(spark, schemas.STUDENTS, [{"student_id": n} for n in range(9)])
    )
    compact(students)
    lookup = visits.build_student_name_lookup(spark, students.location, 10)
    assert_rows_equal(
        lookup.enrich(make_df(spark, "user_id bigint", [(1,)])), [(1, True, None)]
    )
    lookup.release()


def test_routing_config_supports_custom_schema_ids_and_tables(spark, tmp_path):
    name_field = {"name": "name", "type": "string"}
    size_field = {"name": "size", "type": "long"}
    table_config = {
        "topics": ["a", "b"],
        "columns": "name string NOT NULL, colour string",
    }
    schemas_by_id = {
        70: {"fields": [size_field, name_field]},
        900: {"fields": [name_field]},
        8: {"fields": [size_field]},
    }
    config_path = tmp_path / "routes.json"
    config_path.write_text(
        json.dumps({"schemas": schemas_by_id, "tables": {"things": table_config}})
    )
    harness = StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)
    first_message = make_message(1, encode_avro_message(70, 5, "x"), "a")
    harness.send(
        first_message,
        make_message(2, encode_avro_message(8, 5), "a"),
        make_message(3, None, "b"),
        make_message(4, b""),
    )

    def run_ingestion():
        query = configured_topics.load_configured_topics(
            spark, str(config_path), *harness.locations
        )
        query.awaitTermination()

    with stop_before_commit("positions"):
        run_ingestion()
    harness.send(first_message, make_message(1, encode_avro_message(900, "y"), "b"))
    run_ingestion()
    things, quarantine = (
        Table.open(spark, f"{harness.target}/{name}")
        for name in ("things", "quarantine")
    )
    assert_rows_equal(things.read(), [("a", 0, 1, "x", None), ("b", 0, 1, "y", None)])
    outcomes_df = quarantine.read().select("msg_offset", "outcome")
    assert_rows_equal(outcomes_df, [(2, "incompatible"), (3, "malformed")])


def test_user_ingestion_supports_custom_schema_ids(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.TOPIC_MESSAGES)
    harness.send(
        make_message(1, encode_avro_message(41, 5, "u", "r", "g"), "datagen_users")
    )
    harness.run(audience.ingest_users, schemas={41: audience.SCHEMAS[1]})
    assert Table.open(spark, f"{harness.target}/datagen_users").read().count() == 1


def test_lookup_reloads_only_after_ttl_expires(spark, tmp_path):
    state = {"now": 0, "name": "first"}

    def load_names():
        return make_df(spark, "user_id bigint, full_name string", [(1, state["name"])])

    lookup = RefreshingDictionary(
        load_names, "user_id", {"full_name": "?"}, 10, lambda: state["now"]
    )
    harness = StreamHarness(spark, tmp_path, schemas.USER_VISITS)
    source, target, checkpoint = harness.locations
    for now, name in [(0, "first"), (9, "second"), (10, "third")]:
        state.update(now=now, name=name)
        harness.send((1, "", None, "", now))
        stream_df = read_parquet_stream(spark, source, schemas.USER_VISITS)
        visits.start_enrichment(
            stream_df, lookup, target, checkpoint
        ).awaitTermination()
    lookup.release()
    enriched_df = Table.open(spark, target).read().select("batch_no", "full_name")
    assert_rows_equal(enriched_df, [(0, "first"), (9, "first"), (10, "third")])


def test_materialized_view_processes_each_committed_insert_once(spark, tmp_path):
    hits = Table.create(spark, f"{tmp_path}/hits", page_hits.HITS_BY_TIME)
    locations = f"{tmp_path}/pace", f"{tmp_path}/progress"
    hits.append(make_df(spark, schemas.PAGE_HITS, [make_page_hit(1), make_page_hit(2)]))
    page_hits.track_insert_pace(hits, *locations).awaitTermination()
    with stop_before_commit():
        hits.append(make_df(spark, schemas.PAGE_HITS, [make_page_hit(9)]))
    hits.append(make_df(spark, schemas.PAGE_HITS, [make_page_hit(3)]))
    compact(hits)
    compacted_groups = hits.folders
    hits.truncate()
    hits.commit(add=compacted_groups, drop=[])
    page_hits.track_insert_pace(hits, *locations).awaitTermination()
    insert_rates = page_hits.insert_rate_table(spark, locations[0])
    assert_rows_equal(insert_rates.read(), [(at("2024-06-01 10:00"), 3, 1, 3)])
