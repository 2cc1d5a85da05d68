"""Check queries that have no reference SQL against brute-force implementations and invariants."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from logweir.jobs.audience import ROUTES, SCHEMAS
from logweir.queries import inserts, lookups, query_log, rollups, topics, upkeep
from tests import models
from tests.support import (
    assert_rows_equal,
    at,
    read_feed_records,
    to_records,
    to_tuples,
)


@pytest.fixture(scope="module")
def messages(data_dir):
    return models.deduplicate_messages(read_feed_records(data_dir, "topic_messages"))


@pytest.fixture(scope="module")
def lines(data_dir):
    return read_feed_records(data_dir, "file_lines")


@pytest.fixture(scope="module")
def log(data_dir):
    return read_feed_records(data_dir, "query_log")


def get_message_key(message):
    return message["topic"], message["partition_no"], message["msg_offset"]


def get_line_key(line):
    return line["file_path"], line["poll_no"], line["line_no"]


def decode_routed_record(message):
    route = ROUTES.get(message["topic"])
    schemas = (
        {schema_id: SCHEMAS[schema_id] for schema_id in route.schema_ids}
        if route
        else {}
    )
    return models.decode_avro_record(message["msg_value"], schemas)


def decode_valid_records(messages, topic):
    decoded = ((m, decode_routed_record(m)) for m in messages if m["topic"] == topic)
    return [(message, record) for message, record in decoded if record]


def test_dead_letters_match_invalid_readings(spark, data_dir, messages):
    dead_letters_df = topics.readings_dead_letters(spark, data_dir)
    invalid = [
        m
        for m in messages
        if m["topic"] == "readings" and not models.parse_sensor_reading(m["msg_value"])
    ]
    expected = [
        (*get_message_key(m), (m["msg_value"] or b"").decode(errors="replace"))
        for m in invalid
    ]
    assert_rows_equal(dead_letters_df.drop("error_text"), expected)
    assert invalid and all(row["error_text"] for row in to_records(dead_letters_df))


def test_ingested_users_match_valid_user_messages(spark, data_dir, messages):
    fields = ["userid", "registertime", "gender", "regionid"]
    users = decode_valid_records(messages, "datagen_users")
    expected = [
        (*get_message_key(message)[1:], *map(user.get, fields))
        for message, user in users
    ]
    assert_rows_equal(topics.users_avro_ingest(spark, data_dir), expected)


def test_router_routes_or_rejects_every_matching_message(spark, data_dir, messages):
    fields = ["userid", "registertime", "gender", "regionid", "viewtime", "pageid"]
    decoded = [
        (m, decode_routed_record(m) or {})
        for m in messages
        if m["topic"].startswith("datagen_")
    ]
    expected = [
        (
            *get_message_key(message),
            message["topic"] if record else "rejected",
            *map(record.get, fields),
        )
        for message, record in decoded
    ]
    assert_rows_equal(topics.topic_router_sink(spark, data_dir), expected)


def test_pageviews_use_latest_user_region(spark, data_dir, messages):
    users = decode_valid_records(messages, "datagen_users")
    users.sort(key=lambda pair: (pair[0]["produced_at"], get_message_key(pair[0])))
    region_by_user = {user["userid"]: user["regionid"] for _, user in users}
    viewers = defaultdict(list)
    for message, view in decode_valid_records(messages, "datagen_pageviews"):
        user = view["userid"]
        viewers[region_by_user.get(user, "qqq"), message["produced_at"].date()].append(
            user
        )
    expected = [
        (*key, len(user_ids), len(set(user_ids))) for key, user_ids in viewers.items()
    ]
    assert_rows_equal(topics.pageviews_by_region(spark, data_dir), expected)


def test_final_live_count_matches_table_row_count(spark, data_dir):
    ((total, emitted_at),) = to_tuples(inserts.live_row_count(spark, data_dir))
    assert (
        total == len(read_feed_records(data_dir, "page_hits"))
        and emitted_at is not None
    )


def test_sharded_load_distributes_all_events_evenly(spark, data_dir):
    stored_df = inserts.sharded_events_load(spark, data_dir)
    expected = []
    for event in read_feed_records(data_dir, "events"):
        time = (event["ts"] or at("1970-01-01")).replace(microsecond=0)
        expected.append(
            (time, event["user_id"] or 0, event["event_type"] or "", time.date())
        )
    assert_rows_equal(stored_df.drop("shard_no"), expected)
    shard_counts = dict(to_tuples(stored_df.groupBy("shard_no").count()))
    assert shard_counts.keys() == {1, 2} and 0.4 < shard_counts[1] / len(expected) < 0.6


def assert_uniform(samples, choices):
    counts = Counter(samples)
    probability = 1 / len(choices)
    stddev = math.sqrt(len(samples) * probability * (1 - probability))
    assert counts.keys() == set(choices)
    assert all(
        abs(count - len(samples) * probability) < 6 * stddev
        for count in counts.values()
    )


def test_generated_visits_are_uniform(spark, data_dir):
    visits = to_records(inserts.visits_range_fill(spark, data_dir))
    total = len(read_feed_records(data_dir, "user_visits"))
    assert sorted(visit["user_id"] for visit in visits) == list(range(total))
    for visit in visits:
        assert (
            visit["has_pages"]
            == (visit["pages_visited"] is not None)
            == visit["user_id"] % 2
        )
    assert_uniform(
        [visit["user_name"] for visit in visits], [f"user_{n}" for n in range(20)]
    )
    assert_uniform(
        [visit["user_agent"] for visit in visits], ["", "Android", "iOS", "Windows"]
    )
    assert_uniform(
        [v["pages_visited"] // 10 for v in visits if v["has_pages"]], range(10)
    )


def test_route_tokens_are_determined_by_index_times_route_no(spark, data_dir):
    routes = to_records(inserts.route_strings_build(spark, data_dir))
    assert len(routes) == len(read_feed_records(data_dir, "user_visits"))
    token_by_product = {}
    for route in routes:
        tokens = list(map(int, route["route"].split(",")))
        assert (route["route_year"], route["token_count"], len(tokens)) == (
            "2020",
            10,
            10,
        )
        for index, token in enumerate(tokens):
            assert (
                0
                <= token
                == token_by_product.setdefault(index * route["route_no"], token)
                < 2**32
            )
    collision_count = sum(
        math.comb(n, 2) for n in Counter(token_by_product.values()).values()
    )
    assert collision_count < math.comb(len(token_by_product), 2) / 1e6


def test_visits_lookup_returns_two_matching_rows(spark, data_dir):
    visits = read_feed_records(data_dir, "user_visits")
    matching = Counter(
        tuple(v.values())[:4] for v in visits if v["user_name"] == "test"
    )
    actual = Counter(to_tuples(lookups.visits_any_two_rows(spark, data_dir)))
    assert actual.total() == 2 and actual <= matching


def test_compaction_preserves_monthly_totals(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in read_feed_records(data_dir, "hourly_views"):
        rows_by_month[int(f"{row['event_time']:%Y%m}")].append(row)
    expected = [
        (
            month,
            len(rows),
            len({row["domain_name"] for row in rows} - {None}),
            sum(row["count_views"] or 0 for row in rows),
            len({row["batch_no"] for row in rows}),
            1,
        )
        for month, rows in rows_by_month.items()
    ]
    assert_rows_equal(upkeep.compact_small_files(spark, data_dir), expected)


def test_inventory_counts_rows_and_nulls(spark, data_dir):
    hits_by_day = defaultdict(list)
    for hit in read_feed_records(data_dir, "page_hits"):
        hits_by_day[hit["inserted_at"].date()].append(hit)
    batch_counts = {
        day: len({hit["batch_no"] for hit in hits}) for day, hits in hits_by_day.items()
    }
    expected = [
        (
            day,
            name,
            len(hits),
            sum(hit[name] is None for hit in hits),
            batch_counts[day],
        )
        for day, hits in hits_by_day.items()
        for name in hits[0]
    ]
    inventory_df = upkeep.file_inventory(spark, data_dir)
    assert_rows_equal(
        inventory_df.drop("compressed_bytes", "uncompressed_bytes"), expected
    )
    assert all(min(row[-2:]) > 0 for row in to_tuples(inventory_df))


def test_latency_trend_matches_reference(spark, data_dir, log):
    trends = to_tuples(query_log.latency_trend(spark, data_dir))
    assert [trend[:-1] for trend in trends] == models.compute_latency_trends(
        log, date(2024, 6, 1), 100
    )
    samples = {
        (
            row["normalized_query_hash"],
            re.sub(r"\s+", " ", row["query_text"], flags=re.ASCII)[:100],
        )
        for row in log
        if row["event_date"] >= date(2024, 6, 1)
    }
    assert {(trend[0], trend[-1]) for trend in trends} <= samples


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_load_analysis_approx_is_within_error_bounds(spark, data_dir, log):
    rows_by_hour = defaultdict(list)
    for row in log:
        in_week = at("2024-05-27 18:00") <= row["event_time"] <= at("2024-06-03 18:00")
        is_select = (row["log_type"], row["query_kind"]) == ("QueryFinish", "Select")
        if in_week and is_select and "internal" not in row["user_name"].lower():
            rows_by_hour[False, row["event_time"].replace(minute=0, second=0)].append(
                row
            )
            rows_by_hour[True, None].append(row)
    report = to_records(query_log.load_analysis_approx(spark, data_dir))
    assert len(report) == len(rows_by_hour)
    for report_row in report:
        rows = rows_by_hour[report_row["is_total"], report_row["hour_start"]]
        n = len(rows)
        assert report_row["query_count"] == n
        query_hashes = {row["normalized_query_hash"] for row in rows}
        assert is_close_count(report_row["unique_queries"], len(query_hashes))
        for metric, column in [
            ("duration", "query_duration_ms"),
            ("mem", "memory_usage"),
        ]:
            values = sorted(row[column] for row in rows)
            for quantile in (0.5, 0.9):
                min_rank = max(1, math.floor((quantile - 0.01) * n))
                max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
                estimate = report_row[f"{metric}_p{quantile * 100:.0f}"]
                assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_statements_approx_is_within_error_bounds(spark, data_dir, log):
    query_texts = defaultdict(list)
    for row in log:
        for period in (str(row["event_date"]), "all"):
            query_texts[row["query_kind"], period].append(row["query_text"])
    report = to_tuples(rollups.distinct_statements_approx(spark, data_dir))
    assert len(report) == len(query_texts)
    for kind, period, row_count, estimate in report:
        assert row_count == len(query_texts[kind, period])
        assert is_close_count(estimate, len(set(query_texts[kind, period])))


def test_duration_model_outperforms_linear_baseline_on_holdout(spark, data_dir, log):
    finished = (row for row in log if row["log_type"] == "QueryFinish")
    runs = {
        (r["query_id"], r["host"], r["event_time_microseconds"]): r for r in finished
    }.values()
    feature = np.log1p(
        [max(r["read_rows"], 0) + max(r["written_rows"] or 0, 0) for r in runs]
    )
    label = np.log1p([max(run["query_duration_ms"], 0) for run in runs])
    is_holdout = np.array([run["event_date"] >= date(2024, 6, 1) for run in runs])
    baseline_coeffs = np.polyfit(feature[~is_holdout], label[~is_holdout], 1)
    baseline_mse = np.mean(
        (np.polyval(baseline_coeffs, feature[is_holdout]) - label[is_holdout]) ** 2
    )

    result = query_log.query_duration_model(spark, data_dir).toArrow()
    actual, predicted = (
        result[name].to_numpy() for name in ("actual_log_ms", "predicted_log_ms")
    )
    assert np.allclose(np.sort(actual), np.sort(label[is_holdout]))
    assert np.mean((predicted - actual) ** 2) < 0.9 * baseline_mse


def test_configured_topic_load_matches_reference(spark, data_dir, messages):
    config, expected = topics.PROFILES_AND_RATINGS, []
    columns = {
        "profiles": ("userid", "regionid", "tier"),
        "ratings": ("rated_at", "stars"),
    }
    routes = {
        topic: name
        for name, table in config["tables"].items()
        for topic in table["topics"]
    }
    for message in messages:
        if name := routes.get(message["topic"]):
            record = models.decode_avro_record(message["msg_value"], config["schemas"])
            is_compatible = record and set(columns[name][:2]) <= record.keys()
            stored = (
                {column: record.get(column) for column in columns[name]}
                if is_compatible
                else {}
            )
            outcome = (
                "stored" if is_compatible else "incompatible" if record else "malformed"
            )
            message_key = (
                message[column] for column in ("topic", "partition_no", "msg_offset")
            )
            values = map(stored.get, columns["profiles"] + columns["ratings"])
            expected.append((*message_key, name, outcome, *values))
    assert_rows_equal(topics.configured_topic_load(spark, data_dir), expected)


def test_random_samples_have_expected_distribution_and_are_deterministic(
    spark, sample_dir
):
    rows = to_tuples(inserts.random_samples_fill(spark, sample_dir))
    _, _, numbers, texts = zip(*rows, strict=True)
    assert abs(np.mean(numbers) - 999.5) < 20 / math.sqrt(len(rows))
    assert np.mean([995 <= number < 1005 for number in numbers]) == pytest.approx(
        0.683, abs=0.04
    )
    assert all(re.fullmatch("[A-Za-z0-9]{4}", text) for text in texts)
    assert len(set(texts)) > 0.99 * len(rows) and len(set("".join(texts))) == 62
    assert_rows_equal(inserts.random_samples_fill(spark, sample_dir), rows)


def test_reclaim_table_space_matches_reference(spark, data_dir):
    telemetry = read_feed_records(data_dir, "node_telemetry")
    counts_by_day = defaultdict(Counter)
    for time in (row["event_time"] for row in telemetry if row["kind"] == "text_log"):
        tier = "cold" if time <= at("2024-06-03 17:59:40") else "default"
        counts_by_day[time.date()][
            "expired" if time.date() <= date(2024, 5, 4) else tier
        ] += 1
    result = upkeep.reclaim_table_space(spark, data_dir).toArrow()
    expected = [
        (
            day,
            counts.total(),
            counts["default"],
            counts["cold"],
            counts["default"] + counts["cold"],
        )
        for day, counts in counts_by_day.items()
    ]
    assert_rows_equal(result.drop_columns("freed_bytes"), expected)
    for day in to_records(result):
        assert day["freed_bytes"] > 0 or day["stored_rows"] == day["default_rows"]
