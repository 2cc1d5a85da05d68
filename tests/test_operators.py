import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.operators import binding
from logweir.operators.ancestry import find_roots
from logweir.operators.nearby import count_events_around
from logweir.operators.quantiles import exact_quantiles, timing_quantile
from logweir.operators.reducers import (
    LatestRecordReducer,
    SignCollapseReducer,
    TotalsReducer,
)
from logweir.operators.running import aggregate_preceding_rows
from logweir.operators.sketches import distinct_count_sketch, merged_distinct_count
from logweir.operators.sparkbar import sparkbars
from logweir.tables.spec import TableSpec
from tests import models
from tests.support import assert_rows_equal, at, make_df, to_tuples


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_latest_record_reducer_keeps_entire_row_and_honors_tombstones(spark):
    reducer = LatestRecordReducer(
        ("id",), ("seq",), ("visits", "gone"), "versions", tombstone="gone"
    )
    rows = [(1, 1, 500, False), (1, 4, None, False), (2, 2, 7, False), (3, 9, 0, True)]
    rows += [(3, 5, 1, False)]
    log_df = make_df(spark, "id int, seq int, visits int, gone boolean", rows)
    assert_rows_equal(reducer.resolve(log_df), [(1, 2, 4, None), (2, 1, 2, 7)])


def test_totals_reducer_drops_zeros_only_on_read(spark):
    reducer = TotalsReducer(("key",), ("amount",), minimums=("first",), drop_zeros=True)
    rows = [(1, 1, 5), (1, 2, 4), (2, 1, 1), (3, 0, 1)]
    log_df = make_df(spark, "key int, amount int, first int", rows)
    assert_rows_equal(reducer.resolve(log_df), [(1, 3, 4), (2, 1, 1)])
    assert reducer.fold(log_df).count() == 3


def test_sign_collapse_is_independent_of_batching_for_all_short_histories(spark, rng):
    histories = [
        signs for size in range(1, 6) for signs in product((1, -1, 0), repeat=size)
    ]
    rows, expected = [], []
    for key, signs in enumerate(histories):
        rows += [
            (key, seq, sign, f"v{seq}", rng.randrange(3))
            for seq, sign in enumerate(signs)
        ]
        nonzero_signs = [sign for sign in signs if sign]
        if sum(nonzero_signs) > 0 or (
            sum(nonzero_signs) == 0 and nonzero_signs[-1:] == [1]
        ):
            last_positive_seq = max(seq for seq, sign in enumerate(signs) if sign == 1)
            expected.append((key, last_positive_seq, f"v{last_positive_seq}"))
    reducer = SignCollapseReducer(("key",), "sign", "seq", ("text",))
    log_df = make_df(
        spark, "key int, seq int, sign tinyint, text string, batch int", rows
    )
    assert_rows_equal(reducer.resolve(log_df), expected)
    partial_df = reducer.fold(reducer.lift(log_df), within=["batch"])
    assert_rows_equal(reducer.finish(reducer.fold(partial_df)), expected)


@pytest.mark.parametrize("max_cells", [1_000_000, 8])
def test_exact_quantiles_match_full_sort(spark, rng, max_cells):
    groups = {
        None: [7],
        "copies": [5] * 500 + [6],
        "signed": [rng.randint(-1000, 1000) for _ in range(501)],
        "one band": [10**15 + rng.randrange(10**9) for _ in range(400)],
        "extremes": [-(2**63), -(2**63) + 1, 0, 2**63 - 2, 2**63 - 1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key string, amount bigint", rows)
    result = exact_quantiles(df, ["key"], "amount", {"p50": 0.5, "p90": 0.9}, max_cells)
    expected = [
        (
            key,
            min(values),
            *np.quantile(np.array(values, float), [0.5, 0.9]).tolist(),
            max(values),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(result, expected)
    middle_values = sorted(groups["one band"])[199:201]
    assert result.filter("key = 'one band'").first()["p50"] == sum(middle_values) / 2


def test_timing_quantile_uses_nearest_rank(spark):
    rows = [(size, value) for size in (1, 10, 11, 70) for value in range(1, size + 1)]
    result = timing_quantile(
        make_df(spark, "size int, ms int", rows), ["size"], "ms", 0.9
    )
    assert_rows_equal(result, [(1, 1, 1), (10, 10, 9), (11, 11, 10), (70, 70, 63)])


def test_sparkbars(spark, rng):
    groups = [{0: 5}, {1: 0, 3: -2}, {0: 2**62, 1: 2**62 - 1}, {-5: 1, 40: 7, 41: -7}]
    groups += [
        {rng.randrange(90): rng.randint(-2, 21) for _ in range(30)} for _ in range(40)
    ]
    rows = [(key, x, y) for key, points in enumerate(groups) for x, y in points.items()]
    series_df = make_df(spark, "key int, x bigint, y bigint", rows)
    result = sparkbars(series_df, ["key"], "x", {"bar": "y"}, 12)
    assert_rows_equal(
        result, enumerate(models.render_sparkbar(points, 12) for points in groups)
    )


def test_distinct_count_sketches_merge_and_count_empty_strings(spark):
    large_df = spark.range(200_000).selectExpr(
        "id % 3 AS day", "string(id % 50000) AS text"
    )
    small_df = make_df(
        spark, "day bigint, text string", [(0, ""), (1, ""), (1, None), (1, "a")]
    )
    for df, exact_count in [(large_df, 50_000), (small_df, 2)]:
        sketches_df = df.groupBy("day").agg(
            distinct_count_sketch(F.col("text")).alias("state")
        )
        assert sketches_df.agg(merged_distinct_count("state")).first()[
            0
        ] == pytest.approx(exact_count, 0.03)


def test_count_events_around_matches_brute_force(spark, rng):
    def random_timestamp():
        offset = timedelta(
            seconds=rng.randint(-30, 30), microseconds=rng.choice([0, 0, 1])
        )
        return at("1970-01-01") + offset

    anchors = {(rng.choice("abc"), random_timestamp()) for _ in range(60)}
    events = [
        (rng.choice("ab"), random_timestamp(), rng.randrange(3)) for _ in range(150)
    ]
    span = timedelta(seconds=10)
    expected = defaultdict(lambda: [0, 0])
    for (key, anchor_time), (event_key, event_time, code) in product(anchors, events):
        if key == event_key and anchor_time - span <= event_time < anchor_time + span:
            expected[key, anchor_time, code][event_time >= anchor_time] += 1
    result = count_events_around(
        make_df(spark, "key string, time timestamp", anchors),
        make_df(spark, "key string, time timestamp, code int", events),
        *("key", "time", "code", 10),
    )
    assert_rows_equal(result, [(*key, *counts) for key, counts in expected.items()])


def test_running_sums_carry_across_blocks_and_gaps(spark, rng):
    rows = [
        (key, n, rng.randint(-9, 9))
        for key in "ab"
        for n in rng.sample(range(-200, 200), 60)
    ]
    series_df = make_df(spark, "key string, n int, amount int", rows)
    result = aggregate_preceding_rows(
        series_df, ["key"], "n", 7, F.sum, before=F.col("amount")
    )
    preceding_amounts = [
        [row[2] for row in rows if row[0] == key and row[1] < n] for key, n, _ in rows
    ]
    sums = [sum(amounts) if amounts else None for amounts in preceding_amounts]
    assert_rows_equal(
        result, [(*row, total) for row, total in zip(rows, sums, strict=True)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_find_roots_handles_chains_orphans_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 20))]
    orphans = [(100, 999), (101, 100), (102, 101)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    star = [(node, 3) for node in range(300, 400)]
    edges_df = make_df(
        spark, "id bigint, parent bigint", chain + orphans + cycles + star
    )
    assert_rows_equal(
        find_roots(edges_df, "id", "parent"),
        [(node, 0, node, "rooted") for node, _ in chain]
        + [(node, 100, node - 100, "orphaned") for node, _ in orphans]
        + [(node, None, None, "looped") for node, _ in cycles]
        + [(node, 0, 4, "rooted") for node, _ in star],
    )


def test_find_roots_matches_naive_traversal_on_random_graph(spark, rng):
    def random_parent(node):
        return rng.choices(
            [node - rng.randint(1, 3), rng.randrange(1100), None], [60, 2, 1]
        )[0]

    parents = {node: random_parent(node) for node in range(1000)}

    def walk_to_root(node):
        for hops in range(len(parents)):
            if parents[node] not in parents:
                return node, hops, "rooted" if parents[node] is None else "orphaned"
            node = parents[node]
        return None, None, "looped"

    edges_df = make_df(spark, "id bigint, parent bigint", parents.items())
    assert_rows_equal(
        find_roots(edges_df, "id", "parent"),
        [(node, *walk_to_root(node)) for node in parents],
    )


def test_bind_by_name_fills_type_defaults(spark):
    spec = TableSpec(
        """id int NOT NULL, day date NOT NULL, time timestamp NOT NULL, text string NOT NULL,
        items array<int> NOT NULL, flag boolean NOT NULL, note string"""
    )
    df = make_df(spark, "text string, id int", [(None, 3)])
    expected = (3, date(1970, 1, 1), at("1970-01-01"), "", [], False, None)
    assert_rows_equal(binding.bind_by_name(df, spec), [expected])
    with pytest.raises(ValueError, match="txet"):
        binding.bind_by_name(df.toDF("txet", "id"), spec)


def test_bind_by_position_rejects_overflow(spark):
    checks = {"level": binding.unsigned_check_sql("level", 8)}
    spec = TableSpec("name string, level smallint NOT NULL", checks=checks)
    values = [
        None,
        -0.5,
        255.9,
        256.0,
        -1.0,
        65_537.0,
        1e300,
        float("nan"),
        float("-inf"),
    ]
    df = make_df(spark, "level int, name double", enumerate(values))
    bound_df = binding.bind_by_position(df, spec)
    assert_rows_equal(
        binding.accepted(bound_df).select("name", "level"),
        [("0", 0), ("1", 0), ("2", 255)],
    )
    rejected_rows = to_tuples(binding.rejected(bound_df).select("source_row"))
    assert len(rejected_rows) == 6 and ('{"name":3,"level":256.0}',) in rejected_rows
    with pytest.raises(ValueError, match="2 columns"):
        binding.bind_by_position(df.select("name"), spec)
