import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logweir.llm.packing import (
    fill_sequences,
    pack_sequences,
    plan_sequences,
    training_costs,
)
from tests.support import assert_rows_equal, make_df, to_records, to_tuples

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def extract_sequences(plan: list[dict]) -> list[tuple[int, list[int]]]:
    """Return (capacity, chunk lengths) per sequence, asserting chunks are contiguous and fit."""
    chunk_lengths = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk["offset"]):
        lengths = chunk_lengths[chunk["sequence_id"], chunk["capacity"]]
        assert chunk["offset"] == sum(lengths) <= chunk["capacity"] - chunk["n_tokens"]
        lengths.append(chunk["n_tokens"])
    return sorted(
        (capacity, lengths) for (_, capacity), lengths in chunk_lengths.items()
    )


def pack(spark, lengths: list[int], costs: dict) -> list[tuple[int, list[int]]]:
    return extract_sequences(
        to_records(
            plan_sequences(make_df(spark, LENGTHS_SCHEMA, enumerate(lengths)), costs)
        )
    )


def test_assigns_chunks_by_best_fit(spark):
    assert pack(spark, [12, 9, 9, 2], {20: 1}) == [(20, [9, 9, 2]), (20, [12])]


def test_selects_cheapest_capacity_per_token_then_downsizes(spark):
    assert pack(spark, [4, 4, 3], {4: 5, 8: 8, 16: 20}) == [(4, [3]), (8, [4, 4])]


def test_selects_costlier_capacity_when_it_packs_better(spark):
    assert pack(spark, [5] * 6, {8: 8, 16: 17}) == [(16, [5, 5, 5])] * 2


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(1)
    costs = training_costs((128, 256, 512, 1024))
    docs = [(n, 1 + int(rng.lognormvariate(5, 1.2))) for n in range(5000)] + [
        (-1, 3_000_001)
    ]
    df = make_df(spark, LENGTHS_SCHEMA, docs)
    plan = to_records(plan_sequences(df, costs, group_pieces=1000))
    assert sorted(
        (chunk["doc_id"], chunk["start"], chunk["n_tokens"]) for chunk in plan
    ) == [
        (doc_id, start, min(size - start, 1024))
        for doc_id, size in sorted(docs)
        for start in range(0, size, 1024)
    ]
    sequences = extract_sequences(plan)
    assert all(
        capacity == min(n for n in costs if n >= sum(x)) for capacity, x in sequences
    )
    assert sum(size for _, size in docs) > 0.99 * sum(
        capacity for capacity, _ in sequences
    )
    repartitioned_plan = plan_sequences(df.repartition(5), costs, group_pieces=1000)
    assert_rows_equal(repartitioned_plan, [chunk.values() for chunk in plan])


def test_handles_invalid_lengths_duplicates_and_column_collisions(spark):
    df = make_df(
        spark,
        LENGTHS_SCHEMA,
        [(1, None), (2, 0), (3, -4), (None, 2), (5, 2), (5, 2), (4, 2)],
    )
    df = df.withColumns(
        {name: F.lit("clash") for name in ("id", "start", "group", "offset")}
    )
    actual = plan_sequences(df, {8: 1}).select("doc_id", "offset")
    assert_rows_equal(actual, [(4, 0), (5, 2), (5, 4), (None, 6)])


def test_duplicate_rows_do_not_skew_groups(spark):
    plan = plan_sequences(
        make_df(spark, LENGTHS_SCHEMA, [(1, 3)] * 2000), {8: 1}, group_pieces=200
    )
    group_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in to_tuples(plan.select("sequence_id"))
    )
    assert group_sizes.total() == 2000 and max(group_sizes.values()) < 400


def test_sequences_are_filled_as_planned(spark):
    docs = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7])],
    )
    plan = plan_sequences(
        docs.withColumn("n_tokens", F.size("token_ids")), {2: 2, 4: 3}
    )
    assert_rows_equal(
        fill_sequences(plan, docs, padding_id=0).drop("sequence_id"),
        [([1, 2, 3, 4], [1], [4]), ([6, 7, 5, 0], [2, 1], [2, 1])],
    )


def test_packs_rows_with_null_and_duplicate_ids_independently(spark):
    docs = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (1, [4] * 6),
        (None, [5] * 4),
        (2, None),
        (3, []),
    ]
    df = make_df(spark, "doc_id bigint, token_ids array<int>", docs).withColumn(
        "id", F.lit("x")
    )
    assert_rows_equal(
        pack_sequences(df, {2: 2, 4: 3}, padding_id=0).drop("sequence_id"),
        [([1, 2, 3, 0], [1], [3])] * 2
        + [([4] * 4, [1], [4]), ([4, 4], [1], [2]), ([5] * 4, [None], [4])],
    )


def test_handles_empty_input(spark):
    assert pack(spark, [], {8: 1}) == []
