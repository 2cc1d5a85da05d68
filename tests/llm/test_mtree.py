from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.mtree import MTreeIndex, _BestFirstSearch, _bulk_load_tree
from logweir.llm.vectors import quantize
from tests.support import assert_rows_equal, make_df

BIGINT_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=True)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        )
        ranked = enumerate(scored[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 9, (count, 16))
    ).astype(np.int64)


@pytest.mark.parametrize("kind", ["clusters", "ties", "copies", "huge", "doubles"])
def test_search_with_deep_trees_and_multiple_query_blocks_matches_brute_force(
    spark, kind
):
    rng = np.random.default_rng(1)
    matrix = {
        "clusters": generate_clustered_vectors(rng, 600),
        "ties": rng.integers(-1, 2, (600, 3)),
        "copies": np.where(
            np.arange(600)[:, None] % 3, rng.integers(-9, 9, (600, 8)), 7
        ),
        "huge": 10**9 + rng.integers(-2, 3, (600, 4)),
        "doubles": rng.normal(size=(600, 5)) * rng.exponential(size=(600, 1)),
    }[kind]
    vectors = list(enumerate(matrix.tolist()))
    df = make_df(
        spark,
        DOUBLE_VECTORS_SCHEMA if kind == "doubles" else BIGINT_VECTORS_SCHEMA,
        vectors,
    )
    index = MTreeIndex.build(df, page_capacity=4, tree_rows=2000)
    result_df = index.search(df.filter("vec_id % 10 = 0"), k=5, block_queries=25)
    assert_rows_equal(result_df, brute_force_knn(vectors, vectors[::10], 5))


def test_stored_distances_prune_most_computations_on_clustered_vectors():
    matrix = generate_clustered_vectors(np.random.default_rng(2), 8000)
    constant_cols = {
        name: np.zeros(len(matrix), np.int32) for name in ("tree", "length")
    }
    table = pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": arrays.matrix_to_lists(matrix),
            **constant_cols,
        }
    )
    pages = _bulk_load_tree(table, capacity=32)
    assert max(map(len, pages["targets"].to_pylist())) <= 32

    def count_distance_computations(tree: pa.Table) -> int:
        queries = table[:4].append_column("floor", [[-np.inf] * 4])
        search = _BestFirstSearch(tree, queries, k=5, skip_own_id=True)
        assert len(search.run()) == 20
        return search.distances_computed

    nan_distances = pa.array(
        [[np.nan] * len(page) for page in pages["targets"].to_pylist()]
    )
    radii_only = pages.drop_columns("parent_distances").append_column(
        "parent_distances", nan_distances
    )
    assert (
        count_distance_computations(pages)
        < count_distance_computations(radii_only)
        < 0.15 * 4 * len(matrix)
    )


def test_root_balances_skewed_vectors_and_routes_other_queries_to_few_trees(spark):
    matrix = generate_clustered_vectors(np.random.default_rng(3), 1800)
    matrix[1::3] = matrix[1]
    vectors = list(enumerate(matrix.tolist()))
    df = make_df(spark, BIGINT_VECTORS_SCHEMA, vectors)
    index = MTreeIndex.build(df, page_capacity=8, tree_rows=100, sample_rows=900)
    tree_sizes_df = (
        index.pages.filter("is_leaf").groupBy("tree").agg(F.sum(F.size("targets")))
    )
    assert (
        index.root.trees == 18
        and max(size for _, size in tree_sizes_df.collect()) < 150
    )

    with patch.object(
        MTreeIndex, "_visit", autospec=True, side_effect=MTreeIndex._visit
    ) as visit_spy:
        result_df = index.search(df.filter("vec_id % 20 = 0"), k=5)
    assert_rows_equal(result_df, brute_force_knn(vectors, vectors[::20], 5))
    routes_df = visit_spy.call_args.args[1].filter("id % 3 != 1")
    assert routes_df.agg(F.avg(F.size("trees"))).first()[0] < index.root.trees / 6


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [-1.0, 2.0]),
        (3, [1.0]),
        (4, []),
        (5, []),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1e30, 1.0],
    ]
    df = make_df(
        spark,
        DOUBLE_VECTORS_SCHEMA,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    df = df.withColumn("embedding", quantize(F.col("embedding"), 256))
    df = df.withColumns(
        {name: F.lit("clash") for name in ("id", "vector", "tree", "score")}
    )
    quantized = [
        (vec_id, [int(np.floor(256 * x)) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_rows_equal(
        MTreeIndex.build(df).search(df, k=5), brute_force_knn(quantized, quantized, 5)
    )


def test_search_can_include_self_matches(spark):
    df = make_df(spark, BIGINT_VECTORS_SCHEMA, [(1, [2]), (2, [1])])
    result_df = MTreeIndex.build(df).search(df, k=1, skip_own_id=False)
    assert_rows_equal(result_df, [(1, 1, 1, 4), (2, 1, 1, 2)])


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, BIGINT_VECTORS_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = make_df(spark, BIGINT_VECTORS_SCHEMA, [])
    assert_rows_equal(MTreeIndex.build(empty_df).search(vectors_df, k=5), [])
    assert_rows_equal(MTreeIndex.build(vectors_df).search(empty_df, k=5), [])
