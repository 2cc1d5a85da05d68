import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("block_rows", [24, 512])
def test_near_threshold_pairs_and_skewed_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(30, 32)))[
        np.maximum(rng.integers(-15, 30, 400), 0)
    ]
    matrix = (centroids + rng.normal(0, 0.027, (400, 32))) * rng.uniform(
        0.1, 10, (400, 1)
    )
    matrix[300:] = matrix[rng.integers(0, 20, 100)]
    labels = rng.integers(0, 2, 400)
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(range(400), np.argwhere(adjacency).tolist())

    df = make_df(
        spark,
        VECTORS_SCHEMA,
        zip(range(400), matrix.tolist(), labels.tolist(), strict=True),
    )
    result_df = near_duplicate_vectors(df, label_column="label", block_rows=block_rows)
    assert_rows_equal(
        result_df,
        [
            (i, int(adjacency[i].sum()) - 1, root, i == root)
            for i, root in roots.items()
        ],
    )


def test_lsh_meets_target_miss_rate_at_threshold():
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    lsh = StableHashing.tuned(0.98, count=100_000, miss_rate=0.02, seed=1)

    def compute_collision_rate(other: np.ndarray) -> float:
        return (lsh.keys(base) == lsh.keys(other)).any(axis=1).mean()

    assert (
        compute_collision_rate(0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal) > 0.97
    )
    assert compute_collision_rate(orthogonal) < 0.002


def test_handles_edge_case_rows(spark):
    duplicates = [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ] * 2
    singletons = [
        (i, vector, 1)
        for i, vector in enumerate([*singletons, [1.0, 0.0, 0.0], [-1.0, 0.0]], 10)
    ]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    df = make_df(
        spark, VECTORS_SCHEMA, [*duplicates, *singletons, (None, [1.0, 0.0], 1)]
    )
    df = df.withColumns(
        {name: F.lit("clash") for name in ("id", "vector", "kept", "n_links")}
    )
    expected = [(i, 2, 1, i == 1) for i, *_ in duplicates] + [
        (i, 0, i, True) for i, *_ in singletons
    ]
    result_df = near_duplicate_vectors(df, label_column="label")
    assert_rows_equal(result_df, [*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])), [])
