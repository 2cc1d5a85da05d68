import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logweir.llm.components import connected_components, find_component_roots
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows_equal, make_df

EDGES_SCHEMA = "one bigint, other bigint"


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_in_memory_component_root_is_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(30, left, right))
    ) == find_connected_components(range(30), edges)


@pytest.mark.parametrize("edges_per_batch", ["2", "10000"])
def test_path_star_and_random_graphs_match_brute_force(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    result_df = connected_components(
        make_df(spark, EDGES_SCHEMA, [*edges, *edges[:5], (7, None), (600, 600)])
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert_rows_equal(connected_components(make_df(spark, EDGES_SCHEMA, [])), [])
