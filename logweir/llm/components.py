"""Distributed connected components for graphs of any size and diameter.

Each iteration hooks every node to its smallest neighbor, applies path halving and reattaches the
remaining edges to their endpoints' parents (algorithm A of Liu and Tarjan, 2019). Tasks also
contract their local edges, so near-duplicate graphs converge in one or two iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import checkpoint_step


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "parent": roots[roots < nodes]}
        )


def _contract_edges(raw_edges: DataFrame) -> DataFrame:
    endpoints = [F.col(name).cast("bigint") for name in raw_edges.columns]
    edges = raw_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = edges.filter("node > parent").distinct()
    return checkpoint_step(
        edges.mapInArrow(_to_star_edges, "node bigint, parent bigint"), "edges"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents or both a parent and a child, and their minimum parent."""
    occurrences = edges.union(edges.select("parent", F.lit(None)))
    nodes = occurrences.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("n")
    )
    return checkpoint_step(
        nodes.filter("lowest IS NOT NULL AND n > 1").drop("n"), "unsettled"
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component_id`, the smallest reachable id.

    Component roots and isolated nodes are omitted from the result. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    edges = _contract_edges(raw_edges.toDF("one", "other"))
    while not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        edges = edges.join(unconverged, "node", "left")
        edges = edges.join(unconverged.toDF("parent", "grandparent"), "parent", "left")
        src = F.when(F.col("lowest") < F.col("parent"), F.col("lowest")).otherwise(
            F.col("node")
        )
        dst = F.coalesce("grandparent", "parent")
        edges = _contract_edges(edges.select(src.alias("one"), dst.alias("other")))
    return edges.toDF("id", "component_id")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Join on `id` to add `component_id` and `kept`. Null ids are kept, with a null component."""
    return df.join(components, "id", "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "kept": F.isnull("component_id"),
        }
    )
