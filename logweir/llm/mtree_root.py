"""The root page of a distributed M-tree.

Each entry is a region: a centre with a covering radius. Regions determine which subtree stores a
vector, and which subtrees can be pruned before a query is routed to them.

The regions are concatenated and split into subtrees of equal size, so small regions share a
subtree and a large region spans as many as it needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm import arrays
from logweir.llm.frames import hash_bucket

# Bounds are relaxed by this fraction of the vector norm, which far exceeds any rounding error.
TOLERANCE = 1e-6

# A norm below this may evaluate to zero, because its square underflows.
_EPSILON = 1e-150

_SAMPLE_ROWS_PER_REGION = 8
_CELLS_PER_BATCH = 2**20


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=np.float64).sum(axis=1)


def partition_by_pivots(points: np.ndarray, num_pivots: int) -> list[np.ndarray]:
    """Group point indices by nearest pivot, choosing up to `num_pivots` pivots farthest first."""
    sq_norms = squared_norms(points)
    labels = np.zeros(len(points), np.int64)
    min_sq_dists = np.full(len(points), np.inf)
    for cluster in range(num_pivots):
        pivot = min_sq_dists.argmax()
        sq_dists = sq_norms + sq_norms[pivot] - 2 * (points @ points[pivot])
        labels[sq_dists < min_sq_dists] = cluster
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    order = np.argsort(labels, kind="stable")
    return np.split(order, arrays.run_offsets(labels[order])[1:-1])


def _order_by_nearest_neighbour(centres: np.ndarray) -> np.ndarray:
    """Order centres greedily by nearest neighbour, so that nearby regions share subtrees."""
    relative_dists = squared_norms(centres) - 2 * centres @ centres.T
    order = [0]
    while len(order) < len(centres):
        relative_dists[:, order[-1]] = np.inf
        order.append(relative_dists[order[-1]].argmin())
    return centres[order]


def choose_centres(vectors: DataFrame, row_count: int, sample_rows: int) -> np.ndarray:
    """Choose region centres from at most `sample_rows` vectors. Search is exact for any choice."""
    stride = max(1, -(-row_count // sample_rows))
    sample = (
        vectors.filter(hash_bucket(stride, "vector", "id") == 0)
        .limit(sample_rows)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 0))
    sample = sample.filter(
        pc.equal(sample["length"], pc.mode(sample["length"])[0]["mode"])
    )
    points = arrays.lists_to_matrix(sample.sort_by("id")["vector"]).astype(np.float64)
    regions = partition_by_pivots(points, -(-len(points) // _SAMPLE_ROWS_PER_REGION))
    return _order_by_nearest_neighbour(
        np.array([points[region].mean(axis=0) for region in regions])
    )


def _compare_with_centres(
    df: DataFrame,
    centres: np.ndarray,
    compare: Callable,
    added_ddl: str,
    cells_per_row: int,
) -> DataFrame:
    """Append the columns in `added_ddl`, computed by `compare(batch, vectors, centres)`.

    The centres are truncated or zero-padded to match the vector dimension.
    """
    added_schema = StructType.fromDDL(added_ddl)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _CELLS_PER_BATCH // cells_per_row)
        for batch in batches:
            for dim in pc.unique(batch["length"]).to_pylist():
                group = batch.filter(pc.equal(batch["length"], dim))
                resized_centres = np.zeros((len(centres), dim))
                resized_centres[:, : centres.shape[1]] = centres[:, :dim]
                for chunk in (
                    group.slice(start, step) for start in range(0, len(group), step)
                ):
                    points = arrays.lists_to_matrix(chunk["vector"]).astype(np.float64)
                    columns = [*chunk.columns, *compare(chunk, points, resized_centres)]
                    yield pa.record_batch(
                        columns, chunk.schema.names + added_schema.names
                    )

    return df.mapInArrow(compare_batches, StructType([*df.schema, *added_schema]))


def with_regions(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the `region` of each vector's nearest centre, and the `distance` to that centre."""

    def assign_regions(
        _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
    ) -> tuple:
        regions = (squared_norms(centres) - 2 * points @ centres.T).argmin(axis=1)
        return regions, np.sqrt(squared_norms(points - centres[regions]))

    added_ddl = "region bigint, distance double"
    return _compare_with_centres(
        vectors, centres, assign_regions, added_ddl, len(centres)
    )


@dataclass(frozen=True)
class RootPage:
    """The centre and radius of each region, and its offset in the global vector ordering."""

    centres: np.ndarray
    radii: np.ndarray
    offsets: np.ndarray
    tree_rows: int

    @classmethod
    def measure(
        cls, vectors: DataFrame, centres: np.ndarray, max_trees: int
    ) -> "RootPage":
        """Build a root that covers the output of `with_regions` with up to `max_trees` subtrees."""
        radii = np.zeros(len(centres))
        sizes = np.zeros(len(centres), np.int64)
        region_stats = vectors.groupBy("region").agg(F.max("distance"), F.count("*"))
        for region, radius, size in region_stats.collect():
            radii[region], sizes[region] = radius + _EPSILON, size
        return cls(
            centres,
            radii,
            arrays.lengths_to_offsets(sizes),
            max(1, -(-int(sizes.sum()) // max_trees)),
        )

    @property
    def trees(self) -> int:
        return -(-int(self.offsets[-1]) // self.tree_rows)

    def tree_in_region(self) -> Column:
        """Assign each row to a subtree of its `region` by hashing its `id` and `vector`."""
        offsets = F.from_json(F.lit(str(self.offsets.tolist())), "array<bigint>")
        start, end = (offsets[F.col("region").cast("int") + step] for step in (0, 1))
        position = start + F.pmod(
            F.xxhash64("id", "vector"), F.greatest(end - start, F.lit(1))
        )
        return F.floor(position / self.tree_rows).cast("int")

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Add each query's initial subtree, `home`, from the region with the top-scoring centre."""

        def find_best_region(
            _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> list:
            return [
                np.where(np.diff(self.offsets), points @ centres.T, -np.inf).argmax(
                    axis=1
                )
            ]

        assigned = _compare_with_centres(
            queries, self.centres, find_best_region, "region bigint", len(self.centres)
        )
        return assigned.withColumn("home", self.tree_in_region()).drop("region")

    def with_trees_in_reach(self, queries: DataFrame) -> DataFrame:
        """Add each query's candidate `trees`: those besides `home` that may score at least `floor`.

        A region's score upper bound is its centre's score plus its radius times the query norm.
        """
        starts = np.arange(self.trees) * self.tree_rows
        first_regions = np.searchsorted(self.offsets, starts, side="right") - 1
        end_regions = np.searchsorted(self.offsets[:-1], starts + self.tree_rows)

        def select_trees(
            batch: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> list:
            radii = self.radii + TOLERANCE * (
                self.radii + np.sqrt(squared_norms(centres))
            )
            upper_bounds = points @ centres.T + np.outer(
                np.sqrt(squared_norms(points)) + _EPSILON, radii
            )
            is_candidate = (upper_bounds >= batch["floor"].to_numpy()[:, None]) & (
                np.diff(self.offsets) > 0
            )
            prefix_counts = np.pad(is_candidate.cumsum(axis=1), ((0, 0), (1, 0)))
            should_search = (
                prefix_counts[:, end_regions] > prefix_counts[:, first_regions]
            )
            should_search &= batch["home"].to_numpy()[:, None] != np.arange(self.trees)
            trees = np.nonzero(should_search)[1].astype(np.int32)
            return [
                arrays.build_list_array(
                    trees, arrays.lengths_to_offsets(should_search.sum(axis=1))
                )
            ]

        cells_per_row = len(self.centres) + self.trees
        return _compare_with_centres(
            queries, self.centres, select_trees, "trees array<int>", cells_per_row
        )
