"""Exact top-k search by inner product with M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one component that places it on
a sphere. A higher inner product with a query then corresponds to a smaller Euclidean distance.

The index consists of a small root page and a table of pages that form subtrees of bounded size. A
query first searches its most promising subtree. The k-th score found there is its lower bound
(`floor`), and the root routes it only to the other subtrees that can reach that bound. Each task
searches one subtree for one block of queries, and returns at most k rows per query.
"""

from collections import deque
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logweir.llm import arrays
from logweir.llm.frames import (
    explode_range,
    estimate_group_count,
    hash_bucket,
    in_groups,
    quoted_col,
    checkpoint_step,
)
from logweir.llm.mtree_root import (
    TOLERANCE,
    RootPage,
    choose_centres,
    partition_by_pivots,
    squared_norms,
    with_regions,
)
from logweir.llm.vectors import is_finite

# Prime stride for (tree, block) cell ids, so both trees and blocks spread evenly across tasks.
_CELL_STRIDE = 2**31 - 1


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_norms(points - origin))


def _group_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    dims = table["length"].to_numpy()
    return {dim: table.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _cluster_points(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Cluster points around farthest-first pivots, falling back to an even split on heavy skew."""
    num_clusters = min(capacity, -(-2 * len(points) // capacity))
    clusters = partition_by_pivots(points, num_clusters)
    is_skewed = max(map(len, clusters)) > 0.9 * len(points)
    return (
        np.array_split(np.concatenate(clusters), num_clusters)
        if is_skewed
        else clusters
    )


def _bulk_load_tree(table: pa.Table, capacity: int) -> pa.Table:
    """Bulk-load a tree top-down from vectors of the same dimension. Page 0 is the root."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    vectors = arrays.lists_to_matrix(table["vector"])
    max_sq_norm = (sq_norms := squared_norms(vectors)).max()
    points = np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)])

    pages = []
    pending = deque([(0, np.arange(len(ids)))])
    while pending:
        parent, members = pending.popleft()
        if is_leaf := len(members) <= capacity:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            clusters = [
                members[cluster]
                for cluster in _cluster_points(points[members], capacity)
            ]
            entries = [
                c[_distances(points[c], points[c].mean(axis=0)).argmin()]
                for c in clusters
            ]
            children = list(zip(entries, clusters, strict=True))
            radii = [
                _distances(points[cluster], points[entry]).max()
                for entry, cluster in children
            ]
            targets = np.arange(len(children)) + len(pages) + 1 + len(pending)
            pending.extend(children)
        pages.append(
            {
                "tree": table["tree"][0],
                "length": table["length"][0],
                "sphere": max_sq_norm,
                "page": len(pages),
                "is_leaf": is_leaf,
                "targets": targets,
                "radii": radii,
                "parent_distances": _distances(points[entries], points[parent]),
                "components": vectors[entries].ravel(),
            }
        )
    return pa.Table.from_pylist(pages)


class _BestFirstSearch:
    """Best-first search of one tree for a block of queries, with a page queue per query.

    Vectors that score below a query's `floor` are excluded from its results.
    """

    def __init__(self, pages: pa.Table, queries: pa.Table, k: int, skip_own_id: bool):
        self.pages = pages.sort_by("page")
        self.k = k
        self.skip_own_id = skip_own_id
        self.query_ids = queries["id"].to_numpy()
        self.queries = arrays.lists_to_matrix(queries["vector"])
        self.square_sums = squared_norms(self.queries) + pages["sphere"][0].as_py()
        self.score_type = self.queries.dtype
        num_queries = len(queries)
        if self.square_sums.max() < 2**53:
            # Doubles multiply much faster, and represent integer scores in this range exactly.
            self.queries = self.queries.astype(np.float64)

        self.no_score = (
            -np.inf if self.score_type == np.float64 else -np.iinfo(np.int64).max
        )
        self.scores = np.full((num_queries, k), self.no_score, self.score_type)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.floors = queries["floor"].to_numpy()[:, None]
        # Search radius per query: only vectors within it can still enter the top k.
        self.reach = np.full(num_queries, np.finfo(np.float64).max)
        self._narrow(np.arange(num_queries), self.floors)
        # Per query and queued page: the subtree's distance lower bound, and the parent's distance.
        self.queue = np.full((num_queries, len(pages)), np.inf)
        self.to_parent = np.full((num_queries, len(pages)), np.nan)
        self.queue[:, 0] = 0
        self.distances_computed = 0

    def run(self) -> pa.Table:
        """Visit the nearest pages in batches of doubling size, so many queries share each visit."""
        batch_size = 1
        while (in_range := self.queue <= self.reach[:, None]).any():
            cutoff = np.partition(self.queue, batch_size - 1, axis=1)[:, batch_size - 1]
            pages, queries = np.nonzero((in_range & (self.queue <= cutoff[:, None])).T)
            for start, end in pairwise(arrays.run_offsets(pages)):
                self._visit(pages[start], queries[start:end])
            batch_size = min(2 * batch_size, len(self.pages))
        query, rank = np.nonzero(
            (self.scores != self.no_score) & (self.scores >= self.floors)
        )
        matches = {"id": self.ids[query, rank], "score": self.scores[query, rank]}
        return pa.table({"query_id": self.query_ids[query], **matches})

    def _distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square_sums[queries, None] - 2.0 * scores, 0))

    def _narrow(self, queries: np.ndarray, min_scores: np.ndarray) -> None:
        radii = self._distance(queries, min_scores)[:, 0]
        radii += TOLERANCE * np.sqrt(self.square_sums[queries])
        self.reach[queries] = np.minimum(self.reach[queries], radii)

    def _visit(self, page: int, queries: np.ndarray) -> None:
        entry_columns = ("targets", "radii", "parent_distances", "components")
        targets, radii, parent_distances, components = (
            self.pages[name][page].values.to_numpy() for name in entry_columns
        )
        self.queue[queries, page] = np.inf
        # Prune entries by the triangle inequality, using only precomputed distances. The root has
        # no parent, so its distance is NaN and nothing is pruned.
        lower_bounds = (
            np.abs(self.to_parent[queries, page, None] - parent_distances) - radii
        )
        is_pruned = lower_bounds > self.reach[queries, None]
        queries = queries[~is_pruned.all(axis=1)]
        entries = ~is_pruned.all(axis=0)
        vectors = components.reshape(len(targets), self.queries.shape[1])[entries]
        scores = (self.queries[queries] @ vectors.T).astype(self.score_type)
        self.distances_computed += scores.size

        if self.pages["is_leaf"][page].as_py():
            self._offer(queries, targets[entries], scores)
        else:
            children = np.ix_(queries, targets[entries])
            distances = self._distance(queries, scores)
            self.to_parent[children], self.queue[children] = (
                distances,
                distances - radii[entries],
            )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.skip_own_id:
            scores[self.query_ids[queries, None] == ids] = self.no_score
        can_improve = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries = queries[can_improve]
        scores = np.hstack([self.scores[queries], scores[can_improve]])
        ids = np.hstack([self.ids[queries], np.tile(ids, (len(queries), 1))])
        top_k = np.lexsort((ids, -scores))[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)

        queries = queries[self.scores[queries, -1] != self.no_score]
        self._narrow(queries, self.scores[queries, -1:])


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, score_type: str
) -> DataFrame:
    columns = quoted_col(id_column).cast("bigint"), quoted_col(vector_column).cast(
        f"array<{score_type}>"
    )
    doubles = F.col("vector").cast("array<double>")
    sq_norm = F.aggregate(doubles, F.lit(0.0), lambda acc, x: acc + x * x)
    fits_score_type = sq_norm < (
        2.0**63 * (1 - 1e-9) if score_type == "bigint" else 1e300
    )
    df = df.select(*columns).toDF("id", "vector")
    df = df.filter(F.isnotnull("id") & is_finite(doubles) & fits_score_type)
    return df.distinct().withColumn("length", F.size("vector"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class MTreeIndex:
    """A reusable M-tree index over all valid vectors in a table.

    Each page entry stores its vector, its distance to the page's parent entry, its covering
    radius and a target: the vector id on a leaf page, or the child page otherwise.

    Rows with a null id, and vectors that are null, non-finite or large enough to overflow a score,
    are excluded from both indexing and querying. Rows are deduplicated, vectors of different
    dimensions never match, and other columns are ignored.
    """

    pages: DataFrame
    root: RootPage

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        page_capacity: int = 128,
        tree_rows: int = 16_384,
        sample_rows: int = 8192,
    ) -> "MTreeIndex":
        """Build the index. Scores are exact longs for integer vectors, and doubles otherwise.

        Root centres are computed from at most `sample_rows` vectors, one centre per eight, and are
        the only data sent to every task. Their radii cover all vectors, so sampling does not
        affect the results.
        """
        if page_capacity < 2:
            raise ValueError("a page holds at least two entries")
        element_type = (
            df.select(quoted_col(vector_column)).schema[0].dataType.elementType
        )
        score_type = "bigint" if isinstance(element_type, IntegralType) else "double"
        vectors = _select_valid_vectors(df, id_column, vector_column, score_type)
        row_count = df.count()
        num_trees = estimate_group_count(df.sparkSession, row_count, tree_rows)
        centres = choose_centres(vectors, row_count, sample_rows)
        vectors = checkpoint_step(with_regions(vectors, centres), "regions")
        root = RootPage.measure(vectors, centres, num_trees)
        vectors = vectors.select(
            "id", "vector", "length", root.tree_in_region().alias("tree")
        )

        def build_pages(group: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _bulk_load_tree(x, page_capacity)
                for x in _group_by_dimension(group).values()
            )

        pages = in_groups(vectors, "tree", num_trees).applyInArrow(
            build_pages,
            "tree int, length int, sphere double, page bigint, is_leaf boolean,"
            "targets array<bigint>, radii array<double>, parent_distances array<double>,"
            f"components array<{score_type}>",
        )
        return cls(checkpoint_step(pages, "m-tree"), root)

    @property
    def _score_type(self) -> str:
        return self.pages.schema["components"].dataType.elementType.simpleString()

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        block_queries: int = 2048,
    ) -> DataFrame:
        """Return the top `k` matches by inner product for each query.

        The output columns are `query_id`, `rank` (1-based), `id` and `score`. Ties are broken by
        ascending id. A query with fewer than `k` candidates returns them all, so the result is
        empty if either input is empty. Distinct queries with the same id are ranked together.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        queries = _select_valid_vectors(
            queries, id_column, vector_column, self._score_type
        )
        queries = checkpoint_step(self.root.with_homes(queries), "queries")
        search_trees = partial(
            self._visit, k=k, skip_own_id=skip_own_id, block_queries=block_queries
        )

        initial_routes = queries.withColumns(
            {"floor": F.lit(-np.inf), "trees": F.array("home")}
        )
        first_pass = checkpoint_step(
            _rank_top_k(search_trees(initial_routes), k), "first-results"
        )
        min_scores = first_pass.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor")
        )
        queries = queries.join(min_scores, "id", "left").fillna({"floor": -np.inf})
        second_pass = search_trees(
            checkpoint_step(self.root.with_trees_in_reach(queries), "routes")
        )
        return _rank_top_k(first_pass.drop("rank").union(second_pass), k)

    def _visit(
        self, routes: DataFrame, k: int, skip_own_id: bool, block_queries: int
    ) -> DataFrame:
        """Search each query's `trees`, replicating each tree once per block of its queries."""
        requests = routes.select(
            "id", "vector", "length", "floor", F.explode("trees").alias("tree")
        )
        block_counts = requests.groupBy("tree").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        block_counts = checkpoint_step(block_counts, "blocks")
        num_cells = block_counts.agg(F.sum("blocks")).first()[0] or 1
        pages = self.pages.join(block_counts, "tree").withColumn(
            "block", explode_range(F.col("blocks"))
        )
        requests = requests.join(block_counts, "tree")
        requests = requests.withColumn(
            "block", hash_bucket(F.col("blocks"), "vector", "id")
        )
        cell = (F.col("tree").cast("bigint") * _CELL_STRIDE + F.col("block")).alias(
            "cell"
        )
        pages, requests = (
            in_groups(df.select("*", cell).drop("blocks"), "cell", num_cells)
            for df in (pages, requests)
        )

        def search_cell(tree: pa.Table, block: pa.Table) -> pa.Table:
            score_type = tree.schema.field("components").type.value_type
            arrow_schema = pa.schema(
                {"query_id": pa.int64(), "id": pa.int64(), "score": score_type}
            )
            trees = _group_by_dimension(tree)
            queries = _group_by_dimension(block)
            results = [
                _BestFirstSearch(trees[dim], queries[dim], k, skip_own_id).run()
                for dim in trees.keys() & queries.keys()
            ]
            return pa.concat_tables([arrow_schema.empty_table(), *results])

        schema = f"query_id bigint, id bigint, score {self._score_type}"
        return pages.cogroup(requests).applyInArrow(search_cell, schema)
