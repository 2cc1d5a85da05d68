"""Embedding deduplication with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Gaussian projections,
quantized into fixed-width bins, hash similar vectors to the same bucket in at least one of several
tables. Vectors within a bucket are then compared exactly.

Exact duplicates are collapsed to one representative. Large buckets are split into blocks, and the
block pairs (tiles) are distributed across tasks. Each task returns a count and one edge per vector
rather than every matching pair.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.buckets import find_shared_buckets, sort_by_tile, required_table_count
from logweir.llm.components import (
    connected_components,
    find_component_roots,
    with_components,
)
from logweir.llm.frames import (
    explode_range,
    estimate_group_count,
    hash_bucket,
    in_groups,
    quoted_col,
    checkpoint_step,
)
from logweir.llm.vectors import is_finite

# Quantization bin width, as a multiple of the maximum distance between near duplicates.
_SLOT_WIDTH = 5

# Target number of vector elements per task, summed over all of its tiles.
_COMPONENTS_PER_TASK = 2**21


def _collision_probability(distance: float, width: float) -> float:
    ratio = width / distance
    exp_term = math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    return math.erf(ratio / math.sqrt(2)) + exp_term


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two first is exact, and keeps the squares from overflowing.
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round so that dot products are exact and bins are identical across machines and batches."""
    return np.rint(values * 2.0**20) / 2.0**20


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH with `tables` hash functions of `projections` quantized projections each."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, min_cosine: float, count: int, miss_rate: float, seed: int
    ) -> "StableHashing":
        """Choose enough projections to separate unrelated vectors and tables to meet `miss_rate`."""
        max_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _SLOT_WIDTH * max_distance
        random_collision_rate = _collision_probability(math.sqrt(2), width)
        num_projections = math.ceil(
            math.log(10 * max(count, 1)) / -math.log(random_collision_rate)
        )
        num_tables = required_table_count(
            _collision_probability(max_distance, width) ** num_projections, miss_rate
        )
        return cls(width, num_projections, num_tables, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Hash functions differ by vector dimension."""
        dim = unit_vectors.shape[1]
        total_projections = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dim])
        directions = _quantize(rng.standard_normal((dim, total_projections)))
        shifts = rng.uniform(0, self.width, total_projections)
        multipliers = rng.bit_generator.random_raw(total_projections).view(np.int64)
        table_salts = rng.bit_generator.random_raw(self.tables).view(np.int64)

        def hash_rows(rows: np.ndarray) -> np.ndarray:
            bins = np.floor(
                (_quantize(rows) @ directions + shifts) / self.width
            ).astype(np.int64)
            return (bins * multipliers).reshape(len(rows), self.tables, -1).sum(
                axis=2
            ) + table_salts

        chunks = np.array_split(unit_vectors, -(-len(unit_vectors) // 256))
        return np.concatenate([hash_rows(chunk) for chunk in chunks])


def _with_buckets(vectors: DataFrame, lsh: StableHashing) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        dims = pc.list_value_length(batch).to_numpy()
        bucket_keys = np.empty((len(batch), lsh.tables), np.int64)
        for dim in np.unique(dims):
            dim_mask = dims == dim
            bucket_keys[dim_mask] = lsh.keys(
                _l2_normalize(arrays.lists_to_matrix(batch.filter(dim_mask)))
            )
        return arrays.matrix_to_lists(bucket_keys)

    hashed = vectors.select(
        "id", F.xxhash64("label").alias("label"), hash_vectors("vector").alias("keys")
    )
    label_scoped_keys = F.transform("keys", lambda key: key.bitwiseXOR(F.col("label")))
    return hashed.select("id", label_scoped_keys.alias("buckets"))


def _compare_tiles(rows: pa.Table, lsh: StableHashing, min_cosine: float) -> pa.Table:
    """Return each matched vector's match count and smallest reachable id within these tiles."""
    rows, tile_offsets = sort_by_tile(rows, "block")
    ids, first_indices, vector_indices = np.unique(
        rows["id"], return_index=True, return_inverse=True
    )
    vectors = rows.take(first_indices).combine_chunks()
    unit_vectors = _l2_normalize(arrays.lists_to_matrix(vectors["vector"]))
    copy_counts = vectors["copies"].to_numpy()
    labels = pc.dictionary_encode(
        arrays.as_contiguous_array(vectors["label"])
    ).indices.to_numpy()
    keys = lsh.keys(unit_vectors)
    block_ids = rows["block"].to_numpy()
    table_ids = rows["table_no"].to_numpy()

    match_counts = np.zeros(len(ids), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(tile_offsets.tolist()):
        members = vector_indices[start:end]
        in_first_block = block_ids[start:end] == block_ids[start]
        if is_diagonal := rows["is_diagonal"][start].as_py():
            left = right = members
        else:
            left = members[in_first_block]
            right = members[~in_first_block]
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        is_match &= labels[left, None] == labels[right]
        if is_diagonal:
            is_match &= left[:, None] < right
        # Count each pair only in the first table where it collides.
        earlier_tables = slice(table_ids[start])
        is_match &= ~(
            keys[left, None, earlier_tables] == keys[None, right, earlier_tables]
        ).any(axis=2)
        if is_match.any():
            match_counts[left] += is_match @ copy_counts[right]
            match_counts[right] += copy_counts[left] @ is_match
            left_indices, right_indices = np.nonzero(is_match)
            roots = find_component_roots(
                len(members), left_indices, right_indices + len(members) - len(right)
            )
            edges.append(np.stack([members, members[roots]]))
    roots = find_component_roots(len(ids), *np.hstack(edges))
    return pa.table({"id": ids, "root": ids[roots], "links": match_counts}).filter(
        match_counts > 0
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, lsh: StableHashing, min_cosine: float, block_rows: int
) -> DataFrame:
    members = checkpoint_step(
        find_shared_buckets(_with_buckets(distinct_vectors, lsh)), "members"
    )
    num_blocks = F.ceil(F.col("size") / block_rows)
    num_tile_rows = members.agg(F.zeroifnull(F.sum(num_blocks))).first()[0]
    avg_dim = distinct_vectors.agg(F.zeroifnull(F.avg(F.size("vector")))).first()[0]
    num_groups = estimate_group_count(
        distinct_vectors.sparkSession,
        int(num_tile_rows * avg_dim),
        _COMPONENTS_PER_TASK,
    )

    tiled = members.join(distinct_vectors, "id").withColumn(
        "block", hash_bucket(num_blocks, "id")
    )
    tiled = tiled.withColumn("partner", explode_range(num_blocks)).withColumns(
        {
            "tile": F.least("block", "partner") * num_blocks
            + F.greatest("block", "partner"),
            "is_diagonal": F.col("block") == F.col("partner"),
        }
    )
    tiled = tiled.withColumn("group", hash_bucket(num_groups, "bucket", "tile")).drop(
        "partner", "size"
    )

    def compare_group(tiles: pa.Table) -> pa.Table:
        dims = pc.list_value_length(tiles["vector"]).to_numpy()
        tiles_by_dim = (tiles.filter(dims == dim) for dim in np.unique(dims))
        return pa.concat_tables(
            _compare_tiles(subset, lsh, min_cosine) for subset in tiles_by_dim
        )

    schema = "id bigint, root bigint, links bigint"
    return checkpoint_step(
        in_groups(tiled, "group", num_groups).applyInArrow(compare_group, schema),
        "links",
    )


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    miss_rate: float = 1e-5,
    block_rows: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Cluster near duplicates, returning the integer id, `n_links`, `component_id` and `kept`.

    Two vectors match if they have the same dimension, the same label (if `label_column` is set) and
    a double-precision cosine similarity of at least `min_cosine`. A pair exactly at the threshold
    is missed with probability at most `miss_rate`. For each input row, `n_links` counts direct
    matches with other vectors and `component_id` is the smallest reachable id, which is the one kept.

    Vectors that are null, zero or non-finite, or have a null label, never match. Rows sharing an id
    are represented by their maximum vector and all receive its result. Rows with a null id are kept
    and have a null component. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine of near duplicates lies above 0 and at most at 1")
    label = quoted_col(label_column).cast("string") if label_column else F.lit("")
    rows = rows.select(
        quoted_col(id_column).cast("bigint"), label, quoted_col(vector_column)
    )
    rows = rows.toDF("id", "label", "vector")
    valid_rows = rows.dropna().filter(
        is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    vectors = valid_rows.groupBy("id").agg(
        F.max(F.struct("label", "vector")).alias("greatest")
    )
    vectors = checkpoint_step(vectors.select("id", "greatest.*"), "vectors")
    distinct_vectors = vectors.groupBy("label", "vector").agg(F.min("id"), F.count("*"))
    distinct_vectors = checkpoint_step(
        distinct_vectors.toDF("label", "vector", "id", "copies"), "distinct-vectors"
    )

    lsh = StableHashing.tuned(min_cosine, distinct_vectors.count(), miss_rate, seed)
    edges = _find_similarity_edges(distinct_vectors, lsh, min_cosine, block_rows)

    duplicate_groups = distinct_vectors.filter("copies > 1").withColumnRenamed(
        "id", "root"
    )
    exact_duplicates = vectors.join(duplicate_groups, ["label", "vector"]).select(
        "id", "root", "copies"
    )
    exact_duplicates = checkpoint_step(exact_duplicates, "copies")
    components = connected_components(
        edges.select("id", "root").union(exact_duplicates.drop("copies"))
    )
    match_counts = edges.groupBy(F.col("id").alias("root")).agg(
        F.sum("links").alias("links")
    )
    ids_with_counts = rows.select("id").join(exact_duplicates, "id", "left")
    ids_with_counts = ids_with_counts.withColumn("root", F.coalesce("root", "id"))
    ids_with_counts = ids_with_counts.join(
        checkpoint_step(match_counts, "link-counts"), "root", "left"
    )
    n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
    clustered = with_components(
        ids_with_counts.select("id", n_links.alias("n_links")), components
    )
    return clustered.withColumnRenamed("id", id_column)
