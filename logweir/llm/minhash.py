"""Near-duplicate document detection with b-bit MinHash.

A single pass over the texts computes each document's LSH band keys and a signature that packs the
low bits of its MinHash values. Documents with identical shingle sets are deduplicated to one
representative. Documents that share a band form candidate pairs. A popcount over their signatures
estimates their similarity, and full shingle sets are fetched and compared only for likely matches.

Bucket members are first compared with the bucket's most central member, which connects a group of
duplicates in linear time. Only members still outside the bucket's largest connected component are
then compared with all others. Comparisons run in tiles of bounded size, distributed across tasks,
and each tile emits one edge per document rather than every matching pair.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.buckets import find_shared_buckets, sort_by_tile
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
    unused_column_name,
)
from logweir.llm.signatures import MinHash

# Fixed overhead added to each document's shingle count, to bound the number of rows per block.
_ROW_WEIGHT = 1024
_WEIGHT_PER_TASK = 2**23

_PAIRS_PER_BATCH = 2**15
_SHINGLES_PER_BATCH = 2**12

_TILE_SCHEMA = "group int, bucket bigint, tile bigint, is_probe boolean, id bigint"


def _filter_candidates(rows: pa.Table, minhash: MinHash) -> pa.Table:
    """Keep rows with a likely match in their tile, skipping pairs that share an earlier band."""
    rows, tile_offsets = sort_by_tile(rows, "is_probe")
    is_probe = rows["is_probe"].to_numpy()
    components = rows["component_id"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    band_idx = rows["table_no"].to_numpy()
    signatures = arrays.lists_to_matrix(rows["signature"])
    bands = arrays.lists_to_matrix(rows["buckets"])
    tile_starts = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    pair_counts = is_probe * np.repeat(
        arrays.segment_sums(~is_probe, tile_offsets), np.diff(tile_offsets)
    )

    is_candidate = np.zeros(len(rows), bool)
    for batch in arrays.slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
        right = arrays.concat_ranges(tile_starts[batch], pair_counts[batch])
        smaller = np.minimum(sizes[left], sizes[right])
        larger = np.maximum(sizes[left], sizes[right])
        pair_mask = (
            minhash.estimate(signatures[left], signatures[right])
            >= minhash.lowest_estimate
        )
        pair_mask &= 100 * smaller >= minhash.percent * larger
        pair_mask &= components[left] != components[right]
        left, right = left[pair_mask], right[pair_mask]
        is_first_shared_band = (bands[left] == bands[right]).argmax(axis=1) == band_idx[
            left
        ]
        is_candidate[left[is_first_shared_band]] = is_candidate[
            right[is_first_shared_band]
        ] = True
    return rows.select(["group", "bucket", "tile", "is_probe", "id"]).filter(
        is_candidate
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, split: int
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets before `split` and the remaining sets."""
    order = np.argsort(shingles)
    run_offsets = arrays.run_offsets(shingles[order])
    set_ids = arrays.parent_indices(offsets)[order]
    counts = np.diff(run_offsets)
    left_counts = arrays.segment_sums(set_ids < split, run_offsets)
    on_both_sides = (left_counts > 0) & (left_counts < counts)
    set_ids = set_ids[np.repeat(on_both_sides, counts)]
    counts = counts[on_both_sides]

    overlaps = np.zeros((split, len(offsets) - 1 - split))
    run_offsets = arrays.lengths_to_offsets(counts)
    for start in range(0, len(counts), _SHINGLES_PER_BATCH):
        bounds = run_offsets[start : start + _SHINGLES_PER_BATCH + 1]
        incidence = np.zeros((len(offsets) - 1, len(bounds) - 1), np.float32)
        incidence[set_ids[bounds[0] : bounds[-1]], arrays.parent_indices(bounds)] = 1
        overlaps += incidence[:split] @ incidence[split:].T
    return overlaps


def _verify_candidates(rows: pa.Table, minhash: MinHash) -> pa.Table:
    """Check exact Jaccard similarity per tile and link each document to its component root."""
    rows, tile_offsets = sort_by_tile(rows, "is_probe")
    ids = rows["id"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    shingles, offsets = arrays.flatten_lists(rows["shingles"])
    shingles, edges = shingles.to_numpy(), []
    for start, end in pairwise(tile_offsets.tolist()):
        split = np.count_nonzero(~is_probe[start:end])
        bounds = offsets[start : end + 1]
        intersection = _intersection_sizes(
            shingles[bounds[0] : bounds[-1]], bounds - bounds[0], split
        )
        union = np.add.outer(*np.split(np.diff(bounds), [split])) - intersection
        left, right = np.nonzero(100 * intersection >= minhash.percent * union)
        roots = start + find_component_roots(end - start, left, split + right)
        edges.append(np.stack([ids[start:end], ids[roots]]))
    return pa.table(list(np.hstack(edges)), ["id", "root"])


def _find_edges(
    members: DataFrame,
    plans: DataFrame,
    is_probe: Column,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Find near-duplicate edges by comparing each bucket's probes with all its members, blockwise.

    `plans` lists the buckets to process, with their total member `weight` and `probe_weight`.
    """
    plans = checkpoint_step(plans, "bucket-plans")
    n_blocks, n_probe_blocks = (
        F.ceil(F.col(name) / minhash.block_shingles)
        for name in ("weight", "probe_weight")
    )
    weight = F.col("weight") * n_probe_blocks + F.col("probe_weight") * n_blocks
    n_groups = estimate_group_count(
        plans.sparkSession, plans.agg(F.sum(weight)).first()[0], _WEIGHT_PER_TASK
    )

    probe_flags = F.array_distinct(F.array(F.lit(False), is_probe))
    df = members.join(plans, "bucket").withColumn("is_probe", F.explode(probe_flags))
    n_opposite_blocks = F.when(F.col("is_probe"), n_blocks).otherwise(n_probe_blocks)
    df = df.withColumn("opposite", explode_range(n_opposite_blocks))
    probe_tile = hash_bucket(n_probe_blocks, "id") * n_blocks + F.col("opposite")
    member_tile = F.col("opposite") * n_blocks + hash_bucket(n_blocks, "id")
    df = df.withColumn(
        "tile", F.when(F.col("is_probe"), probe_tile).otherwise(member_tile)
    )
    df = df.withColumn("group", hash_bucket(n_groups, "bucket", "tile"))

    candidates = in_groups(df, "group", n_groups).applyInArrow(
        lambda x: _filter_candidates(x, minhash), _TILE_SCHEMA
    )
    with_shingles = in_groups(candidates.join(shingle_sets, "id"), "group", n_groups)
    return with_shingles.applyInArrow(
        lambda tiles: _verify_candidates(tiles, minhash), "id bigint, root bigint"
    )


def _find_centre_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Probe each bucket with the member that has the largest total bucket size across its bands."""
    weight = F.col("n_shingles") + _ROW_WEIGHT
    rank = F.struct("company", F.bitwise_not("id"))
    plans = members.groupBy("bucket").agg(
        F.max_by("id", rank).alias("centre"),
        F.max(weight).alias("probe_weight"),
        F.sum(weight).alias("weight"),
    )
    members = members.withColumn("component_id", F.col("id"))
    return _find_edges(
        members, plans, F.col("id") == F.col("centre"), shingle_sets, minhash
    )


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Probe each bucket with all members that are outside its largest component."""
    weight = F.sum(F.col("n_shingles") + _ROW_WEIGHT).alias("part")
    component_weights = members.groupBy("bucket", "component_id").agg(weight)
    plans = component_weights.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("part", "component_id")).alias("largest"),
        (F.sum("part") - F.max("part")).alias("probe_weight"),
        F.sum("part").alias("weight"),
    )
    is_probe = F.col("component_id") != F.col("largest")
    return _find_edges(
        members, plans.filter("probe_weight > 0"), is_probe, shingle_sets, minhash
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    representatives = checkpoint_step(
        valid_sketches.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs),
        "sets",
    )
    exact_edges = valid_sketches.join(
        representatives.withColumnRenamed("id", "root"), "digest"
    ).select("id", "root")
    exact_edges = checkpoint_step(exact_edges.filter("id != root"), "copies")

    members = find_shared_buckets(representatives).join(
        representatives.drop("digest"), "id"
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("id"))
    members = checkpoint_step(
        members.withColumn("company", total_bucket_size), "members"
    )
    candidates = texts.join(
        members.select("id").distinct().hint("shuffle_hash"), "id", "semi"
    )
    shingle_sets = checkpoint_step(
        minhash.shingle_sets(candidates.distinct()), "shingles"
    )

    components = connected_components(
        _find_centre_edges(members, shingle_sets, minhash)
    )
    remaining_edges = _find_remaining_edges(
        with_components(members, components), shingle_sets, minhash
    )
    return connected_components(components.union(exact_edges).union(remaining_edges))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    columns = quoted_col(id_column).cast("bigint"), quoted_col(text_column).cast(
        "string"
    )
    return docs.select(*columns).toDF("id", "text")


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents and return each row's integer id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Texts are never truncated. A text shorter than the shingle size counts as a single shingle; a
    null text or one without words has no shingles and matches nothing. Rows with the same id share
    a component, and any of their texts can produce a match. Rows with a null id are kept and have a
    null component. Other columns are ignored, and empty input returns no rows.
    """
    texts = _texts(docs, id_column, text_column)
    sketches = checkpoint_step(minhash.sketches(texts), "sketches")
    shingle_counts = sketches.select("id", "n_shingles")
    clusters = with_components(
        shingle_counts, _find_components(texts, sketches, minhash)
    )
    return clusters.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same id are deduplicated to one whose text sorts highest. Each task selects its
    top row before the shuffle, so an id may have any number of rows. All rows with a null id are
    kept.
    """
    texts = _texts(docs, id_column, text_column)
    temp_column = unused_column_name(docs)
    sketches = checkpoint_step(minhash.sketches(texts), "sketches")
    dropped_ids = _find_components(texts, sketches, minhash).select("id")
    duplicate_ids = (
        sketches.groupBy("id").count().filter("id IS NOT NULL AND count > 1")
    )
    duplicate_ids = checkpoint_step(duplicate_ids.select("id"), "repeated-ids")
    doc_id = quoted_col(id_column).cast("bigint")

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        docs_with_id = docs.filter(doc_id.isNotNull())
        return docs_with_id.join(
            ids.toDF(temp_column).hint("merge"), doc_id == F.col(temp_column), how
        )

    retained_docs = join_on_id(dropped_ids.union(duplicate_ids), "anti").union(
        docs.filter(doc_id.isNull())
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    versions = join_on_id(
        checkpoint_step(duplicate_ids.subtract(dropped_ids), "kept-ids"), "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(doc_id).orderBy(quoted_col(text_column).desc())
    )
    versions = checkpoint_step(versions, "versions").withColumn(temp_column, row_number)
    return retained_docs.union(
        versions.filter(F.col(temp_column) == 1).drop(temp_column)
    )
