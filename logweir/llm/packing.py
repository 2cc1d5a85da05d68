"""Packs documents into training sequences of several allowed lengths, using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The chunks are hash-partitioned
into groups of bounded size, each a representative sample of the corpus, and each group is packed
independently. Chunks are assigned longest first to the open sequence with the tightest fit, or else
to a new one of the length with the lowest cost per token. Finally, each sequence is downsized to
the cheapest length that fits its contents.

Short sequences can be cheap but pack poorly, so each group is packed once per candidate minimum
length for new sequences, and the lowest-cost plan is selected.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.frames import (
    estimate_group_count,
    hash_bucket,
    in_groups,
    quoted_col,
    checkpoint_step,
)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def training_costs(
    lengths: Iterable[int], overhead_tokens: int = 64, model_width: int = 4096
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead + length + attention."""
    return {
        length: overhead_tokens + length + length**2 / (12 * model_width)
        for length in lengths
    }


def _pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack chunks by best fit and return each chunk's sequence index and offset."""
    by_token_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    sequences, offsets, used_tokens = [], [], []
    # Bit n of `free_space_mask` is set if some sequence has exactly n tokens of free space.
    by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            sequence = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = next(length for length in by_token_cost if length >= size)
            sequence = len(used_tokens)
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += size
        by_free_space[free_space - size].append(sequence)
        free_space_mask |= 1 << (free_space - size)
    return sequences, offsets


def _pack_group(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    chunks = chunks.sort_by(
        [("n_tokens", "descending"), ("id", "ascending"), ("start", "ascending")]
    )
    sizes = chunks["n_tokens"].to_pylist()
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    lengths = np.array(by_cost)
    length_costs = np.array([costs[length] for length in by_cost])

    def pack(min_length: int) -> tuple:
        allowed_costs = {
            length: cost for length, cost in costs.items() if length >= min_length
        }
        sequences, offsets = _pack_best_fit(sizes, allowed_costs)
        length_indices = (np.bincount(sequences, sizes)[:, None] <= lengths).argmax(
            axis=1
        )
        return (
            length_costs[length_indices].sum(),
            sequences,
            lengths[length_indices][sequences],
            offsets,
        )

    _, sequences, capacities, offsets = min(
        map(pack, sorted(costs)), key=lambda plan: plan[0]
    )
    assignments = {
        "sequence_id": np.array(sequences) + (chunks["group"][0].as_py() << 32),
        "capacity": capacities.astype(np.int32),
        "offset": np.array(offsets, np.int32),
    }
    return pa.table(
        {name: chunks[name] for name in ("id", "start", "n_tokens")} | assignments
    )


def plan_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    group_pieces: int = 100_000,
) -> DataFrame:
    """Assign every token to a sequence. `costs` maps each allowed sequence length to its cost.

    Returns one row per chunk: the integer document id, the chunk's `start` and `n_tokens` within
    the document, and its assigned `sequence_id`, `capacity` and `offset`. Rows with a null or
    non-positive length produce no chunks. Duplicate rows and rows with a null id are packed like
    any other, and ties between chunks are broken by ascending id. Other columns are ignored, and
    empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("permit at least one sequence length, and only positive ones")
    max_length = max(costs)
    columns = (quoted_col(name).cast("bigint") for name in (id_column, length_column))
    lengths = docs.select(*columns, F.spark_partition_id()).toDF(
        "id", "length", "origin"
    )
    lengths = checkpoint_step(lengths, "lengths").filter("length > 0")
    num_chunks = lengths.agg(F.sum(F.ceil(F.col("length") / max_length))).first()[0]
    num_groups = estimate_group_count(docs.sparkSession, num_chunks, group_pieces)

    # Number duplicate rows within each input partition, as a salt that spreads them across groups.
    salt = F.row_number().over(
        Window.partitionBy("origin", "id", "length").orderBy("id")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))
    chunks = lengths.withColumn("copy", salt).withColumn("start", F.explode(starts))
    chunks = chunks.select(
        hash_bucket(num_groups, "id", "length", "start", "copy").alias("group"),
        "id",
        "start",
        F.least(F.col("length") - F.col("start"), F.lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )
    plan = in_groups(chunks, "group", num_groups).applyInArrow(
        lambda group: _pack_group(group, costs),
        "id bigint, start bigint, n_tokens int, sequence_id bigint, capacity int, offset int",
    )
    return plan.withColumnRenamed("id", id_column)


def _assemble_sequences(chunks: DataFrame, padding_id: int) -> DataFrame:
    chunk_tokens = F.slice(
        "tokens", F.col("start").cast("int") + 1, F.col("n_tokens")
    ).alias("tokens")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "n_tokens", chunk_tokens))
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("pieces"), F.sum("n_tokens").cast("int").alias("filled")
    )
    padding = F.array_repeat(F.lit(padding_id), F.col("capacity") - F.col("filled"))
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.tokens"), padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.n_tokens").alias("lengths"),
    )


def fill_sequences(
    plan: DataFrame,
    docs: DataFrame,
    padding_id: int,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Build the padded `token_ids`, `doc_ids` and chunk `lengths` of each planned `sequence_id`.

    The document id is the join key, so `docs` must have exactly one row per id. If ids may be
    null or duplicated, use `pack_sequences`.
    """
    tokens = docs.select(quoted_col(id_column), quoted_col(tokens_column)).toDF(
        "doc_id", "tokens"
    )
    return _assemble_sequences(
        plan.withColumnRenamed(id_column, "doc_id").join(tokens, "doc_id"), padding_id
    )


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    padding_id: int,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Plan and fill sequences in one step, returning the same schema as `fill_sequences`.

    Rows get a surrogate key and are checkpointed first, so each row's tokens are packed exactly
    once even if its id is null or duplicated. Rows without tokens produce no chunks, and other
    columns are ignored.
    """
    keyed_docs = docs.select(
        F.monotonically_increasing_id(),
        quoted_col(id_column),
        quoted_col(tokens_column),
    )
    keyed_docs = checkpoint_step(keyed_docs.toDF("id", "doc_id", "tokens"), "tokens")
    plan = plan_sequences(
        keyed_docs.withColumn("n_tokens", F.array_size("tokens")), costs, "id"
    )
    return _assemble_sequences(plan.join(keyed_docs, "id"), padding_id)
