"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half the minimum passage length, so every passage contains a
complete block. The blocks are indexed, and every sliding window of the same size probes the index.
Each hit is then extended to all minimum-length passages that contain it. Extensions that also
occur in an earlier document are merged into maximal duplicate spans.

Comparing a hit with every document containing its block would take quadratic time for frequent
passages, so extensions are compared by fingerprint and only the smallest document id is looked up.

Documents are shuffled once into shards of bounded size, and the index is hash-partitioned into the
same number of partitions. Each shard deduplicates its keys before sending them, which avoids hot
keys. Keys are sent in packed arrays (four bytes per probe), and responses refer to them by position.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm import arrays
from logweir.llm.frames import estimate_group_count, hash_bucket, in_groups, quoted_col
from logweir.llm.packets import KeyExchange, build_responses, unpack_column
from logweir.llm.words import SECOND_BASE, Words

# A probe packs a 30-bit key with these two flags in the low bits. Key collisions are resolved when
# the extensions are compared.
_IS_BLOCK, _IN_SEVERAL_ROWS = 1, 2

_NO_ID = np.iinfo(np.int64).max

_PROBES_SCHEMA = "keys array<int>"
_HITS_SCHEMA = "shard int, places array<int>"
_EXTENSIONS_SCHEMA = "keys array<bigint>, holders array<bigint>"
_HOLDERS_SCHEMA = "shard int, places array<int>, holders array<bigint>"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, kept_text string,"
    "repeats array<struct<first_word: bigint, n_words: bigint, source_id: bigint>>"
)


class _Shard:
    """One shard's documents and sliding windows, sorted by content hash for a stable key order."""

    def __init__(self, docs: pa.Table, min_words: int, exchange: KeyExchange):
        self.number = docs["shard"][0].as_py()
        self.min_words = min_words
        self.exchange = exchange
        self.ids = docs["id"].fill_null(_NO_ID).to_numpy()
        self.data, self.text_offsets = arrays.flatten_strings(docs["text"])
        self.words = words = Words.of(self.data, self.text_offsets)
        self.row_of = arrays.parent_indices(words.offsets)
        self.block = (min_words + 1) // 2

        is_eligible = (words.counts >= min_words) & docs["id"].is_valid().to_numpy()
        windows = arrays.concat_ranges(
            words.offsets[:-1], is_eligible * (words.counts - self.block + 1)
        )
        hashes = words.hash_sequences(windows, self.block)
        keys = (hashes >> 32) * exchange.count >> 32 << 32 | hashes & 0xFFFFFFFC
        order = np.argsort(keys)
        self.windows, keys = windows[order], keys[order]
        self.key_offsets = arrays.run_offsets(keys)
        self.keys = keys[self.key_offsets[:-1]]

    def probes(self) -> pa.Table:
        """Build one probe per distinct window key, flagging those that are also blocks to index."""
        rows = self.row_of[self.windows]
        starts = self.key_offsets[:-1]
        is_block = (self.windows - self.words.offsets[rows]) % self.block == 0
        in_several_rows = np.minimum.reduceat(rows, starts) < np.maximum.reduceat(
            rows, starts
        )
        flags = (
            np.logical_or.reduceat(is_block, starts) * _IS_BLOCK
            | in_several_rows * _IN_SEVERAL_ROWS
        )
        probes = self.keys.astype(np.int32) | flags.astype(np.int32)
        return self.exchange.ask(self.number, self.keys >> 32, keys=probes)

    def _extend(self, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend hits to passages of `min_words` words and group them by fingerprint.

        Returns the passage start positions, the group offsets, and each group's partition and key.
        """
        words, offsets = self.words, self.key_offsets
        hit_starts = np.sort(
            self.windows[arrays.concat_ranges(offsets[hits], np.diff(offsets)[hits])]
        )
        rows = self.row_of[hit_starts]
        min_starts = np.maximum(
            hit_starts + self.block - self.min_words, words.offsets[rows]
        )
        max_starts = np.minimum(hit_starts, words.offsets[rows + 1] - self.min_words)
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        starts = arrays.concat_ranges(min_starts, max_starts - min_starts + 1)

        keys = words.hash_sequences(starts, self.min_words)
        partitions = (
            words.hash_sequences(starts, self.min_words, SECOND_BASE)
            % self.exchange.count
        )
        order = np.lexsort((keys, partitions))
        groups = arrays.run_offsets(keys[order])
        return (
            starts[order],
            groups,
            partitions[order[groups[:-1]]],
            keys[order[groups[:-1]]],
        )

    def _first_holders(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(self.ids[self.row_of[starts]], groups[:-1])

    def extensions(self, hits: np.ndarray) -> pa.Table:
        """Build requests with each distinct extension and its smallest document id in this shard."""
        starts, groups, partitions, keys = self._extend(hits)
        min_ids = self._first_holders(starts, groups)
        return self.exchange.ask(
            self.number, partitions, keys=keys.view(np.int64), holders=min_ids
        )

    def repeats(
        self, hits: np.ndarray, earlier_matches: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and earliest source id of each maximal span of duplicate words."""
        starts, groups, _, _ = self._extend(hits)
        min_ids = self._first_holders(starts, groups)
        min_ids[unpack_column(earlier_matches, "places")] = unpack_column(
            earlier_matches, "holders"
        )
        source_ids = np.repeat(min_ids, np.diff(groups))
        duplicates = np.flatnonzero(source_ids < self.ids[self.row_of[starts]])
        duplicates = duplicates[np.argsort(starts[duplicates])]
        starts = starts[duplicates]
        source_ids = source_ids[duplicates]

        gap_counts = np.cumsum(np.diff(starts, prepend=0) > self.min_words)
        span_offsets = arrays.run_offsets(gap_counts + self.row_of[starts])
        ends = starts[span_offsets[1:] - 1] + self.min_words
        return (
            starts[span_offsets[:-1]],
            ends,
            np.minimum.reduceat(source_ids, span_offsets[:-1]),
        )

    def text_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given word spans removed.

        Also removes the whitespace between each span and the next word, or the previous word if
        the span ends the document.
        """
        words, rows = self.words, self.row_of[starts]
        byte_starts = words.starts[starts]
        byte_ends = words.ends[ends - 1]
        trim_after = ends < words.offsets[rows + 1]
        byte_ends[trim_after] = words.starts[ends[trim_after]]
        trim_before = ~trim_after & (starts > words.offsets[rows])
        byte_starts[trim_before] = words.ends[starts[trim_before] - 1]

        bounds = np.concatenate(
            [[0], np.stack([byte_starts, byte_ends], 1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        offset_shifts = arrays.lengths_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(starts, words.offsets)
        ]
        return arrays.build_string_array(
            self.data[keep_mask], self.text_offsets - offset_shifts
        )


def _find_duplicate_blocks(probes: pa.Table) -> pa.Table:
    """Find the block keys in one index partition that occur in more than one document."""
    keys = unpack_column(probes, "keys").astype(np.int64)
    sorted_probes = np.sort(keys << 32 | np.arange(len(keys)))
    offsets = arrays.run_offsets(sorted_probes >> 34)
    flags = np.bitwise_or.reduceat(sorted_probes >> 32, offsets[:-1])
    shard_counts = np.diff(offsets)
    is_hit = (flags & _IS_BLOCK > 0) & (
        (shard_counts > 1) | (flags & _IN_SEVERAL_ROWS > 0)
    )
    return build_responses(
        probes, np.sort(sorted_probes[np.repeat(is_hit, shard_counts)] & 0xFFFFFFFF)
    )


def _find_earlier_occurrences(extensions: pa.Table) -> pa.Table:
    """Find the extensions in one index partition whose earliest document is in another shard."""
    keys = unpack_column(extensions, "keys")
    doc_ids = unpack_column(extensions, "holders")
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(unique_keys), _NO_ID)
    np.minimum.at(min_ids, group_ids, doc_ids)
    duplicates = np.flatnonzero(min_ids[group_ids] < doc_ids)
    return build_responses(
        extensions, duplicates, holders=min_ids[group_ids[duplicates]]
    )


def _remove_duplicate_spans(
    build_shard: Callable[[pa.Table], _Shard], docs: pa.Table, responses: pa.Table
) -> pa.Table:
    shard = build_shard(docs)
    is_hit = responses["holders"].is_null()
    hits = unpack_column(responses.filter(is_hit), "places")
    starts, ends, source_ids = shard.repeats(hits, responses.drop_null())
    offsets = np.searchsorted(starts, shard.words.offsets)
    starts_in_doc = starts - shard.words.offsets[shard.row_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts_in_doc, ends - starts, source_ids],
        ["first_word", "n_words", "source_id"],
    )
    result = {
        "n_words": shard.words.counts,
        "n_removed": arrays.segment_sums(ends - starts, offsets),
        "kept_text": shard.text_without(starts, ends),
        "repeats": arrays.build_list_array(spans, offsets),
    }
    return pa.table({**result, "rest": docs["rest"]})


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_column: str = "removal",
    shard_bytes: int = 8 * 2**20,
    max_packets: int = 2**15,
) -> DataFrame:
    """Remove passages of `min_words` or more words that also occur in a document with a smaller id.

    All rows are returned, with the text deduplicated and other columns unchanged. `report_column`
    is added or replaced with a struct of `n_words` (before removal), `n_removed` and `repeats`: the
    start position, length and earliest source id of each removed span. Duplicates are detected on
    the original input, so the earliest document containing a passage keeps it. Passages are
    compared by fingerprints of at least 64 bits.

    Null texts stay null and have a word count of 0. Duplicates within a document or between rows
    with the same id are kept. Rows with a null id are neither deduplicated nor used as a source.
    Empty input returns no rows. Each task holds about `shard_bytes` of text, but longer documents
    are never split. With more than `max_packets` shards, index requests are routed through relays,
    which does not affect the result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    doc_id = quoted_col(id_column).cast("bigint")
    text = quoted_col(text_column).cast("string")
    total_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length(text)) + 64)).first()[0]
    num_shards = estimate_group_count(docs.sparkSession, total_bytes, shard_bytes)

    passthrough_cols = [
        text.isNull() if name == text_column else quoted_col(name)
        for name in docs.columns
    ]
    passthrough = F.struct(
        *(column.alias(f"c{i}") for i, column in enumerate(passthrough_cols))
    )
    sharded_docs = docs.select(
        hash_bucket(num_shards, doc_id, text), doc_id, text, passthrough
    )
    sharded_docs = sharded_docs.toDF("shard", "id", "text", "rest")
    group_by_shard = partial(in_groups, number="shard", groups=num_shards)
    exchange = KeyExchange.between(num_shards, max_packets)
    shards = group_by_shard(sharded_docs)
    build_shard = partial(_Shard, min_words=min_words, exchange=exchange)

    probes = shards.applyInArrow(
        lambda docs: build_shard(docs).probes(), exchange.columns(_PROBES_SCHEMA)
    )
    hits = exchange.answers(probes, _find_duplicate_blocks, _HITS_SCHEMA)
    extensions = shards.cogroup(group_by_shard(hits)).applyInArrow(
        lambda docs, hits: build_shard(docs).extensions(unpack_column(hits, "places")),
        exchange.columns(_EXTENSIONS_SCHEMA),
    )
    earlier_matches = exchange.answers(
        extensions, _find_earlier_occurrences, _HOLDERS_SCHEMA
    )
    responses = earlier_matches.unionByName(hits, allowMissingColumns=True)
    deduplicated = shards.cogroup(group_by_shard(responses)).applyInArrow(
        lambda docs, responses: _remove_duplicate_spans(build_shard, docs, responses),
        StructType.fromDDL(_RESULT_SCHEMA).add(sharded_docs.schema["rest"]),
    )

    columns = {name: F.col(f"rest.c{i}") for i, name in enumerate(docs.columns)}
    columns[text_column] = F.when(~columns[text_column], F.col("kept_text"))
    columns[report_column] = F.struct("n_words", "n_removed", "repeats")
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )
