"""Split text into words on ASCII whitespace and hash word sequences."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Bases of two independent polynomial hashes modulo 2 ** 64.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_blocks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(limits - positions, 8)]
        )

    lengths = ends - starts
    hashes = mix64(read_blocks(starts, ends)) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_extra_blocks)
    block_idx = concat_ranges(1, num_extra_blocks)
    extra_blocks = read_blocks(starts[span_idx] + 8 * block_idx, ends[span_idx])
    np.add.at(hashes, span_idx, mix64(extra_blocks ^ mix64(block_idx.view(np.uint64))))
    return mix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """Flattened words from a batch of texts, with byte ranges, hashes and per-text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = _hash_spans(data, starts, ends)
        return cls(starts, ends, hashes, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hash_sequences(
        self, starts: np.ndarray, lengths: np.ndarray | int, base: int = FIRST_BASE
    ) -> np.ndarray:
        """Hash `lengths` words from each word index in `starts`, in constant time per sequence."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self.hashes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 2**64), len(self.hashes))
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and per-text offsets. A shorter text is one shingle."""
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        hashes = self.hash_sequences(
            concat_ranges(self.offsets[:-1], counts), np.repeat(widths, counts)
        )
        return hashes, lengths_to_offsets(counts)
