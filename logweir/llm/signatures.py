"""b-bit MinHash signatures (Li and Koenig, 2010) and LSH band keys for word shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.llm import arrays
from logweir.llm.words import Words

# Bytes of text hashed per chunk, small enough for the shingles to fit in the CPU cache.
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least
    `percent`. A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. For
    pairs exactly at the threshold, LSH banding and the subsequent similarity estimate each have a
    false negative rate of at most about `miss_rate`. Buckets are split into blocks of about
    `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    block_shingles: int = 2**20
    seed: int = 1

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "keep 1, 2, 4 or 8 bits of enough minima to fill 64-bit words"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies `miss_rate`, or 1 if none does."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)

        sizes = range(1, self.permutations + 1)
        return max(
            (rows for rows in sizes if false_negative_rate(rows) <= self.miss_rate),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair, allowing for sampling error."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        # Subtract an extra standard error to allow for the skew of the binomial distribution.
        return (
            self.percent / 100 + (NormalDist().inv_cdf(self.miss_rate) - 1) * std_error
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity per signature pair, correcting for random collisions."""
        diff_bits = (left ^ right).view(np.uint64)
        for shift in (1, 2, 4)[: int(math.log2(self.bits))]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        match_rate = (
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.permutations
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(*arrays.flatten_strings(pc.ascii_lower(texts)))
        return arrays.distinct_per_item(*words.shingles(self.shingle_words))[:2]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum 32-bit hash under every multiply-shift hash function."""
        multipliers = (
            np.random.default_rng(self.seed).bit_generator.random_raw(self.permutations)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hash_buffer = np.empty_like(shingles)
        raw_minima = np.empty((self.permutations, len(non_empty)), np.uint64)
        for multiplier, row in zip(multipliers, raw_minima, strict=True):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=hash_buffer), starts, out=row
            )
        minima = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        minima[non_empty] = raw_minima.T >> 32
        return minima

    def _band_keys(self, minima: np.ndarray) -> np.ndarray:
        band_rows = self.band_rows
        num_hashes = self.permutations // band_rows * band_rows
        indexed_minima = (
            minima[:, :num_hashes] | np.arange(num_hashes, dtype=np.uint64) << 32
        )
        return (
            arrays.mix64(indexed_minima).reshape(len(minima), -1, band_rows).sum(axis=2)
        )

    def _signatures(self, minima: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (2**self.bits - 1)).reshape(len(minima), -1, len(shifts))
        return (low_bits << shifts).sum(axis=2)

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each row's shingle count, 128-bit set digest, signature and LSH band keys.

        Expects `id` and `text` columns.
        """

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                shingles, offsets = self._sets(chunk["text"])
                minima = self._minima(shingles, offsets)
                digest_inputs = shingles, arrays.mix64(shingles)
                digest = np.stack(
                    [arrays.segment_sums(x, offsets, np.uint64) for x in digest_inputs],
                    1,
                )
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "n_shingles": np.diff(offsets),
                        "digest": arrays.matrix_to_lists(digest.view(np.int64)),
                        "signature": arrays.matrix_to_lists(
                            self._signatures(minima).view(np.int64)
                        ),
                        "buckets": arrays.matrix_to_lists(
                            self._band_keys(minima).view(np.int64)
                        ),
                    }
                )

        array_fields = ", ".join(
            f"{name} array<bigint>" for name in ("digest", "signature", "buckets")
        )
        return texts.mapInArrow(
            compute_sketches, f"id bigint, n_shingles bigint, {array_fields}"
        )

    def shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Return the distinct 64-bit shingle hashes for each (`id`, `text`) row."""

        def compute_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                shingles, offsets = self._sets(chunk["text"])
                sets = arrays.build_list_array(shingles.view(np.int64), offsets)
                yield pa.record_batch({"id": chunk["id"], "shingles": sets})

        return texts.mapInArrow(
            compute_shingle_sets, "id bigint, shingles array<bigint>"
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in arrays.chunk_slices(batch["text"], _CHUNK_BYTES)
        )
