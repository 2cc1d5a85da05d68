"""Finite-state transducer for character normalization (e.g. NFKC) before tokenization.

A SentencePiece model stores it as a double-array trie over bytes, followed by the replacements
that its final states emit. The longest matching rule applies at each position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logweir.llm import arrays

# Bit masks for a trie unit's transition label, final-state flag and output value.
_LABEL = 0x800000FF
_IS_FINAL = 0x100
_OUTPUT = 0x7FFFFFFF


def _select_non_overlapping_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of greedily chosen non-overlapping spans. `starts` must be ascending."""
    next_span = np.append(np.searchsorted(starts, ends), len(starts))
    selected = np.zeros(1, np.int64)
    while selected[-1] < len(starts):
        selected = np.concatenate([selected, next_span[selected]])
        next_span = next_span[next_span]
    return selected[selected < len(starts)]


@dataclass(frozen=True)
class CharacterMap:
    """Normalization trie with transitions at `state ^ byte` and null-terminated replacements."""

    units: np.ndarray
    targets: np.ndarray
    replacements: np.ndarray

    @classmethod
    def compile(cls, serialized: bytes) -> "CharacterMap":
        trie_end = 4 + int.from_bytes(serialized[:4], "little")
        units = np.frombuffer(serialized[4:trie_end], "<u4").astype(np.int64)
        targets = np.arange(len(units)) ^ (units >> 10 << np.where(units & 0x200, 8, 0))
        return cls(units, targets, np.frombuffer(serialized[trie_end:], np.uint8))

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of each span to rewrite."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        ends, replacement_starts = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        length = 0
        states = np.full(len(starts), self.targets[0])
        while len(starts):
            next_bytes = data[starts + length]
            length = length + 1
            units = self.units[states ^ next_bytes]
            states = self.targets[states ^ next_bytes]
            has_transition = units & _LABEL == next_bytes
            is_final = has_transition & (units & _IS_FINAL > 0)
            ends[starts[is_final]] = starts[is_final] + length
            replacement_starts[starts[is_final]] = (
                self.units[states[is_final]] & _OUTPUT
            )
            is_active = has_transition & is_interior[starts + length]
            starts = starts[is_active]
            states = states[is_active]
        starts = np.flatnonzero(ends)
        starts = starts[_select_non_overlapping_spans(starts, ends[starts])]
        return starts, ends[starts], replacement_starts[starts]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalized texts, treating nulls as empty strings."""
        data, offsets = arrays.flatten_strings(texts)
        starts, ends, replacement_starts = self._matches(data, offsets)
        terminators = np.flatnonzero(self.replacements == 0)
        replacement_lengths = (
            terminators[np.searchsorted(terminators, replacement_starts)]
            - replacement_starts
        )

        # Interleave unchanged input spans with replacements.
        span_starts, span_lengths = np.empty((2, 2 * len(starts) + 1), np.int64)
        span_starts[::2], span_starts[1::2] = (
            np.append(0, ends),
            len(data) + replacement_starts,
        )
        span_lengths[::2], span_lengths[1::2] = (
            np.append(starts, len(data)) - span_starts[::2],
            replacement_lengths,
        )
        output = np.concatenate([data, self.replacements])[
            arrays.concat_ranges(span_starts, span_lengths)
        ]
        offset_deltas = arrays.lengths_to_offsets(
            replacement_lengths - (ends - starts)
        )[np.searchsorted(starts, offsets)]
        return arrays.build_string_array(output, offsets + offset_deltas)
