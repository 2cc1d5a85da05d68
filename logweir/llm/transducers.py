"""A SentencePiece model as weighted finite-state transducers (FSTs) over the tropical semiring.

`Normalizer` normalizes spaces. `Lexicon` is a trie that consumes bytes and, at the end of a piece,
emits its ID and returns to the root; bytes with no matching piece use a fallback arc. For a
unigram model, the weights are the pieces' negative log probabilities.

BPE scores are merge ranks, which are not additive along a path. However, a sequence of pieces is
a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023).
`MergeOrder` is an acceptor that assigns infinite weight to invalid pairs, so composing with it
makes the shortest path the BPE encoding.

All transducers are vectorized over batches of inputs.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from logweir.llm import arrays

SPACE = 0x20

_START, _TEXT, _GAP = range(3)
_NEVER = np.iinfo(np.int32).max
_MEMO_BITS = 22


@dataclass(frozen=True)
class Normalizer:
    """Whitespace FST, with flags per state and byte class to emit a space and to copy the byte."""

    spaces: np.ndarray
    copies: np.ndarray

    @classmethod
    def compile(cls, add_prefix: bool, collapse_spaces: bool) -> "Normalizer":
        spaces = np.zeros((3, 2), bool)
        copies = np.ones((3, 2), bool)
        spaces[_START] = add_prefix
        if collapse_spaces:
            # Emit one space per run of spaces, and only if text follows.
            spaces[:, 1] = copies[:, 1] = False
            spaces[_GAP, 0] = True
        return cls(spaces, copies)

    @property
    def output_if_erased(self) -> str:
        """The output when the character map removes every character: at most the dummy prefix."""
        return " " if self.spaces[_START, 1] else ""

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalize a batch of texts and return the output bytes and offsets."""
        is_space = (data == SPACE).view(np.uint8)
        state = np.concatenate([[np.uint8(_START)], is_space + _TEXT])
        # The FST stays in the start state until it copies its first byte.
        start_lengths = np.ones(len(offsets), np.int64)
        if not self.copies[_START, 1]:
            non_space_idx = np.append(np.flatnonzero(data != SPACE), len(data))
            start_lengths += (
                non_space_idx[np.searchsorted(non_space_idx, offsets)] - offsets
            )
        state[arrays.concat_ranges(offsets, start_lengths)] = _START

        arcs = 2 * state[:-1] + is_space
        added = np.flatnonzero(self.spaces.take(arcs))
        dropped = np.flatnonzero(~self.copies.take(arcs))
        output = np.insert(
            np.delete(data, dropped), added - np.searchsorted(dropped, added), SPACE
        )
        return output, offsets + np.searchsorted(added, offsets) - np.searchsorted(
            dropped, offsets
        )


class MergeOrder:
    """Acceptor for valid BPE sequences. The state is the previous piece; arcs are computed lazily."""

    def __init__(self, vocab: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        # For each piece and merge step, record the first and last symbols and the next merge rank.
        shape = (self._size, max(map(len, vocab)))
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self._next_rank = np.full(shape, _NEVER, np.int32)
        self.unreachable, merges = [], {}
        for text, piece_id in vocab.items():
            if not set(text) <= vocab.keys():
                raise ValueError(
                    f"a character of the piece {text!r} is no piece itself"
                )
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merges[vocab[text[:split]] * self._size + vocab[text[split:]]] = (
                        ranks[piece_id]
                    )
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = vocab[symbols[0]]
                self._last[piece_id, step] = vocab[symbols[-1]]
                pairs = enumerate(left + right for left, right in pairwise(symbols))
                if not (
                    candidates := [(ranks[vocab[x]], i) for i, x in pairs if x in vocab]
                ):
                    break
                self._next_rank[piece_id, step], i = min(candidates)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) > 1:
                self.unreachable.append(piece_id)
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), _NEVER], np.int32)
        self._memo = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return True where no cross-boundary merge takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._first.shape[1]
        right = right * self._first.shape[1]
        while len(pending):
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            pair_keys = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            boundary_rank = self._merge_ranks[self._merges.get_indexer(pair_keys)]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NEVER)
            advance_left = left_rank <= right_rank
            left = left + advance_left
            right = right + ~advance_left
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_valid

    def has_arc(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece can follow its predecessor, using a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1, np.int64)
        pair_keys = prev_ids * self._size + piece_ids
        slots = (pair_keys * 0x61C8864680B583EB >> 64 - _MEMO_BITS) & (
            2**_MEMO_BITS - 1
        )
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                prev_ids[misses], piece_ids[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary byte trie. Arc n leads to state n + 1, which may emit a piece with its weight."""

    arcs: pd.Index
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def compile(cls, vocab: dict[bytes, int], weights: np.ndarray) -> "Lexicon":
        arcs, outputs = {}, {}
        for surface, piece_id in vocab.items():
            state = 0
            for byte in surface:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            outputs[state] = piece_id
        output_ids = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 1)]
        )
        return cls(pd.Index(list(arcs), np.int64), output_ids, weights)

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build a batch's lattice: the start, end and ID of every matching piece, shortest first."""
        is_inside = np.ones(len(data) + 1, bool)
        is_inside[offsets] = False
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches = []
        while len(ends):
            states = self.arcs.get_indexer(states << 8 | data[ends]) + 1
            ends = ends + 1
            pieces = self.outputs[states]
            complete = np.flatnonzero(pieces >= 0)
            matches.append(
                (ends[complete] - len(matches) - 1, ends[complete], pieces[complete])
            )
            active = np.flatnonzero((states > 0) & is_inside[ends])
            states, ends = states[active], ends[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def shortest_paths(
    lexicon: Lexicon,
    merge_order: MergeOrder | None,
    data: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs and offsets of each input's shortest path. Inputs must be non-empty.

    One state per position is sufficient: among the paths that reach it with the fewest byte
    fallbacks, the merge order accepts exactly one.
    """
    starts, ends, pieces = lexicon.compose(data, offsets)
    # A position that no piece spans is a cut point shared by all paths. The segments between cut
    # points are independent, so they are searched in parallel from a shared source node.
    max_end = np.zeros(len(data) + 1, np.int64)
    max_end[starts + 1] = ends
    is_cut_point = np.maximum.accumulate(max_end) == np.arange(len(data) + 1)
    cut_points = np.flatnonzero(is_cut_point)
    depth_at = arrays.concat_ranges(1, np.diff(cut_points))
    depths = depth_at.astype(np.min_scalar_type(depth_at.max()))[ends - 1]
    depth_order = np.argsort(depths, kind="stable")
    starts = np.where(is_cut_point[starts], 0, starts)[depth_order]
    ends = ends[depth_order]
    pieces = pieces[depth_order]

    distance = np.full(len(data) + 1, np.inf)
    distance[0] = 0
    last_piece, backpointers = np.zeros((2, len(data) + 1), np.int64)
    for lo, hi in pairwise(arrays.run_offsets(depths[depth_order]).tolist()):
        start = starts[lo:hi]
        end = ends[lo:hi]
        piece = pieces[lo:hi]
        if merge_order:
            allowed = np.flatnonzero(
                merge_order.has_arc(last_piece[start], piece) | (start == 0)
            )
            start = start[allowed]
            end = end[allowed]
            piece = piece[allowed]
        weight = distance[start] + lexicon.weights[piece]
        np.minimum.at(distance, end, weight)
        best = np.flatnonzero(weight == distance[end])
        last_piece[end[best]], backpointers[end[best]] = piece[best], start[best]

    on_path = np.zeros(len(data) + 1, bool)
    positions = cut_points
    while len(positions := positions[positions > 0]):
        on_path[positions] = True
        positions = backpointers[positions]
    path = np.flatnonzero(on_path)
    return last_piece[path].astype(np.int32), np.searchsorted(
        path, offsets, side="right"
    )
