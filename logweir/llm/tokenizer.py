"""SentencePiece encoding and decoding for DataFrames, built on the FSTs in `transducers`.

The model is compiled once and serialized to the tasks. Pieces never span a word and the space
after it, so each task tokenizes the distinct words in its rows once and reuses the results.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logweir.llm import arrays
from logweir.llm.character_map import CharacterMap
from logweir.llm.frames import quoted_col, with_struct_fields
from logweir.llm.transducers import (
    SPACE,
    Lexicon,
    MergeOrder,
    Normalizer,
    shortest_paths,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10

_CHUNK_BYTES = 8 * 2**20
_REWRITE_BYTES = 2**18
_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """A compiled SentencePiece model. `surfaces` inverts the lexicon, mapping token IDs to bytes."""

    character_map: CharacterMap | None
    normalizer: Normalizer
    lexicon: Lexicon
    merge_order: MergeOrder | None
    surfaces: pa.Array
    adds_prefix: bool

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        mapped = self.character_map.apply(texts)
        output = arrays.build_string_array(
            *self.normalizer.apply(*arrays.flatten_strings(mapped))
        )
        is_erased = pc.and_(pc.equal(mapped, ""), pc.not_equal(texts, ""))
        return pc.if_else(is_erased, self.normalizer.output_if_erased, output)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.character_map:
            return arrays.map_chunks(self._rewrite, texts, _REWRITE_BYTES)
        return arrays.build_string_array(
            *self.normalizer.apply(*arrays.flatten_strings(texts))
        )

    def _word_paths(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token IDs per distinct word, plus the word indices and offsets of the texts."""
        normalized = self._normalize(texts)
        data, offsets = arrays.flatten_strings(
            pc.replace_substring(normalized, _SPACE_MARK, " ")
        )
        is_space = data == SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(arrays.build_string_array(data, starts))

        distinct = words.dictionary
        chunks = (
            arrays.flatten_strings(distinct[x])
            for x in arrays.chunk_slices(distinct, _LATTICE_BYTES)
        )
        paths = [
            arrays.build_list_array(
                *shortest_paths(self.lexicon, self.merge_order, *chunk)
            )
            for chunk in chunks
        ]
        paths = pa.chunked_array(paths, pa.list_(pa.int32())).combine_chunks()
        return paths, words.indices.to_numpy(), np.searchsorted(starts, offsets)

    def _encode(self, texts: pa.Array) -> pa.Array:
        paths, word_indices, offsets = self._word_paths(texts)
        ids, id_offsets = arrays.flatten_lists(paths.take(word_indices))
        row_offsets = pa.array(id_offsets[offsets], pa.int32())
        return pa.ListArray.from_arrays(row_offsets, ids, mask=texts.is_null())

    def _count(self, texts: pa.Array) -> pa.Array:
        paths, word_indices, offsets = self._word_paths(texts)
        return pa.array(
            arrays.segment_sums(np.diff(paths.offsets)[word_indices], offsets)
        )

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(token_ids)
        unk_id = len(self.surfaces) - 1
        ids = ids.fill_null(unk_id).to_numpy()
        pieces = self.surfaces.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        data = pc.binary_join(arrays.build_list_array(pieces, offsets), pa.scalar(b""))
        if self.adds_prefix:
            without_prefix = pc.binary_replace_slice(data, 0, 1, "")
            data = pc.if_else(pc.starts_with(data, " "), without_prefix, data)
        return pc.if_else(token_ids.is_valid(), data, None)

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs, without special tokens. Null stays null; empty text yields [].

        Ties between paths are broken in favor of the longest final piece.
        """

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return arrays.map_chunks(self._encode, texts, _CHUNK_BYTES)

        return encode(F.make_valid_utf8(text.cast("string")))

    def encode_and_verify(self, text: Column) -> Column:
        """Return a struct of `token_ids` and `round_trip` (whether the IDs decode to the input)."""

        def encode_and_verify_chunk(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            round_trip = pc.equal(self._decode(ids), texts.cast(pa.binary())).fill_null(
                True
            )
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        @F.arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_and_verify(texts: pa.Array) -> pa.Array:
            return arrays.map_chunks(encode_and_verify_chunk, texts, _CHUNK_BYTES)

        return encode_and_verify(F.make_valid_utf8(text.cast("string")))

    def count(self, text: Column) -> Column:
        """Return the number of tokens `encode` produces, or 0 for null."""

        @F.arrow_udf("bigint")
        def count(texts: pa.Array) -> pa.Array:
            return arrays.map_chunks(self._count, texts, _CHUNK_BYTES)

        return count(F.make_valid_utf8(text.cast("string")))

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to text, converting space markers to spaces. Null stays null.

        Control tokens are skipped, null or out-of-vocabulary IDs decode to the model's
        `unk_surface`, and invalid UTF-8 sequences are replaced with U+FFFD.
        """

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return arrays.map_chunks(self._decode, ids, _CHUNK_BYTES // 8)

        return F.make_valid_utf8(decode(token_ids).cast("string"))


def _validate_model_supported(model: ModelProto) -> None:
    model_type = model.trainer_spec.model_type
    piece_types = ModelProto.SentencePiece
    unsupported = {
        "a word or character model": model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "no byte fallback": sum(
            piece.type == piece_types.BYTE for piece in model.pieces
        )
        != 256,
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "user-defined or unused pieces": any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ),
        "pieces that span words": any(
            _SPACE_MARK in piece.piece.lstrip(_SPACE_MARK) for piece in model.pieces
        ),
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"the tokenizer has {' and '.join(found)}, which is not supported"
        )


def compile_tokenizer(model: ModelProto) -> Tokenizer:
    """Compile a BPE or unigram model with byte fallback."""
    _validate_model_supported(model)
    piece_types = ModelProto.SentencePiece
    unk_surface = model.trainer_spec.unk_surface.encode()
    vocab, fallback_ids, surfaces = {}, {}, []
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            vocab[text := piece.piece.replace(_SPACE_MARK, " ")] = piece_id
            surfaces.append(text.encode())
        elif piece.type == piece_types.BYTE:
            fallback_ids[byte := bytes([int(piece.piece[1:-1], 16)])] = piece_id
            surfaces.append(byte)
        else:
            surfaces.append(unk_surface if piece.type == piece_types.UNKNOWN else b"")

    scores = np.array([piece.score for piece in model.pieces])
    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    merge_order = MergeOrder(vocab, scores) if is_bpe else None
    weights = np.zeros(len(scores)) if is_bpe else -scores
    # Apply the byte fallback penalty once per character, on its leading byte.
    penalty = weights[list(vocab.values())].max() + _UNKNOWN_PENALTY
    for byte, piece_id in fallback_ids.items():
        weights[piece_id] = 0 if byte[0] & 0xC0 == 0x80 else penalty
    reachable_ids = set(vocab.values()).difference(
        merge_order.unreachable if merge_order else ()
    )
    lexicon = Lexicon.compile(
        fallback_ids | {surfaces[piece_id]: piece_id for piece_id in reachable_ids},
        weights,
    )

    spec = model.normalizer_spec
    normalizer = Normalizer.compile(
        spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    id_to_bytes = pa.array([*surfaces, unk_surface], pa.binary())
    char_map = (
        CharacterMap.compile(spec.precompiled_charsmap)
        if spec.precompiled_charsmap
        else None
    )
    return Tokenizer(
        char_map, normalizer, lexicon, merge_order, id_to_bytes, spec.add_dummy_prefix
    )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a local model file. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return compile_tokenizer(ModelProto.FromString(model_path.read_bytes()))


def tokenize(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `token_ids` and `round_trip` columns. Duplicate rows are preserved."""
    return with_struct_fields(df, tokenizer.encode_and_verify(quoted_col(text_column)))
