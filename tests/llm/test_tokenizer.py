import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from logweir.llm.tokenizer import (
    DEFAULT_MODEL,
    compile_tokenizer,
    load_tokenizer,
    tokenize,
)
from tests.llm.corpus import generate_prose
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def build_small_model(
    rng: random.Random, model_type: int, prefix: bool, squeeze: bool
) -> ModelProto:
    """Build a model with a synthetic vocabulary. BPE merge ranks are unordered and include ties."""
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model_type, True
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aé", repeat=size)
    ]
    multichar_pieces = rng.sample(
        words[2:] + [f"▁{word}" for word in words] + ["▁▁"], 35
    )
    for piece in ["a", "é", "▁", *multichar_pieces]:
        score = (
            rng.randint(1, 12)
            if model_type == TrainerSpec.BPE
            else rng.randint(1, 999) / 64
        )
        model.pieces.add(piece=piece, score=-score)
    return model


_FRAGMENTS = st.sampled_from(
    [" ", "    ", "▁", "\n", "the", "ing", "a", "é", "1", "<s>", "漢", "🙃"]
)


@settings(deadline=None)
@given(st.lists(st.text() | st.lists(_FRAGMENTS, max_size=60).map("".join)))
def test_token_ids_match_sentencepiece_for_any_text(tokenizer, library, texts):
    ids = tokenizer._encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert tokenizer._decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize(("prefix", "squeeze"), list(product([False, True], repeat=2)))
def test_small_models_match_sentencepiece(model_type, prefix, squeeze):
    for seed in range(10):
        rng = random.Random(seed)
        model = build_small_model(rng, model_type, prefix, squeeze)
        texts = [
            "".join(rng.choices("aaaaéééé  xü", k=rng.randint(0, 30)))
            for _ in range(200)
        ]
        reference = SentencePieceProcessor(model_proto=model.SerializeToString())
        actual = compile_tokenizer(model)._encode(pa.array(texts))
        assert actual.to_pylist() == reference.encode(texts)


def build_model_with_rules(rule_name: str, prefix: bool, squeeze: bool) -> ModelProto:
    rules = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    )
    model = build_small_model(random.Random(3), TrainerSpec.BPE, prefix, squeeze)
    model.normalizer_spec.precompiled_charsmap = (
        rules.normalizer_spec.precompiled_charsmap
    )
    return model


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_unicode_normalization_matches_sentencepiece(rules):
    model = build_model_with_rules(rules, prefix=False, squeeze=False)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = [characters[i : i + 7] for i in range(0, len(characters), 7)]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert compile_tokenizer(model)._encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize(("prefix", "squeeze"), list(product([False, True], repeat=2)))
def test_models_with_character_map_match_sentencepiece(prefix, squeeze):
    rng = random.Random(4)
    model = build_model_with_rules("nmt_nfkc_cf", prefix, squeeze)
    alphabet = "aAeé\u0301\u0323ａ ▁\t\u3000\x01\x00ﬁ¨ｶﾞ\u1100\u1161\u11a8\ufdfa"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3000)]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    tokenizer = compile_tokenizer(model)
    for batch in (texts, ["\x01", "e", "\u0301"], [""], []):
        actual = tokenizer._encode(pa.array([None, *batch], pa.string()))
        assert actual.to_pylist() == [None, *map(reference.encode, batch)]


def test_rejects_model_with_pieces_spanning_words():
    model = build_small_model(random.Random(1), TrainerSpec.BPE, True, False)
    model.pieces.add(piece="a▁a")
    with pytest.raises(ValueError, match="span words"):
        compile_tokenizer(model)


def test_edge_case_texts_round_trip(spark, tokenizer, library):
    long_texts = [
        generate_prose(random.Random(2), 20_000, "de"),
        "a" * 20_001,
        "漢字🙃" * 50_000,
    ]
    texts = ["", " ", "twice", "twice", " a\x00\r\n b  ", *long_texts]
    df = make_df(
        spark,
        "text string, token_ids string",
        [(text, "old") for text in [None, *texts]],
    )
    actual = tokenize(df, tokenizer).select(
        "token_ids",
        tokenizer.count(F.col("text")),
        tokenizer.decode(F.col("token_ids")),
    )
    expected = [
        (ids, len(ids), text)
        for text, ids in zip(texts, library.encode(texts), strict=True)
    ]
    assert_rows_equal(actual, [(None, 0, None), *expected])


def test_literal_whitespace_marker_fails_round_trip(spark, tokenizer):
    df = tokenize(
        make_df(spark, "text string", [("a b",), ("a▁b",), (None,)]), tokenizer
    )
    ids_match = F.col("token_ids").eqNullSafe(tokenizer.encode(F.col("text")))
    actual = df.filter(ids_match).select("text", "round_trip")
    assert_rows_equal(actual, [("a b", True), ("a▁b", False), (None, True)])


def test_text_changed_by_normalization_fails_round_trip(spark):
    tokenizer = compile_tokenizer(
        build_model_with_rules("nmt_nfkc", prefix=True, squeeze=True)
    )
    df = tokenize(
        make_df(spark, "text string", [("fine",), ("ﬁne",), (None,)]), tokenizer
    )
    actual = df.select(tokenizer.decode(F.col("token_ids")), "round_trip")
    assert_rows_equal(actual, [("fine", True), ("fine", False), (None, True)])


def test_decodes_control_and_invalid_token_ids(spark, tokenizer, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE6>")
    rows = [
        ([1, word_id, 2],),
        ([word_id, lead_byte_id],),
        ([word_id, None, -1, 99_999],),
    ]
    actual = make_df(spark, "ids array<int>", rows).select(
        tokenizer.decode(F.col("ids"))
    )
    assert_rows_equal(actual, [("the",), ("the\ufffd",), ("the" + " ⁇ " * 3,)])


def test_handles_empty_input(spark, tokenizer):
    assert_rows_equal(tokenize(make_df(spark, "text string", []), tokenizer), [])
