import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.words import Words, normalize_whitespace
from tests.llm.corpus import words_of
from tests.support import assert_rows_equal, make_df

_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    "\xa0",
    "\x1c",
    "abcdefgh",
    " ",
    "  ",
    "\t",
    "\n",
    "\x0b",
    "\r",
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join))


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    column = pa.array(["left out", *texts], pa.string())[1:]
    hashes, offsets = Words.of(*arrays.flatten_strings(column)).shingles(width)
    expected = [
        (row, tuple(words[i : i + width]))
        for row, words in enumerate(map(words_of, texts))
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    assert arrays.parent_indices(offsets).tolist() == [row for row, _ in expected]
    shingles = [shingle for _, shingle in expected]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_normalize_whitespace_preserves_words(spark):
    texts = [None, "", " \t", " a\x0b\x0cb  c\r\n", "a\xa0b\x1c c\nd"]
    df = make_df(spark, "text string", [(text,) for text in texts])
    actual = df.select("text", normalize_whitespace(F.col("text")))
    assert_rows_equal(actual, [(text, " ".join(words_of(text))) for text in texts])
