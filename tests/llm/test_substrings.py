import random

import pytest
from pyspark.sql import functions as F

from logweir.llm.substrings import remove_repeated_passages
from tests.llm.corpus import DOCS_SCHEMA, generate_words, words_of
from tests.support import assert_rows_equal, make_df, to_records


def brute_force_dedup(docs: list[tuple], width: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(docs):
        words = words_of(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + j for i, x in enumerate(windows) if x in seen for j in range(width)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return retained_words


def assert_matches_brute_force(spark, docs: list[tuple], width: int, **options) -> None:
    actual = to_records(
        remove_repeated_passages(make_df(spark, DOCS_SCHEMA, docs), width, **options)
    )
    expected = brute_force_dedup(docs, width)
    texts = dict(docs)
    assert {row["doc_id"]: words_of(row["text"]) for row in actual} == expected
    assert any(row["removal"]["n_removed"] for row in actual)
    for row in actual:
        report = row["removal"]
        word_count = len(words_of(texts[row["doc_id"]]))
        assert report["n_words"] == word_count
        assert report["n_removed"] == word_count - len(expected[row["doc_id"]])
        assert report["n_removed"] or row["text"] == texts[row["doc_id"]]


@pytest.mark.parametrize("width", [1, 4, 13, 50])
def test_matches_brute_force_across_passage_lengths_and_alignments(spark, width):
    rng = random.Random(width)
    source = generate_words(rng, 60 * width)

    def generate_text() -> str:
        words = []
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(source))
            words += generate_words(rng, rng.randint(0, 9))
            words += source[start : start + rng.randint(width - 1, 2 * width)]
        return "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)

    docs = [(doc_id, generate_text()) for doc_id in rng.sample(range(-500, 500), 150)]
    assert_matches_brute_force(spark, docs, width, shard_bytes=2000 + 300 * width)


def test_ignores_short_matches_from_small_vocabulary(spark):
    rng = random.Random(2)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, docs, 13, shard_bytes=1500)


def test_packet_relaying_does_not_change_results(spark):
    rng = random.Random(6)
    docs = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, docs, 8, shard_bytes=1400, max_packets=4)


def test_removes_passage_at_end_of_long_text(spark):
    words = generate_words(random.Random(5), 300_000)
    docs = [
        (1, " ".join(words[-13:])),
        (2, " ".join(words)),
        (3, " ".join(words[:-5] + ["end"])),
    ]
    assert_matches_brute_force(spark, docs, 13, shard_bytes=2**20)


def test_reports_maximal_repeats_and_preserves_remaining_whitespace(spark):
    docs = [
        (1, "a b c d"),
        (2, "x y z"),
        (3, " p\nq  a b c d\nr\ts x y z\n"),
        (4, "x y z a b c"),
    ]
    actual = remove_repeated_passages(make_df(spark, DOCS_SCHEMA, docs), 3).filter(
        "doc_id > 2"
    )
    assert_rows_equal(
        actual.select("text", F.inline("removal.repeats")),
        [(" p\nq  r\ts\n", 2, 4, 1), (" p\nq  r\ts\n", 8, 3, 2), ("", 0, 6, 1)],
    )


def test_handles_nulls_duplicates_and_column_collisions(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "a b a b"),
        (3, "a b a b"),
        (None, "a b"),
        (None, "c d"),
    ]
    df = make_df(spark, DOCS_SCHEMA, [*docs, (4, "c d a b"), (4, "c d a b")])
    extra_columns = {
        name: F.lit(name) for name in ("id", "shard", "rest", "a.b", "removal")
    }
    actual = remove_repeated_passages(df.withColumns(extra_columns), 2)
    assert actual.columns == ["doc_id", "text", *extra_columns]
    expected = [*docs, (4, "c d"), (4, "c d")]
    assert_rows_equal(
        actual.drop("removal"),
        [(*doc, "id", "shard", "rest", "a.b") for doc in expected],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeated_passages(make_df(spark, DOCS_SCHEMA, [])), [])
