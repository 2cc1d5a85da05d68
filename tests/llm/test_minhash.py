import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logweir.llm.arrays import lists_to_matrix
from logweir.llm.minhash import drop_near_duplicates, cluster_near_duplicates
from logweir.llm.signatures import MinHash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_words,
    find_connected_components,
    words_of,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(docs: list[tuple], minhash: MinHash) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, minhash.shingle_words) for doc_id, text in docs
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= minhash.percent * len(a | b)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "method", [MinHash(3, 85, block_shingles=4000), MinHash(5, 80, bits=1)]
)
def test_near_threshold_clusters_and_chains_match_brute_force(spark, method):
    rng, texts = random.Random(3), []
    for _ in range(6):
        base = chain_tail = generate_words(rng, 120)
        texts += [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(30)]
        texts += [
            chain_tail := replace_random_words(rng, chain_tail, rng.randint(2, 4))
            for _ in range(15)
        ]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    expected = brute_force_dedup(docs, method)
    assert 20 < sum(is_root for *_, is_root in expected) < 200
    assert_rows_equal(
        cluster_near_duplicates(make_df(spark, DOCS_SCHEMA, docs), method), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    docs = list(
        enumerate(map(" ".join, [words[:100], words[:85], words[100:], words[100:184]]))
    )
    result_df = cluster_near_duplicates(
        make_df(spark, DOCS_SCHEMA, docs), MinHash(1, 85)
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(1, permutations=4096, bits=bits)
    words = [f"w{i}" for i in range(2000)]
    docs = [
        (offset, " ".join(words[offset : offset + 1000]))
        for offset in (0, 100, 500, 1000)
    ]
    sketches_df = minhash.sketches(make_df(spark, "id bigint, text string", docs))
    signatures = lists_to_matrix(sketches_df.toArrow().sort_by("id")["signature"])
    expected = [(1000 - offset) / (1000 + offset) for offset, _ in docs]
    assert minhash.estimate(signatures[0], signatures) == pytest.approx(
        expected, abs=0.05
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(random.Random(4), 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É b c",
        "é b c",
        "a a a a",
        "a a a",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:190_000]),
        " ".join(words[:100_000] + words[::-2]),
    ]
    docs = list(enumerate(texts))
    minhash = MinHash(3, 85)
    df = make_df(spark, DOCS_SCHEMA, [*docs, docs[5], (None, "one two")])
    df = df.withColumns(
        {name: F.lit("clash") for name in ("id", "kept", "bucket", "a.b")}
    )
    expected = brute_force_dedup(docs, minhash)
    expected += [expected[5], (None, 1, None, True)]
    assert_rows_equal(cluster_near_duplicates(df, minhash), expected)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "a b"),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, DOCS_SCHEMA, docs).withColumn("id", F.lit(7))
    )
    assert_rows_equal(deduped_df, [(*doc, 7) for doc in docs[2:]])


def test_skewed_ids_are_deduplicated_before_shuffle(spark):
    docs = [
        (1, "a"),
        *[(2, "a"), (2, "b"), (3, "c"), (3, "d"), (3, None)] * 500,
        (4, "e"),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, DOCS_SCHEMA, docs))
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)
    assert_rows_equal(deduped_df, [(1, "a"), (3, "d"), (4, "e")])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(cluster_near_duplicates(make_df(spark, DOCS_SCHEMA, [])), [])
