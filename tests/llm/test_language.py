import math
import random

import pytest
from pyspark.sql import functions as F

from logweir.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import generate_prose
from tests.support import assert_rows_equal, make_df, to_tuples

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = ("en", "en", "de", "fr", "ru")


def generate_labelled_samples(seed: int, repeats: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_prose(rng, 2, language), language) for language in LANGUAGES * repeats
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*generate_labelled_samples(1, 40), (None, "xx"), ("a", None)],
        )
    )


def identify(spark, model, *texts: str | None) -> list[tuple[str, float]]:
    result_df = identify_languages(
        make_df(spark, "n int, text string", enumerate(texts)), model
    )
    return [row[1:] for row in sorted(to_tuples(result_df.drop("text")))]


def test_identifies_language_of_held_out_texts(spark, model):
    texts, languages = zip(*generate_labelled_samples(2, 40), strict=True)
    predictions = identify(spark, model, *texts)
    assert tuple(language for language, _ in predictions) == languages
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_prefers_known_words_and_backs_off_to_shorter_ngrams(spark):
    rows = [("abab abab baba qq", "x"), ("aba zzzz zzzz zzzz zzzz", "y")]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    predictions = identify(spark, model, "ABA!", "ababab", "zzzzzqqqqqqqq", "wqw")
    assert [language for language, _ in predictions] == ["y", "x", "y", "x"]
    # The rarest word has a relative frequency of 1/5 in its language, ten times the floor.
    assert math.isclose(predictions[0][1], 10 / 11, rel_tol=1e-6)


def test_model_respects_max_entries_and_stays_accurate(spark):
    small_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_samples(1, 40)),
        max_entries=2400,
    )
    assert sum(len(table.gains) for table in small_model.tables.values()) <= 2400
    texts, languages = zip(*generate_labelled_samples(3, 10), strict=True)
    assert (
        tuple(language for language, _ in identify(spark, small_model, *texts))
        == languages
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        identify(spark, model, None, "", " \n", "12 + 3!", "\u0301")
        == [("und", 0.0)] * 5
    )


def test_unseen_characters_fall_back_to_most_common_language(spark, model):
    assert identify(spark, model, "漢字") == [("en", 0.25)]


def test_long_texts_and_words_are_not_truncated(spark, model):
    rng = random.Random(4)
    text = generate_prose(rng, 5000, "en") + " " + generate_prose(rng, 20_000, "fr")
    assert [
        prediction[0] for prediction in identify(spark, model, text, "keitpf" * 200_000)
    ] == ["fr", "de"]


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    df = make_df(spark, LABELLED_SCHEMA, [("schung", "fr")] * 2).withColumn(
        "score", F.lit("old")
    )
    result_df = identify_languages(df, model).select(
        "lang", "lang_pred", F.col("score") > 0.5
    )
    assert_rows_equal(result_df, [("fr", "de", True)] * 2)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert_rows_equal(identify_languages(empty_df, model), [])
    assert identify(spark, fit_language_model(empty_df), "words") == [("und", 0.0)]
