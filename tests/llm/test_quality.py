import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from logweir.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import generate_corrupted_text, generate_prose
from tests.support import assert_rows_equal, make_df, to_tuples

LABELLED_SCHEMA = "text string, quality int"


def generate_labelled_samples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    positives = [(generate_prose(rng, rng.randint(2, 60)), 1) for _ in range(3 * count)]
    return positives + [(generate_corrupted_text(rng), 0) for _ in range(count)]


def fit(spark, rows: list[tuple], num_partitions: int = 3):
    train_df = make_df(spark, LABELLED_SCHEMA, rows).repartition(num_partitions)
    return fit_quality_model(
        train_df.withColumn("statistics", text_statistics(F.col("text")))
    )


def scores(spark, model, *texts: str | None) -> list[float]:
    scored_df = score_quality(
        make_df(spark, "n int, text string", enumerate(texts)), model
    )
    return [score for _, score in sorted(to_tuples(scored_df.drop("text")))]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *generate_labelled_samples(1, 100),
            (None, 1),
            ("no label", None),
            ("odd label", 7),
        ],
    )


def test_computes_statistics_for_short_text(spark):
    df = make_df(spark, "text string", [("Ab ab #1.\n\nAb ab #1.\nlonger",)])
    actual = dict(
        zip(
            STATISTICS,
            df.select(text_statistics(F.col("text"))).first()[0],
            strict=True,
        )
    )
    assert actual == pytest.approx(
        {
            "log_words": math.log(8),
            "log_word_length": math.log1p(20 / 7),
            "log_words_per_line": math.log1p(7 / 3),
            "upper_case_share": 2 / 27,
            "digit_share": 2 / 27,
            "punctuation_share": 2 / 27,
            "symbol_share": 2 / 27,
            "short_word_share": 6 / 7,
            "letter_start_share": 5 / 7,
            "sentence_end_share": 2 / 7,
            "distinct_word_share": 4 / 7,
            "top_word_share": 1 / 7,
            "repeated_pair_share": 2 / 7,
            "repeated_phrase_share": 0,
            "repeated_line_share": 1 / 3,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.uniform(-2, 2, (20, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(size=(4, 20_000)) / 2
    )(points)
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2**2))
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).max() < 0.03


def test_isotonic_regression_pools_by_weight():
    scores, labels = fit_isotonic_curve(
        [(2, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2.0, 2)]
    )
    assert (scores.tolist(), labels.tolist()) == ([0, 0.5, 1], [0, 0.5, 1])


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_samples(2, 60), strict=True)
    actual = np.array(scores(spark, model, *texts))
    assert ((actual >= 0) & (actual <= 1)).all() and (
        (actual >= 0.3) == labels
    ).mean() > 0.98


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(3)
    noisy_model = fit(
        spark,
        [
            (text, label and int(rng.random() < 0.7))
            for text, label in generate_labelled_samples(3, 400)
        ],
    )
    positive_texts = [text for text, label in generate_labelled_samples(4, 40) if label]
    assert np.mean(scores(spark, noisy_model, *positive_texts)) == pytest.approx(
        0.7, abs=0.05
    )


def test_fit_is_independent_of_partitioning(spark, model):
    assert fit(spark, generate_labelled_samples(1, 100), 1).weights == pytest.approx(
        model.weights, abs=1e-5
    )


def test_scores_null_blank_duplicate_and_spam_texts(spark, model):
    prose = generate_prose(random.Random(5), 30)
    actual = scores(
        spark, model, None, "", " \n", prose, prose, prose + " spam" * 400_000
    )
    assert actual[:3] == [0, 0, 0] and actual[3] == actual[4] > 0.9 and actual[5] < 0.3


def test_overwrites_existing_score_column(spark, model):
    df = make_df(spark, "text string, score string, statistics int", [(None, "old", 1)])
    assert_rows_equal(score_quality(df, model), [(None, 0.0, 1)])


def test_handles_empty_input_and_single_class(spark, model):
    assert scores(spark, model) == []
    assert scores(spark, fit(spark, []), "some words") == [0.5]
    assert scores(spark, fit(spark, [("one example", 1)]), "$$$ 123") == [1.0]
