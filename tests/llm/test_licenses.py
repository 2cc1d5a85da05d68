import random
import re
import textwrap
from itertools import pairwise

from pyspark.sql import functions as F

from logweir.llm.license_templates import TEMPLATES
from logweir.llm.licenses import scan_licenses
from tests.llm.corpus import DOCS_SCHEMA, generate_prose
from tests.support import assert_rows_equal, make_df, get_physical_plan, to_tuples

FULL_TEXTS = {name: text for name, text in TEMPLATES if len(text) > 150}


def extract_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def scan(spark, *texts: str | None, **options) -> list[list[str]]:
    result_df = scan_licenses(make_df(spark, DOCS_SCHEMA, enumerate(texts)), **options)
    return [
        names
        for _, names in sorted(
            to_tuples(result_df.select("doc_id", "licenses.license"))
        )
    ]


def test_every_template_matches_itself(spark):
    result_df = scan_licenses(make_df(spark, "name string, text string", TEMPLATES))
    assert_rows_equal(
        result_df.select("name", "license", "dice"),
        [(name, name, 1.0) for name, _ in TEMPLATES],
    )


def test_dice_coefficient_of_edited_licenses_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    for text in [*FULL_TEXTS.values()] * 3:
        words = text.split()
        for i in rng.sample(range(10, len(words) - 10), len(words) // 40):
            words[i] = "edited"
        texts.append(
            textwrap.fill(
                " ".join(words), 200, initial_indent="# ", subsequent_indent="# "
            )
        )
    templates = list(FULL_TEXTS.items())

    def find_best_match(text: str) -> tuple[str, float]:
        bigrams = extract_bigrams(text)
        template_bigrams = {
            name: extract_bigrams(template) for name, template in sorted(templates)
        }
        scores = {
            name: 2 * len(bigrams & x) / (len(bigrams) + len(x))
            for name, x in template_bigrams.items()
        }
        return max(scores.items(), key=lambda item: item[1])

    result_df = scan_licenses(make_df(spark, DOCS_SCHEMA, enumerate(texts)), templates)
    assert_rows_equal(
        result_df.select("doc_id", "license", "dice"),
        [(i, *find_best_match(doc)) for i, doc in enumerate(texts)],
    )


def test_detects_notices_embedded_in_text(spark):
    prose = generate_prose(random.Random(2), 30)
    assert scan(
        spark,
        f"{prose}\nRELEASED under the MIT licence!\nAll rights reserved.\n{prose}",
        f"{prose} (c) 2020 Example. All rights reserved. {prose}",
        f"{prose}\n{textwrap.fill(FULL_TEXTS['BSD-3-Clause'], 50)}\n{prose}",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        f"{prose} He lost his license under the bridge, and all rights to the car. {prose}",
    ) == [
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        ["LicenseRef-All-Rights-Reserved"],
        ["BSD-3-Clause"],
        ["CC-BY-NC-4.0"],
        [],
    ]


def test_size_bounds_allow_match_exactly_at_threshold(spark):
    templates = [("b", "a b c d e f g"), ("a", "a b c d e f g"), ("empty", "")]
    texts = "a b c d e", "a b c d"
    assert scan(spark, *texts, templates=templates, min_dice=0.8) == [["a"], []]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = (
        generate_prose(random.Random(3), 20_000) + "\nSPDX-License-Identifier: ISC"
    )
    assert scan(spark, None, "", "\n\n", "word", long_text, long_text) == [
        [],
        [],
        [],
        [],
        ["ISC"],
        ["ISC"],
    ]
    df = make_df(spark, DOCS_SCHEMA, [(None, None)]).withColumn("dice", F.lit("old"))
    assert_rows_equal(scan_licenses(df), [(None, None, None, None, [])])
    assert scan(spark) == []


def test_plan_has_no_python_udfs_shuffles_or_joins(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("EvalPython|InArrow|InPandas|Exchange|Join", plan)
