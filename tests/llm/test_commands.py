import random

import pytest

from logweir.cli import main
from logweir.llm.commands import PROGRAM
from tests.llm.corpus import generate_corrupted_text, generate_prose
from tests.support import assert_rows_equal, write_parquet_file


@pytest.fixture
def run(spark, tmp_path):
    def run_command(output_name: str, command_line: str):
        main(f"--output {tmp_path}/{output_name} {command_line}".split(), PROGRAM)
        return spark.read.parquet(f"{tmp_path}/{output_name}")

    return run_command


@pytest.mark.parametrize(
    "command", PROGRAM.commands, ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"], PROGRAM)
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_html_to_packed_sequences_pipeline_decodes_to_expected_text(run, tmp_path):
    texts = ["red green blue", "Red green blue", "one two red green blue"]
    pages = [(doc_id, f"<nav>Home</nav><p>{text}") for doc_id, text in enumerate(texts)]
    write_parquet_file(tmp_path / "pages", "doc_id bigint, html string", pages)
    run("texts", f"extract-main-text --pages {tmp_path}/pages")
    run("unique", f"deduplicate --docs {tmp_path}/texts")
    run("cut", f"remove-repeated-passages --docs {tmp_path}/unique --min-words 3")
    run("tokens", f"encode --docs {tmp_path}/cut")
    run("packed", f"pack --docs {tmp_path}/tokens --padding-id 2 --lengths 8 16")
    decoded_df = run("decoded", f"decode --docs {tmp_path}/packed")
    result_df = decoded_df.selectExpr("text", "doc_ids", "size(token_ids)")
    assert_rows_equal(result_df, [("red green blue one two", [0, 2], 8)])


def test_scores_quality_and_tags_languages_and_licenses(run, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_prose(rng, 20, lang), lang, 1)
        for i, lang in enumerate(["en", "ru"] * 20)
    ]
    corrupted_rows = [
        (i, f"{generate_corrupted_text(rng)}\nLicensed under CC0 1.0", None, 0)
        for i in range(50, 90)
    ]
    schema = "doc_id bigint, text string, lang string, quality int"
    docs_path = write_parquet_file(
        tmp_path / "docs", schema, clean_rows + corrupted_rows
    )
    scored_df = run("rated", f"rate-quality --docs {docs_path} --labels {docs_path}")
    assert scored_df.filter("int(score > 0.5) = quality").count() == 80
    tagged_df = run(
        "languages", f"tag-languages --docs {docs_path} --examples {docs_path}"
    )
    assert tagged_df.filter("lang_pred = lang").count() == 40
    license_counts_df = (
        run("licenses", f"tag-licenses --docs {docs_path}")
        .groupBy("quality", "license")
        .count()
    )
    assert_rows_equal(license_counts_df, [(0, "CC0-1.0", 40), (1, None, 40)])


def test_searches_vectors_and_clusters_near_duplicates(run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.125]), (3, [0.0, 1.0])]
    vectors_path = write_parquet_file(
        tmp_path / "vectors", "vec_id bigint, embedding array<float>", rows
    )
    neighbors_df = run(
        "found",
        f"search-vectors --vectors {vectors_path} --queries {vectors_path} --k 1",
    )
    assert_rows_equal(neighbors_df, [(1, 1, 2, 2.0), (2, 1, 1, 2.0), (3, 1, 2, 0.125)])
    clusters_df = run("groups", f"near-duplicate-vectors --rows {vectors_path}")
    assert_rows_equal(
        clusters_df.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3)]
    )
