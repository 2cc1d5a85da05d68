"""Test the built-in queries on the sample corpus and on a copy with near-duplicates and nulls."""

import html
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweir.llm import queries
from tests.support import assert_rows_equal, read_feed_records, to_records, to_tuples


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_feed_records(data_dir, table)}


@pytest.fixture(scope="module")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(1)
    vectors, docs = (
        read_feed_records(sample_dir, name) for name in ("embeddings", "documents")
    )
    for row in vectors[300:]:
        source = vectors[rng.integers(20)]
        perturbed = np.array(source["embedding"]) + rng.normal(
            0, 0.018, len(source["embedding"])
        )
        row.update(embedding=perturbed.tolist(), label=source["label"])
    vectors[0]["embedding"] = vectors[301]["label"] = vectors[50]["embedding"][3] = None
    docs[0]["text"], docs[1]["text"] = None, ""
    for name, rows in (("embeddings", vectors), ("documents", docs)):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.embedding_near_duplicates, queries.EMBEDDING_NEAR_DUPLICATES_SQL),
        (queries.document_near_duplicates, queries.DOCUMENT_NEAR_DUPLICATES_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{awkward_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, awkward_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "documents", "lang")
    actual = to_records(queries.document_languages(spark, sample_dir))
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert len(actual) == len(labels) and len(correct) > 200 and np.mean(correct) > 0.98


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    actual = to_records(queries.document_quality(spark, sample_dir).filter("held_out"))
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in actual
        if row["doc_id"] in labels
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.97


def test_main_text_matches_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )

    pages = [
        (x["page_id"], x["url"], extract_article(x["html"]))
        for x in read_feed_records(sample_dir, "pages")
    ]
    assert_rows_equal(
        queries.page_main_texts(spark, sample_dir), [(*x, len(x[2])) for x in pages]
    )


def test_all_tokens_round_trip_and_are_packed(spark, sample_dir):
    tokens = to_records(queries.document_tokens(spark, sample_dir))
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in tokens
    )
    packed = (
        queries.packed_sequences(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows_equal(packed, [(row["doc_id"], row["n_tokens"]) for row in tokens])


def test_detects_licenses_without_false_positives(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        doc_id: {name for name, phrase in phrases.items() if phrase in text}
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    }
    actual = queries.document_licenses(spark, sample_dir).select(
        "doc_id", "licenses.license"
    )
    assert any(expected.values())
    assert {doc_id: set(names) for doc_id, names in to_tuples(actual)} == expected
