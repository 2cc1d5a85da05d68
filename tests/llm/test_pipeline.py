import random
from pathlib import Path

import pyarrow.parquet as pq

from corpus_pipeline import PIPELINE_STAGES, run
from logweir.llm.frames import checkpoint_step
from logweir.llm.tables import read_table
from tests.llm.corpus import generate_corrupted_text, generate_prose
from tests.support import make_arrow_table, assert_rows_equal, to_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, score int"
)


def write_corpus(data_dir: Path, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, lang, None, len(text or ""), 7) for doc_id, text, lang in docs
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    languages = ("en", "de", "fr")
    clean = [
        (n, generate_prose(rng, rng.randint(20, 60), lang), lang)
        for n, lang in enumerate(languages * 50)
    ]
    corrupted = [(n, generate_corrupted_text(rng), "en") for n in range(200, 280)]
    russian = [(n, generate_prose(rng, 30, "ru"), None) for n in range(300, 320)]
    unique_text = generate_prose(rng, 20)
    passage = " ".join(clean[3][1].split()[10:70])
    duplicates = [
        (400, clean[0][1], "en"),
        (401, clean[1][1] + " Ende.", "de"),
        clean[2],
    ]
    edge_cases = [
        (500, f"{unique_text}\n{passage}", None),
        (600, None, "en"),
        (601, "", None),
    ]
    labels = [(n, 1) for n, *_ in clean[:120] + russian] + [
        (n, 0) for n, *_ in corrupted[:70]
    ]
    data_dir = write_corpus(
        tmp_path, clean + corrupted + russian + duplicates + edge_cases, labels
    )

    docs = read_table(spark, data_dir, "documents")
    outputs = []
    for name, stage in PIPELINE_STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = checkpoint_step(stage(spark, docs, data_dir), name)
        outputs.append(to_records(docs))

    ids = [sorted(row["doc_id"] for row in rows) for rows in outputs]
    retained_ids = [*range(150), 500]
    assert ids[0] == sorted([*retained_ids, 2, 400, 401, *range(300, 320)])
    assert ids[1] == sorted([*retained_ids, 2, 400, 401])
    assert ids[2] == ids[3] == ids[4] == retained_ids
    assert sorted(tuple(row.values()) for row in outputs[3]) == [
        (n, text, lang, None, len(text), 7)
        for n, text, lang in [*clean, (500, unique_text, "en")]
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(run(spark, write_corpus(tmp_path, [], [])), [])


def test_handles_null_labels_languages_and_ids(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(None, "the", None), (1, "the " * 100_000, None)], [(1, None)]
    )
    assert_rows_equal(
        run(spark, data_dir).groupBy("doc_id").sum("n_tokens"),
        [(None, 1), (1, 100_001)],
    )
