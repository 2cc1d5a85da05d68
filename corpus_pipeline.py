"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the data shuffled during deduplication. Each stage's output is
checkpointed to shared storage, so losing an executor never recomputes an earlier stage.

Every stage takes the session, the previous stage's output documents and the corpus directory.
All but the last preserve their input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.frames import checkpoint_step, unused_column_name
from logweir.llm.language import fit_language_model
from logweir.llm.minhash import drop_near_duplicates
from logweir.llm.packing import SEQUENCE_LENGTHS, plan_sequences, training_costs
from logweir.llm.quality import MIN_QUALITY, fit_quality_model
from logweir.llm.signatures import MinHash
from logweir.llm.substrings import remove_repeated_passages
from logweir.llm.tables import read_table
from logweir.llm.text_statistics import text_statistics
from logweir.llm.tokenizer import load_tokenizer
from logweir.plans.barriers import with_pushdown_barrier

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = MinHash(shingle_words=5, percent=80)
MIN_PASSAGE_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the corpus's labelled subset.

    Documents with null text or no words are dropped. If there are no labels, all others are kept.
    """
    statistics = text_statistics(F.col("text"))
    corpus = read_table(spark, sf_dir, "documents").select(
        "doc_id", statistics.alias("statistics")
    )
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").distinct()
    model = fit_quality_model(
        checkpoint_step(corpus, "statistics").join(labels, "doc_id")
    )
    return docs.filter(model.probability(statistics) >= MIN_QUALITY)


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents with a low confidence score.

    Documents with no letters are dropped. If there are no language labels to train on, the input
    is returned unchanged.
    """
    model = fit_language_model(docs)
    prediction_col = unused_column_name(docs)
    if not model.languages:
        return docs
    docs = with_pushdown_barrier(
        docs, **{prediction_col: model.identify(F.col("text"))}
    )
    docs = docs.filter(F.col(prediction_col)["score"] >= MIN_LANGUAGE_SCORE)
    return docs.withColumn("lang", F.col(prediction_col)["lang_pred"]).drop(
        prediction_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, and drop documents that lose all words."""
    report_col = unused_column_name(docs)
    docs = remove_repeated_passages(docs, MIN_PASSAGE_WORDS, report_column=report_col)
    n_words = F.col(report_col)["n_words"]
    n_removed = F.col(report_col)["n_removed"]
    n_chars = F.when(n_removed > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        docs.filter((n_removed == 0) | (n_removed < n_words))
        .withColumn("n_chars", n_chars)
        .drop(report_col)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's SentencePiece tokens to positions in training sequences."""
    token_counts = docs.select(
        "doc_id", load_tokenizer().count(F.col("text")).alias("n_tokens")
    )
    return plan_sequences(token_counts, training_costs(SEQUENCE_LENGTHS))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_language),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
