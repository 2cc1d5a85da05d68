"""CLI commands for the operators, which can be chained through Parquet directories.

Documents have `doc_id` and `text` columns, pages `html`, and vectors `vec_id` and `embedding`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.cli import Program
from logweir.llm.embedding_dedup import near_duplicate_vectors
from logweir.llm.language import fit_language_model, identify_languages
from logweir.llm.licenses import scan_licenses
from logweir.llm.main_text import extract_main_text
from logweir.llm.minhash import drop_near_duplicates
from logweir.llm.mtree import MTreeIndex
from logweir.llm.packing import SEQUENCE_LENGTHS, pack_sequences, training_costs
from logweir.llm.quality import fit_quality_model, score_quality
from logweir.llm.signatures import MinHash
from logweir.llm.substrings import remove_repeated_passages
from logweir.llm.text_statistics import text_statistics
from logweir.llm.tokenizer import load_tokenizer, tokenize


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score` using a model trained on documents with a `quality` in `labels`."""
    statistics = docs.select(
        "doc_id", text_statistics(F.col("text")).alias("statistics")
    )
    examples = statistics.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    return score_quality(docs, fit_quality_model(examples))


def tag_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `lang_pred` and `score` using a model trained on the examples' `text` and `lang`."""
    return identify_languages(docs, fit_language_model(examples))


def tag_licenses(docs: DataFrame, min_dice: float = 0.85) -> DataFrame:
    """Add the `licenses` named in each text, the best-matching `license` and its `dice` score."""
    return scan_licenses(docs, min_dice=min_dice)


def deduplicate(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, MinHash(shingle_words, percent))


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add SentencePiece `token_ids` and a `round_trip` flag for each text."""
    return tokenize(docs, load_tokenizer(model))


def decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Decode `token_ids` into the `text` column."""
    return docs.withColumn("text", load_tokenizer(model).decode(F.col("token_ids")))


def pack(
    docs: DataFrame, padding_id: int, lengths: Sequence[int] = SEQUENCE_LENGTHS
) -> DataFrame:
    """Pack all `token_ids` into padded training sequences of the allowed lengths."""
    return pack_sequences(docs, training_costs(lengths), padding_id)


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the query's own id."""
    return MTreeIndex.build(vectors).search(queries, k)


PROGRAM = Program(
    "logweir.llm",
    "Training data from documents, web pages and embeddings.",
    [
        extract_main_text,
        rate_quality,
        tag_languages,
        tag_licenses,
        deduplicate,
        remove_repeated_passages,
        encode,
        decode,
        pack,
        near_duplicate_vectors,
        search_vectors,
    ],
)
