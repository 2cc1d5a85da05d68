"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams at the largest size with a match.
Languages without the word or n-gram get a floor score. The language with the highest total is
the prediction for the text.

Words are lowercased sequences of letters and combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.frames import quoted_col, checkpoint_step, with_struct_fields
from logweir.llm.words import FIRST_BASE, Words

UNDETERMINED = "und"

# Sentinel n-gram size for whole-word features.
_WHOLE_WORD_SIZE = 0

_CHUNK_BYTES = 4 * 2**20
_WORD_CHUNK_BYTES = 2**18


def _split_tokens_into_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in the tokens and the token index of each word."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    words, offsets = arrays.flatten_lists(word_lists)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), arrays.parent_indices(offsets)[non_empty]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the distinct tokens, token ids and per-text offsets."""
    tokens, offsets = arrays.flatten_lists(pc.ascii_split_whitespace(texts))
    encoded = pc.dictionary_encode(tokens)
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _hash_features(words: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words or their space-padded n-grams, returning the hashes and word indices."""
    if ngram_size == _WHOLE_WORD_SIZE:
        return Words.of(*arrays.flatten_strings(words)).hashes.view(
            np.int64
        ), np.arange(len(words))
    padded = (
        pc.binary_join_element_wise(" ", words, " ", "") if ngram_size > 1 else words
    )
    encoded = arrays.flatten_strings(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(lengths - ngram_size + 1, 0)
    ngram_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths)[:-1], ngram_counts
    )
    hashes = np.zeros(len(ngram_starts), np.uint64)
    for position in range(ngram_size):
        hashes = (hashes + code_points[ngram_starts + position]) * FIRST_BASE
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), ngram_counts)


@dataclass(frozen=True)
class _Table:
    """Per-language log frequencies, relative to the floor, for words or n-grams of one size."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, languages: np.ndarray, frequencies: np.ndarray
    ) -> "_Table":
        order = np.lexsort((languages, features))
        offsets = arrays.run_offsets(features[order])
        gains = np.log(frequencies[order] / (frequencies.min() / 10))
        return cls(
            pd.Index(features[order][offsets[:-1]]), offsets, languages[order], gains
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Languages are ordered most common first, and tables in backoff order."""

    languages: tuple[str, ...]
    tables: dict[int, _Table]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for ngram_size, table in self.tables.items():
            hashes, word_indices = _hash_features(words.take(unscored), ngram_size)
            feature_ids = table.features.get_indexer(hashes)
            feature_ids, word_indices = (
                feature_ids[feature_ids >= 0],
                unscored[word_indices[feature_ids >= 0]],
            )
            match_counts = np.bincount(word_indices, minlength=len(words))
            entry_counts = table.offsets[feature_ids + 1] - table.offsets[feature_ids]
            entries = arrays.concat_ranges(table.offsets[feature_ids], entry_counts)
            word_indices = np.repeat(word_indices, entry_counts)
            flat_indices = word_indices * len(self.languages) + table.languages[entries]
            np.add.at(
                scores.ravel(),
                flat_indices,
                table.gains[entries] / match_counts[word_indices],
            )
            unscored = unscored[match_counts[unscored] == 0]
        return scores

    def _identify(self, texts: pa.Array) -> pa.Array:
        tokens, token_ids, offsets = _tokenize(texts)
        words, word_to_token = _split_tokens_into_words(tokens)
        word_scores = np.empty((len(self.languages), len(words)), np.float32)
        for chunk in arrays.chunk_slices(words, _WORD_CHUNK_BYTES):
            word_scores[:, chunk] = self._word_scores(words[chunk]).T

        def sum_per_text(word_weights: np.ndarray | None) -> np.ndarray:
            token_sums = np.bincount(word_to_token, word_weights, len(tokens))
            return arrays.segment_sums(token_sums[token_ids], offsets, np.float64)

        totals = np.column_stack([sum_per_text(scores) for scores in word_scores])
        # Words are strongly correlated, so divide the totals by the square root of the word count.
        logits = totals / np.sqrt(np.maximum(sum_per_text(None), 1))[:, None]
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        columns = pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, score, 0.0
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and its softmax confidence `score`, from 0 to 1.

        Texts are never truncated, and ties go to the more common language. Texts that are null or
        have no letters get `und` with a score of 0, as do all texts if the model is empty.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return arrays.map_chunks(self._identify, texts, _CHUNK_BYTES)

        return identify(F.make_valid_utf8(text.cast("string")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in arrays.chunk_slices(texts, 2 * _CHUNK_BYTES):
                tokens, token_ids, _ = _tokenize(texts[chunk])
                words, word_to_token = _split_tokens_into_words(tokens)
                encoded = pc.dictionary_encode(words)
                counts = np.bincount(
                    encoded.indices, np.bincount(token_ids)[word_to_token]
                )
                columns = (
                    pa.repeat(language, len(counts)),
                    encoded.dictionary,
                    counts.astype(int),
                )
                yield pa.record_batch([*columns], ["lang", "word", "count"])


def _count_features(word_counts: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                language_rows = batch.filter(pc.equal(batch["lang"], language))
                for ngram_size in ngram_sizes:
                    hashes, word_indices = _hash_features(
                        language_rows["word"], ngram_size
                    )
                    feature_ids, features = pd.factorize(hashes)
                    counts = np.bincount(
                        feature_ids, language_rows["count"].to_numpy()[word_indices]
                    ).astype(int)
                    key_columns = pa.repeat(language, len(counts)), np.full(
                        len(counts), ngram_size, np.int32
                    )
                    column_names = ["lang", "size", "feature", "count"]
                    yield pa.record_batch(
                        [*key_columns, features, counts], column_names
                    )

    partial_counts = word_counts.mapInArrow(
        count_partition, "lang string, size int, feature bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "size", "feature").agg(
        F.sum("count").alias("count")
    )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_ngram_size: int = 5,
    max_entries: int = 4_000_000,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all rows with a non-null text and language.

    Each (language, table) pair gets an equal quota n of `max_entries` and keeps features with a
    relative frequency of at least 1 / n. This bounds the size of the model, which is sent to every
    executor; rarer words use backoff. Rows are not deduplicated, and other columns are ignored.
    """
    text = F.make_valid_utf8(quoted_col(text_column).cast("string"))
    labeled_docs = docs.select(quoted_col(language_column).cast("string"), text).toDF(
        "lang", "text"
    )
    word_counts = labeled_docs.dropna().mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    ngram_sizes = [_WHOLE_WORD_SIZE, *range(max_ngram_size, 0, -1)]
    feature_counts = checkpoint_step(
        _count_features(word_counts, ngram_sizes), "language-counts"
    )

    totals = feature_counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
    totals = checkpoint_step(totals, "language-totals")
    ranked_languages = totals.where(F.col("size") == _WHOLE_WORD_SIZE).orderBy(
        F.desc("total"), "lang"
    )
    languages = ranked_languages.toArrow()["lang"]
    entry_quota = max_entries // max(len(languages) * len(ngram_sizes), 1)
    frequency = (F.col("count") / F.col("total")).alias("frequency")
    entries = feature_counts.join(totals, ["lang", "size"]).where(
        frequency * entry_quota >= 1
    )
    entries = entries.select("size", "feature", "lang", frequency).toArrow()

    tables = {}
    for ngram_size in ngram_sizes:
        if rows := entries.filter(pc.equal(entries["size"], ngram_size)):
            columns = (
                rows["feature"],
                pc.index_in(rows["lang"], languages),
                rows["frequency"],
            )
            tables[ngram_size] = _Table.of(*(column.to_numpy() for column in columns))
    return LanguageModel(tuple(languages.to_pylist()), tables)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the fields of `LanguageModel.identify` as columns, replacing any of the same name."""
    return with_struct_fields(docs, model.identify(quoted_col(text_column)))
