"""Text statistics for quality classification in any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.words import Words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letter_start_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

_PUNCTUATION = ".,;:!?'\"()-"
_PHRASE_WORDS = 5
_CHUNK_BYTES = 2**20


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    return np.diff(offsets) - np.diff(arrays.distinct_per_item(hashes, offsets)[1])


def _character_ratios(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    lookups = {
        "upper_case_share": _byte_lookup_table(string.ascii_uppercase),
        "digit_share": _byte_lookup_table(string.digits),
        "punctuation_share": _byte_lookup_table(_PUNCTUATION),
        "symbol_share": _byte_lookup_table(string.punctuation)
        & ~_byte_lookup_table(_PUNCTUATION),
    }
    positions = np.flatnonzero((data > 0x20) & (data < 0x7F) & (data - ord("a") >= 26))
    values = data[positions]
    bounds = np.searchsorted(positions, offsets)
    num_bytes = np.maximum(np.diff(offsets), 1)
    return {
        name: arrays.segment_sums(lookup[values], bounds) / num_bytes
        for name, lookup in lookups.items()
    }


def _line_statistics(data: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    line_starts = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_bounds = np.union1d(line_starts, words.offsets)
    offsets = np.searchsorted(line_bounds, words.offsets)
    num_lines = np.maximum(np.diff(offsets), 1)
    hashes = words.hash_sequences(line_bounds[:-1], np.diff(line_bounds))
    return {
        "log_words_per_line": np.log1p(words.counts / num_lines),
        "repeated_line_share": _count_duplicates(hashes, offsets) / num_lines,
    }


def _word_statistics(data: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    num_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(word_values, words.offsets) / num_words

    is_letter = _byte_lookup_table(string.ascii_letters) | (np.arange(256) >= 0xC3)
    _, distinct_offsets, frequencies = arrays.distinct_per_item(
        words.hashes, words.offsets
    )
    max_frequencies = np.ones(len(num_words), np.int64)
    np.maximum.at(max_frequencies, arrays.parent_indices(distinct_offsets), frequencies)
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "short_word_share": mean_per_text(lengths <= 3),
        "letter_start_share": mean_per_text(is_letter[data[words.starts]]),
        "sentence_end_share": mean_per_text(
            _byte_lookup_table(".!?")[data[words.ends - 1]]
        ),
        "distinct_word_share": np.diff(distinct_offsets) / num_words,
        "top_word_share": (max_frequencies - 1) / num_words,
        "repeated_pair_share": _count_duplicates(*words.shingles(2)) / num_words,
        "repeated_phrase_share": _count_duplicates(*words.shingles(_PHRASE_WORDS))
        / num_words,
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_strings(texts)
    words = Words.of(data, offsets)
    stats = _character_ratios(data, offsets) | _line_statistics(data, words)
    stats |= _word_statistics(data, words)
    rows = arrays.matrix_to_lists(np.column_stack([stats[name] for name in STATISTICS]))
    return pa.ListArray.from_arrays(
        rows.offsets, rows.values, mask=pa.array(words.counts == 0)
    )


def text_statistics(text: Column) -> Column:
    """Return an array of `STATISTICS` computed over the full text, or null if it has no words."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(_compute_statistics, texts, _CHUNK_BYTES)

    return statistics(text.cast("string"))
