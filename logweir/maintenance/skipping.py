"""File-level data skipping indexes that let lookups prune most data files.

An index may return false positives but never false negatives, and unindexed files are always
read. A lookup therefore returns the same rows as a full table scan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import has_token, tokenize
from logweir.maintenance.companions import SOURCE_FOLDER, CompanionTable
from logweir.tables.spec import TableSpec
from logweir.tables.table import DATA_FILE, Table

_FILE_KEY = (SOURCE_FOLDER, DATA_FILE)


class _FileIndex(CompanionTable):
    def _read_admitted(self, index_filter: Column) -> DataFrame:
        """Read the files with an index entry matching the filter, plus all unindexed files."""
        coverage = self.coverage()
        folders_by_key = {folder.key: folder for folder in coverage.covered}
        matching_entries = self.side.read(folders=coverage.current).filter(index_filter)
        # Safe to collect: the driver already holds the name of every file that a scan reads.
        files = matching_entries.select(SOURCE_FOLDER, "source_file").collect()
        candidates = self.table.read_files(
            (folders_by_key[key], name) for key, name in files
        )
        return candidates.union(self.table.read(folders=coverage.uncovered))


class ValueSetIndex(_FileIndex):
    """Index of a column's distinct values per file; null for files with more than `max_values`."""

    def __init__(self, table: Table, location: str, column: str, max_values: int = 100):
        self._column = column
        self._max_values = max_values
        self._values = f"{column}_values"
        spec = TableSpec(
            f"source_file string, {self._values} array<{table.spec.types[column]}>"
        )
        super().__init__(table, location, spec)

    def _derive(self, df: DataFrame) -> DataFrame:
        value = F.col(self._column)
        # max_values + 1 values are enough to detect overflow, which bounds the collected set.
        row_num = F.row_number().over(
            Window.partitionBy(*_FILE_KEY).orderBy(value.asc_nulls_last())
        )
        ranked = df.select(*_FILE_KEY, value).distinct().withColumn("_place", row_num)
        values = F.when(
            F.count(value) <= self._max_values, F.sort_array(F.collect_list(value))
        )
        by_file = ranked.filter(F.col("_place") <= self._max_values + 1).groupBy(
            *_FILE_KEY
        )
        return by_file.agg(values.alias(self._values)).withColumnRenamed(
            DATA_FILE, "source_file"
        )

    def lookup(self, values: Sequence[object]) -> DataFrame:
        """Return the rows whose indexed column matches any of `values`."""
        value_set = F.col(self._values)
        index_filter = value_set.isNull() | F.exists(
            value_set, lambda value: value.isin(list(values))
        )
        return self._read_admitted(index_filter).filter(
            F.col(self._column).isin(list(values))
        )


class TokenIndex(_FileIndex):
    """Per-file Bloom filter index of the tokens in a text column.

    A filter has 2**depth 64-bit words, with the depth based on the file's distinct token count.
    The high bits of a token's hash select a word and the low bits select a few bits in that word.
    Words are stored as rows sorted by word number, so a lookup reads one word per file.
    """

    # At least 12 bits per token, for a false positive rate of about 1% or less.
    TOKENS_PER_WORD = 5
    BITS_PER_TOKEN = 5
    MAX_DEPTH = 32

    def __init__(self, table: Table, location: str, column: str):
        self._text = F.col(column)
        self._bits = f"{column}_token_bits"
        columns = f"source_file string, word_no bigint, {self._bits} bigint"
        super().__init__(table, location, TableSpec(columns, order_by=("word_no",)))

    @staticmethod
    def _word_no(token_hash: Column, depth: Column) -> Column:
        """Return the top `depth` hash bits, prefixed with a 1 bit so depths never collide."""
        prefixed_hash = F.shiftrightunsigned(token_hash, 1).bitwiseOR(-(2**63))
        return F.call_function("shiftrightunsigned", prefixed_hash, 63 - depth)

    @classmethod
    def _mask(cls, token_hash: Column) -> Column:
        """Return a token's bitmask within its word, using six low hash bits per bit position."""
        mask = F.lit(0).cast("bigint")
        for i in range(cls.BITS_PER_TOKEN):
            bit_pos = F.shiftright(token_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_pos)
            )
        return mask

    def _derive(self, df: DataFrame) -> DataFrame:
        # Use a hash in place of the long file name. Files whose hashes collide share a filter.
        file_id = F.xxhash64(*_FILE_KEY).alias("file_no")
        file_names = df.select(*_FILE_KEY).distinct().select("*", file_id)
        hashes = (
            df.select(file_id, self._text)
            .select("file_no", F.explode(tokenize(self._text)).alias("token"))
            .select("file_no", F.xxhash64("token").alias("hash"))
            .distinct()
        )
        words_needed = (
            F.count("*").over(Window.partitionBy("file_no")) / self.TOKENS_PER_WORD
        )
        depth = F.least(
            F.ceil(F.log2(F.greatest(words_needed, F.lit(1)))), F.lit(self.MAX_DEPTH)
        )
        bucketed = hashes.withColumn(
            "word_no", self._word_no(F.col("hash"), depth.cast("int"))
        )
        words = bucketed.groupBy("file_no", "word_no").agg(
            F.bit_or(self._mask(F.col("hash"))).alias(self._bits)
        )
        return words.join(file_names, "file_no").withColumnRenamed(
            DATA_FILE, "source_file"
        )

    def lookup(self, token: str) -> DataFrame:
        """Return the rows that contain the exact token."""
        row_filter = has_token(self._text, token)
        token_hash = F.xxhash64(F.lit(token))
        max_depth_word = self._word_no(token_hash, F.lit(self.MAX_DEPTH))
        word_numbers = [
            F.shiftright(max_depth_word, shift) for shift in range(self.MAX_DEPTH + 1)
        ]
        # Spark pushes a long IN list down to Parquet as one range, but ORed equalities as they are.
        word_filter = reduce(
            or_, (F.col("word_no") == word_no for word_no in word_numbers)
        )
        mask = self._mask(token_hash)
        index_filter = word_filter & (F.col(self._bits).bitwiseAND(mask) == mask)
        return self._read_admitted(index_filter).filter(row_filter)

    def search_substring(self, substring: str) -> DataFrame:
        """Return rows containing `substring`. Scans every file, as it may be part of any token."""
        return self.table.read().filter(self._text.contains(substring))


def find_values(
    table: Table, index: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Refresh the value set index at `index` and return the rows matching any of `values`."""
    value_index = ValueSetIndex(table, index, column)
    value_index.refresh()
    return value_index.lookup(
        [F.lit(value).cast(table.spec.types[column]) for value in values]
    )


def find_token(table: Table, index: str, column: str, token: str) -> DataFrame:
    """Refresh the token index at `index` and return the rows containing `token`."""
    token_index = TokenIndex(table, index, column)
    token_index.refresh()
    return token_index.lookup(token)
