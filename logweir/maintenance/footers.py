"""Read size and count statistics from Parquet footers. Runs on executors."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq

from logweir.sources.direct_reads import resolve_filesystem

FOOTER_COLUMNS = """
    path string, length bigint, row_total bigint, marks bigint, col_name string, null_total bigint,
    data_compressed_bytes bigint, data_uncompressed_bytes bigint"""


def _count_nulls(parquet_file: pq.ParquetFile, name: str, chunks: Sequence) -> int:
    """Count nulls from statistics, or scan columns without them (nested types, very long strings)."""
    statistics = [
        chunk.statistics if chunk.path_in_schema == name else None for chunk in chunks
    ]
    if all(stats is not None and stats.has_null_count for stats in statistics):
        return sum(stats.null_count for stats in statistics)
    return sum(
        batch[0].null_count for batch in parquet_file.iter_batches(columns=[name])
    )


def _read_footer_stats(path: str, length: int) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    with pq.ParquetFile(fs_path, filesystem=fs) as parquet_file:
        footer = parquet_file.metadata
        row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        all_chunks = [
            group.column(i) for group in row_groups for i in range(group.num_columns)
        ]
        for name in parquet_file.schema_arrow.names:
            chunks = [
                chunk
                for chunk in all_chunks
                if chunk.path_in_schema.split(".")[0] == name
            ]
            yield {
                "path": path,
                "length": length,
                "row_total": footer.num_rows,
                "marks": footer.num_row_groups,
                "col_name": name,
                "null_total": _count_nulls(parquet_file, name, chunks),
                "data_compressed_bytes": sum(
                    chunk.total_compressed_size for chunk in chunks
                ),
                "data_uncompressed_bytes": sum(
                    chunk.total_uncompressed_size for chunk in chunks
                ),
            }


def read_footers(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a FOOTER_COLUMNS row per column of each (`path`, `length`) file, using range reads."""
    for batch in files:
        if rows := [
            row for file in batch.to_pylist() for row in _read_footer_stats(**file)
        ]:
            yield pa.RecordBatch.from_pylist(rows)
