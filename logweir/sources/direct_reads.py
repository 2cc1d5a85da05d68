"""Read files with Arrow on executors, for cases that Spark's built-in readers do not support."""

from collections.abc import Iterator
from io import BufferedReader
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem

_LINES_PER_BATCH = 10_000


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a local, HDFS, S3, GCS or Azure location."""
    return FileSystem.from_uri(quote(location, safe="/:@").replace("s3a://", "s3://"))


def _iter_resolved_files(
    file_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, FileSystem, str]]:
    for batch in file_batches:
        yield from (
            (file["file_path"], *resolve_filesystem(file["location"]))
            for file in batch.to_pylist()
        )


def read_text(file_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the file at each `location`, yielding batches of one (`file_path`, `value`) per line."""
    for file_path, fs, path in _iter_resolved_files(file_batches):
        with BufferedReader(fs.open_input_stream(path)) as stream:
            if stream.peek(3).startswith(b"\xef\xbb\xbf"):
                stream.read(3)
            for lines in batched(stream, _LINES_PER_BATCH):
                values = [
                    line.removesuffix(b"\n").decode(errors="replace") for line in lines
                ]
                yield pa.record_batch(
                    {"file_path": [file_path] * len(values), "value": values}
                )


def read_parquet(
    schema: pa.Schema, file_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet file at each `location`, yielding `file_path` and the `schema` columns."""
    for file_path, fs, path in _iter_resolved_files(file_batches):
        for batch in ds.dataset([path], schema, filesystem=fs).to_batches():
            yield batch.add_column(0, "file_path", pa.repeat(file_path, len(batch)))
