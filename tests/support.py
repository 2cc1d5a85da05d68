"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.sources import schemas
from logweir.tables.spec import parse_columns
from logweir.tables.table import Table


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema_ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings (omitted columns are null)."""
    schema = to_arrow_schema(parse_columns(schema_ddl).toNullable())
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a multi-partition DataFrame so that queries run as Spark tasks and exercise codegen."""
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows)).repartition(3)


def write_parquet_file(
    directory: Path, schema_ddl: str, rows: Iterable[Sequence | Mapping]
) -> str:
    """Atomically add a Parquet file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema_ddl, rows), temp_path)
    temp_path.rename(directory / temp_path.name[1:])
    return str(directory)


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_feed_records(data_dir: str, name: str) -> list[dict]:
    return to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in to_records(data)]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point rounding error."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_files_sorted(table: Table) -> None:
    """Assert that every data file is sorted by the table's sort key, nulls first."""
    files = table.read().inputFiles()
    assert files
    for file in files:
        keys = to_tuples(pq.ParquetFile(file).read(columns=list(table.spec.order_by)))
        assert keys == sorted(
            keys, key=lambda key: [(value is not None, value) for value in key]
        )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(location_ending: str = "") -> Iterator[None]:
    """Inject a crash just before a table commit and assert that the enclosed job fails."""
    original_commit = Table.commit

    def crash_or_commit(table: Table, *args, **kwargs) -> None:
        if table.location.endswith(location_ending):
            raise SimulatedCrash("stopped on purpose")
        original_commit(table, *args, **kwargs)

    with (
        patch.object(Table, "commit", crash_or_commit),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL against the feeds in `data_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.BY_NAME:
            path = Path(data_dir, f"{name}.parquet")
            if name in sql and path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _get_type_name(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result; return the row count."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_columns, expected_columns = (
        [(column.name, _get_type_name(column.type)) for column in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_rows_equal(actual, to_tuples(expected))
    return actual.num_rows
