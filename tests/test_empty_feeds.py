"""Tests that every query succeeds on empty input feeds."""

import pytest

from logweir.queries.catalog import QUERIES
from logweir.sources import schemas
from tests.support import write_parquet_file

EMPTY_INPUT_ROW_COUNTS = {"live_row_count": 1, "table_create_insert_summary": 4}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema_ddl in schemas.BY_NAME.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema_ddl, [])
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_feeds(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
