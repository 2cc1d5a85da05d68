"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from logweir.queries.catalog import QUERIES
from tests.support import assert_matches_sql, to_records, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

SORT_COLUMNS = {
    "load_analysis": ["is_total", "hour_start"],
    "memory_by_query": ["memory_total"],
    "query_kinds_hourly": ["hour_start"],
    "errors_hourly": ["hour_start", "exception_code"],
    "insert_batch_size": ["hour_start"],
    "slow_query_drilldown": ["event_time_microseconds"],
    "final_keyword_usage": ["query_count", "table_list"],
    "parts_per_partition": ["part_count"],
    "table_storage": ["host", "table_name"],
    "new_parts_per_minute": ["minute_start", "table_name"],
    "compression_ratio": ["host", "table_name"],
    "merge_eta": ["eta_seconds"],
    "restart_events": ["event_time"],
    "file_ingest_report": ["processing_start_time"],
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir) > 0
    if sort_columns := SORT_COLUMNS.get(name):
        expected = run_sql(SQL_STATEMENTS[name], data_dir)
        assert to_records(result_df.toArrow().select(sort_columns)) == to_records(
            expected.select(sort_columns)
        )
