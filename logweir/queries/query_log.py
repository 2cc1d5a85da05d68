"""Reports on the fleet's query log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.queries.common import AS_OF
from logweir.queries.sql_parts import (
    counter_sql,
    list_text_sql,
    quantity_text_sql,
    size_text_sql,
)
from logweir.reports import duration_model, load, statements
from logweir.reports.log_rows import is_finished_select
from logweir.sources.feeds import read_feed


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "query_log")


def load_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly user SELECT load for the last week, with exact quantiles and a total row."""
    return load.hourly_load(_log(spark, data_dir), AS_OF)


_SPREADS = ", ".join(
    f"""min({expr}) AS {metric}_min, quantile_cont({expr}, 0.5) AS {metric}_p50,
        quantile_cont({expr}, 0.9) AS {metric}_p90, max({expr}) AS {metric}_max"""
    for metric, expr in {
        "duration": "query_duration_ms",
        "mem": "memory_usage",
        "cpu": counter_sql("OSCPUVirtualTimeMicroseconds"),
        "cpu_wait": counter_sql("OSCPUWaitMicroseconds"),
    }.items()
)

LOAD_ANALYSIS_SQL = f"""
WITH selects AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM query_log
    WHERE log_type = 'QueryFinish' AND query_kind = 'Select'
      AND event_time BETWEEN TIMESTAMP '2024-05-27 18:00:00' AND TIMESTAMP '2024-06-03 18:00:00'
      AND NOT contains(translate(user_name, 'INTERAL', 'interal'), 'internal')
)
SELECT grouping(hour_start) = 1 AS is_total, hour_start,
       count(DISTINCT normalized_query_hash) AS unique_queries, count(*) AS query_count,
       round_even(count(*) / 3600, 0)::BIGINT AS qps, {_SPREADS}
FROM selects GROUP BY ROLLUP (hour_start) HAVING count(*) > 0 ORDER BY is_total, hour_start
"""


def load_analysis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly load report in one pass with approximate quantiles and distinct counts."""
    return load.hourly_load_approx(_log(spark, data_dir), AS_OF)


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-day latency and volume bar charts for the 100 busiest non-trivial query patterns."""
    return load.latency_trends(_log(spark, data_dir), AS_OF)


def memory_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries and users with the highest total memory usage in the last day."""
    return statements.memory_per_statement(_log(spark, data_dir), AS_OF)


MEMORY_BY_QUERY_SQL = """
SELECT normalized_query_hash, query_text, user_name, count(*) AS query_count,
       sum(memory_usage)::BIGINT AS memory_total
FROM query_log
WHERE log_type = 'QueryFinish' AND query_kind = 'Select' AND user_name <> 'monitoring-internal'
  AND event_time >= TIMESTAMP '2024-06-02 18:00:00'
GROUP BY ALL ORDER BY memory_total DESC
"""


def query_kinds_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows per hour for each of 13 query kinds over the last day."""
    return load.kinds_per_hour(_log(spark, data_dir), AS_OF)


_KIND_COUNTS = ", ".join(
    f"count(*) FILTER (query_kind = '{kind}') AS {name}"
    for kind, name in load.KIND_COLUMNS.items()
)

QUERY_KINDS_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, {_KIND_COUNTS} FROM query_log
WHERE event_time BETWEEN TIMESTAMP '2024-06-02 18:00:00' AND TIMESTAMP '2024-06-03 18:00:00'
GROUP BY ALL ORDER BY hour_start
"""


def errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by hour and exception code over the last 48 hours."""
    return load.errors_per_hour(_log(spark, data_dir), AS_OF)


ERRORS_HOURLY_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, exception_code, count(*) AS error_count
FROM query_log WHERE event_time > TIMESTAMP '2024-06-01 18:00:00' AND exception_text <> ''
GROUP BY ALL ORDER BY hour_start, exception_code
"""


def insert_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly log rows, failures and mean batch size for the latest INSERT's query text."""
    log_df = _log(spark, data_dir)
    query_id = statements.get_latest_query_id(
        log_df.filter(F.col("query_kind") == "Insert")
    )
    return load.insert_batch_sizes(log_df, query_id, AS_OF)


INSERT_BATCH_SIZE_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS log_rows,
       count(*) FILTER (exception_text <> '') AS failed_rows,
       avg(coalesce(written_rows, 0)) FILTER (log_type = 'QueryFinish' AND exception_text = '')
           AS avg_rows_per_insert
FROM query_log
WHERE event_time > TIMESTAMP '2024-06-03 08:00:00' AND query_text = (
    SELECT min(query_text) FROM query_log
    WHERE event_time > TIMESTAMP '2024-06-03 13:00:00' AND query_id = (
        SELECT query_id FROM query_log WHERE query_kind = 'Insert'
        ORDER BY event_time_microseconds DESC, query_id LIMIT 1))
GROUP BY ALL ORDER BY hour_start
"""


def slow_query_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, CPU wait and byte metrics for each finished execution of one query pattern."""
    return statements.runs_of_shape(_log(spark, data_dir), 16004215873390127741)


SLOW_QUERY_DRILLDOWN_SQL = f"""
WITH runs AS (
    SELECT *, {counter_sql("CachedReadBufferReadFromCacheBytes")} AS cached,
           {counter_sql("CachedReadBufferReadFromSourceBytes")} AS fetched
    FROM query_log WHERE log_type = 'QueryFinish' AND normalized_query_hash = 16004215873390127741
)
SELECT query_id, host, event_time_microseconds, read_rows, read_bytes, query_duration_ms,
       result_rows, {counter_sql("OSCPUWaitMicroseconds")} AS cpu_wait_us,
       {size_text_sql("cached")} AS read_from_cache, {size_text_sql("fetched")} AS read_from_storage
FROM runs ORDER BY event_time_microseconds
"""


def top_resource_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 log rows by memory usage, with their CPU time."""
    return statements.heaviest_rows(_log(spark, data_dir))


TOP_RESOURCE_QUERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY memory_usage DESC, event_time_microseconds DESC,
                                    query_id, host, log_type))::INT AS place,
       log_type, event_time, initial_query_id, normalized_query_hash, memory_usage,
       {size_text_sql("memory_usage")} AS memory_text,
       {counter_sql("UserTimeMicroseconds")} AS user_cpu,
       {counter_sql("SystemTimeMicroseconds")} AS system_cpu
FROM query_log QUALIFY place <= 10
"""

_PLACE_BY_RECENCY = """(row_number() OVER (
    ORDER BY initial_query_start_time DESC, event_time_microseconds DESC, query_id, host))::INT"""


def recent_table_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest SELECT queries on the hits table or its unsorted copy."""
    tables = ["default.hits", "default.hits_noPrimaryKey"]
    return statements.latest_scans(_log(spark, data_dir), tables)


RECENT_TABLE_SCANS_SQL = f"""
SELECT {_PLACE_BY_RECENCY} AS place, query_text, table_names[1] AS table_name,
       {counter_sql("SelectedMarks")} AS selected_marks,
       {quantity_text_sql(counter_sql("SelectedRows"))} AS selected_rows,
       query_duration_ms || ' ms' AS query_duration
FROM query_log
WHERE log_type = 'QueryFinish' AND query_kind = 'Select'
  AND (table_names = ['default.hits'] OR table_names = ['default.hits_noPrimaryKey'])
QUALIFY place <= 2
"""


def recent_query_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration and memory usage for the three latest finished queries on the hits table."""
    return statements.latest_memory_use(_log(spark, data_dir), ["default.hits"])


RECENT_QUERY_MEMORY_SQL = f"""
SELECT {_PLACE_BY_RECENCY} AS place, query_id, query_text,
       query_duration_ms || ' ms' AS query_duration, {size_text_sql("memory_usage")} AS memory_text
FROM query_log WHERE log_type = 'QueryFinish' AND list_contains(table_names, 'default.hits')
QUALIFY place <= 3
"""


def final_keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's finished SELECTs containing the expensive FINAL keyword, by table list."""
    return statements.keyword_usage(_log(spark, data_dir), "final", AS_OF)


FINAL_KEYWORD_USAGE_SQL = f"""
SELECT {list_text_sql("table_names")} AS table_list, count(*) AS query_count FROM query_log
WHERE log_type = 'QueryFinish' AND query_kind = 'Select' AND event_date = DATE '2024-06-03'
  AND contains(translate(query_text, 'FINAL', 'final'), 'final')
GROUP BY ALL ORDER BY query_count DESC, table_list LIMIT 1000
"""


def query_projections_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projections used by the latest finished SELECT on the visits table."""
    log_df = _log(spark, data_dir)
    predicate = is_finished_select() & F.array_contains(
        "table_names", "default.visits_order"
    )
    return statements.projections_used(
        log_df, statements.get_latest_query_id(log_df.filter(predicate))
    )


QUERY_PROJECTIONS_USED_SQL = f"""
SELECT query_id, host, log_type, query_text, {list_text_sql("projections")} AS projection_list
FROM query_log
WHERE query_id = (
    SELECT query_id FROM query_log
    WHERE log_type = 'QueryFinish' AND query_kind = 'Select'
      AND list_contains(table_names, 'default.visits_order')
    ORDER BY event_time_microseconds DESC, query_id LIMIT 1)
"""


def query_settings_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings used by finished SELECT * queries on the sharded table."""
    return statements.settings_used(
        _log(spark, data_dir), "select * from db1.dist_table%"
    )


QUERY_SETTINGS_USED_SQL = """
SELECT query_id, host, event_time_microseconds, entry.key AS setting_name,
       entry.value AS setting_value
FROM query_log LEFT JOIN LATERAL unnest(map_entries(query_settings)) AS settings(entry) ON true
WHERE log_type = 'QueryFinish'
  AND translate(query_text, 'SELCTFROMDBIA', 'selctfromdbia') LIKE 'select * from db1.dist_table%'
"""


def fingerprint_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by query fingerprint, grouping queries that differ only in their literals."""
    return statements.statement_shapes(_log(spark, data_dir))


FINGERPRINT_QUERIES_SQL = r"""
WITH shaped AS (
    SELECT query_text, query_text
        .regexp_replace($$(?s)(?:'(?:[^'\\]|\\.)*')+$$, '?', 'g')
        .regexp_replace('(\d+)\.(\d+)', '\1__point__\2', 'g')
        .regexp_replace('\b\d+(?:__point__\d+)?\b', '?', 'g').replace('__point__', '.')
        .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g').trim(' ')
        .regexp_replace('\?(?: ?, ?\?)+', '?', 'g') AS normalized_text
    FROM query_log
)
SELECT normalized_text, ('0x' || md5(normalized_text)[:15])::BIGINT AS fingerprint,
       count(*) AS log_rows, count(DISTINCT query_text) AS distinct_texts
FROM shaped GROUP BY normalized_text
"""


def distributed_query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource usage and slowest host of each query that ran on multiple hosts."""
    return statements.fan_out_costs(_log(spark, data_dir))


DISTRIBUTED_QUERY_COST_SQL = """
SELECT initial_query_id, initial_query_start_time, count(*) AS run_count,
       count(DISTINCT host) AS host_count, count(*) FILTER (exception_text <> '') AS failed_runs,
       sum(read_rows)::BIGINT AS read_rows_total, sum(memory_usage)::BIGINT AS memory_total,
       max(query_duration_ms) AS max_duration_ms,
       first(host ORDER BY query_duration_ms DESC, host) AS slowest_host
FROM (SELECT DISTINCT * FROM query_log WHERE log_type <> 'QueryStart')
GROUP BY ALL HAVING host_count >= 2
"""


def query_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted query durations since 2024-06-01, training on earlier data."""
    return duration_model.expected_durations(_log(spark, data_dir), date(2024, 6, 1))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent query count and memory usage per host and hour."""
    return load.concurrency_peaks(_log(spark, data_dir))


PEAK_CONCURRENCY_SQL = """
WITH runs AS (
    SELECT host, memory_usage, event_time_microseconds AS ended,
           ended - to_milliseconds(query_duration_ms) AS started
    FROM (SELECT DISTINCT * FROM query_log WHERE log_type <> 'QueryStart' AND query_duration_ms > 0)
), moments AS (
    SELECT host, started, 1 AS is_start FROM runs
    UNION ALL
    SELECT host, unnest(range(date_trunc('hour', started), ended, INTERVAL 1 HOUR)), 0 FROM runs
), levels AS (
    SELECT s.host, s.started, starts, count(*) AS in_flight, sum(memory_usage) AS memory
    FROM (SELECT host, started, sum(is_start) AS starts FROM moments GROUP BY ALL) s
    JOIN runs r ON r.host = s.host AND r.started <= s.started AND s.started < r.ended
    GROUP BY ALL
)
SELECT host, date_trunc('hour', started) AS hour_start, sum(starts)::BIGINT AS started_runs,
       max(in_flight) AS peak_runs, max(memory)::BIGINT AS peak_memory
FROM levels GROUP BY ALL
"""


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of bytes read from cache rather than object storage per host and day."""
    return load.cache_use(_log(spark, data_dir))


CACHE_HIT_RATIO_SQL = f"""
SELECT host, event_date,
       sum({counter_sql("CachedReadBufferReadFromCacheBytes")})::BIGINT AS cache_bytes,
       sum({counter_sql("CachedReadBufferReadFromSourceBytes")})::BIGINT AS storage_bytes,
       cache_bytes / nullif(cache_bytes + storage_bytes, 0) AS hit_ratio
FROM query_log WHERE log_type = 'QueryFinish' GROUP BY host, event_date
"""


def unfinished_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries that started at least an hour ago and have no end event."""
    return statements.lost_runs(_log(spark, data_dir), AS_OF)


UNFINISHED_STATEMENTS_SQL = """
SELECT query_id, host, initial_query_start_time, min(event_time_microseconds) AS started_at,
       min(normalized_query_hash) AS normalized_query_hash
FROM query_log ANTI JOIN (FROM query_log WHERE log_type <> 'QueryStart')
    USING (query_id, host, initial_query_start_time)
GROUP BY ALL HAVING started_at <= TIMESTAMP '2024-06-03 17:00:00'
"""


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query pattern's latency in the last day with the preceding week's baseline."""
    return load.latency_changes(_log(spark, data_dir), AS_OF)


LATENCY_REGRESSIONS_SQL = """
WITH runs AS (
    SELECT DISTINCT *, event_time >= TIMESTAMP '2024-06-02 18:00:00' AS is_recent FROM query_log
    WHERE log_type = 'QueryFinish' AND user_name NOT IN ('monitoring-internal', 'operator-internal')
      AND event_time BETWEEN TIMESTAMP '2024-05-26 18:00:00' AND TIMESTAMP '2024-06-03 18:00:00'
), periods AS (
    SELECT normalized_query_hash, is_recent, count(*) AS n, avg(read_rows) AS mean_read,
           list_sort(list(query_duration_ms)) AS times, times[(9 * n + 9) // 10] AS p90
    FROM runs GROUP BY normalized_query_hash, is_recent
)
SELECT normalized_query_hash, b.n AS baseline_runs, r.n AS recent_runs, b.p90 AS baseline_p90,
       r.p90 AS recent_p90, if(b.p90 > 0, r.p90 / b.p90, NULL) AS slowdown,
       len(list_filter(r.times, lambda t: t > b.p90)) AS slow_runs,
       if(b.mean_read > 0, r.mean_read / b.mean_read, NULL) AS read_growth
FROM periods b JOIN periods r USING (normalized_query_hash) WHERE r.is_recent AND NOT b.is_recent
"""
