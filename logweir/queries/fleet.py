"""Reports on host logs and polled telemetry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.queries.common import AS_OF
from logweir.queries.sql_parts import list_text_sql, size_text_sql
from logweir.reports import fleet
from logweir.sources.feeds import read_feed


def _read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "node_telemetry")


def _kind_sql(kind: str) -> str:
    return (
        f"(SELECT host, event_time, {kind}.* FROM node_telemetry WHERE kind = '{kind}')"
    )


def _latest_poll_sql(kind: str) -> str:
    return f"(FROM {_kind_sql(kind)} QUALIFY event_time = max(event_time) OVER (PARTITION BY host))"


def new_parts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files, rows and bytes inserted per minute and table over the last two hours."""
    return fleet.new_files_per_minute(_read_telemetry(spark, data_dir), AS_OF)


NEW_PARTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute_start, coalesce(table_name, '') AS table_name,
       count(*) AS new_parts, coalesce(sum(row_total), 0)::BIGINT AS written_rows,
       coalesce(sum(size_in_bytes), 0)::BIGINT AS size_bytes,
       {size_text_sql("size_bytes")} AS size_text
FROM {_kind_sql("part_log")}
WHERE event_type = 'NewPart' AND event_time > TIMESTAMP '2024-06-03 16:00:00'
GROUP BY 1, 2 ORDER BY 1, 2 DESC
"""


def small_insert_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's undersized and oversized inserts, peak insert rate and file count."""
    parts_df = read_feed(spark, data_dir, "storage_parts")
    return fleet.insert_pressure(_read_telemetry(spark, data_dir), parts_df)


SMALL_INSERT_PRESSURE_SQL = f"""
WITH inserts AS (
    SELECT host, coalesce(db_name, '') AS db_name, coalesce(table_name, '') AS table_name,
           row_total, date_trunc('minute', event_time) AS minute_start
    FROM {_kind_sql("part_log")} WHERE event_type = 'NewPart'
), paced AS (
    SELECT *, count(*) OVER (PARTITION BY host, db_name, table_name, minute_start) AS pace
    FROM inserts
)
SELECT host, db_name, table_name, count(*) AS insert_count,
       count(*) FILTER (row_total < 10000) AS small_inserts,
       count(*) FILTER (row_total > 500000) AS large_inserts, max(pace) AS peak_per_minute,
       first(minute_start ORDER BY pace DESC, minute_start) AS peak_minute,
       (SELECT count(*) FROM storage_parts s
        WHERE s.active = 1 AND s.host = p.host AND s.db_name = p.db_name
          AND s.table_name = p.table_name) AS active_parts
FROM paced p GROUP BY host, db_name, table_name
"""


def compression_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the compressed and uncompressed size of each table in the default database."""
    return fleet.current_compression(_read_telemetry(spark, data_dir), "default")


COMPRESSION_RATIO_SQL = f"""
SELECT host, coalesce(table_name, '') AS table_name,
       coalesce(sum(data_compressed_bytes), 0)::BIGINT AS compressed_bytes,
       coalesce(sum(data_uncompressed_bytes), 0)::BIGINT AS uncompressed_bytes,
       {size_text_sql("compressed_bytes")} AS compressed_text,
       {size_text_sql("uncompressed_bytes")} AS uncompressed_text,
       compressed_bytes / nullif(uncompressed_bytes, 0) AS ratio
FROM {_latest_poll_sql("column_sizes")} WHERE db_name = 'default' GROUP BY 1, 2 ORDER BY 1, 2
"""


def pending_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mutations (table rewrites) still pending at each host's latest poll."""
    return fleet.unfinished_mutations(_read_telemetry(spark, data_dir))


PENDING_MUTATIONS_SQL = f"""
SELECT host, db_name, table_name, command, create_time, parts_to_do,
       {list_text_sql("parts_to_do_names")} AS parts_to_do_list, latest_fail_reason
FROM {_latest_poll_sql("mutations")} WHERE is_done = 0
"""


def merge_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining time of each running merge, shortest first."""
    return fleet.merge_forecast(_read_telemetry(spark, data_dir))


MERGE_ETA_SQL = f"""
WITH estimated AS (
    SELECT *, elapsed / nullif(progress, 0) - elapsed AS remaining,
           if(isfinite(remaining), remaining, NULL) AS eta_seconds,
           if(eta_seconds BETWEEN 1 AND 1e15, floor(eta_seconds), NULL)::BIGINT AS s
    FROM {_latest_poll_sql("merges")}
), spelled AS (
    SELECT *, [n || ' ' || ['day', 'hour', 'minute', 'second'][i] || if(n = 1, '', 's')
               FOR n, i IN [s // 86400, s // 3600 % 24, s // 60 % 60, s % 60] IF n > 0] AS pieces
    FROM estimated
)
SELECT host, db_name, table_name, round_even(elapsed, 0) AS elapsed_s,
       round_even(progress, 4) AS done_share, eta_seconds,
       CASE WHEN eta_seconds < 1 THEN '0 seconds' WHEN len(pieces) = 1 THEN pieces[1]
            ELSE array_to_string(pieces[:-2], ', ') || ' and ' || pieces[-1] END AS eta_text,
       num_parts, result_part_name
FROM spelled ORDER BY eta_seconds NULLS LAST
"""


def running_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries running at each host's latest poll."""
    return fleet.statements_in_flight(_read_telemetry(spark, data_dir))


RUNNING_QUERIES_SQL = f"""
SELECT host, event_time AS polled_at, query_id, query_text, memory_usage
FROM {_latest_poll_sql("processes")}
"""


def running_query_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the memory used by running queries per host and poll."""
    return fleet.memory_in_flight(_read_telemetry(spark, data_dir))


RUNNING_QUERY_MEMORY_SQL = f"""
SELECT host, event_time AS polled_at, count(*) AS query_count,
       coalesce(sum(memory_usage), 0)::BIGINT AS memory_bytes,
       {size_text_sql("memory_bytes")} AS memory_text
FROM {_kind_sql("processes")} GROUP BY 1, 2
"""


def connections_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open connections per host and poll."""
    return fleet.open_connections(_read_telemetry(spark, data_dir))


CONNECTIONS_PER_HOST_SQL = f"""
SELECT host, event_time AS polled_at, coalesce(sum(metric_value), 0)::BIGINT AS connections
FROM {_kind_sql("gauges")} WHERE metric LIKE '%Connection' GROUP BY 1, 2
"""

_SERVER_MESSAGES = f"""(
    FROM {_kind_sql("text_log")}
    WHERE thread_name = 'server-main' AND logger_name = 'Application')"""


def restart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List startup and shutdown messages from all hosts since 2024-05-30 21:30, newest first."""
    return fleet.restarts(
        _read_telemetry(spark, data_dir), datetime(2024, 5, 30, 21, 30, tzinfo=UTC)
    )


RESTART_EVENTS_SQL = f"""
SELECT host, event_time, message FROM {_SERVER_MESSAGES}
WHERE event_time > TIMESTAMP '2024-05-30 21:30:00' AND regexp_matches(message, 'Starting|Shutting')
ORDER BY event_time DESC
"""


def errors_around_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a host's failed queries in the ten minutes before and after each startup."""
    query_log_df = read_feed(spark, data_dir, "query_log")
    return fleet.failures_around_starts(_read_telemetry(spark, data_dir), query_log_df)


ERRORS_AROUND_RESTARTS_SQL = f"""
WITH starts AS (
    SELECT DISTINCT host, event_time AS started_at FROM {_SERVER_MESSAGES}
    WHERE contains(message, 'Starting')
), per_code AS (
    SELECT s.host, started_at, exception_code,
           count(*) FILTER (event_time < started_at) AS earlier,
           count(*) FILTER (event_time >= started_at) AS later
    FROM starts s LEFT JOIN query_log q
        ON q.host = s.host AND exception_text <> ''
       AND event_time >= started_at - INTERVAL 600 SECOND
       AND event_time < started_at + INTERVAL 600 SECOND
    GROUP BY ALL
)
SELECT host, started_at, sum(earlier)::BIGINT AS errors_before, sum(later)::BIGINT AS errors_after,
       first(exception_code ORDER BY earlier + later DESC, exception_code) AS top_code
FROM per_code GROUP BY ALL
"""


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, status and duration per file handled by the ingest queues, newest first."""
    return fleet.ingested_files(_read_telemetry(spark, data_dir))


FILE_INGEST_REPORT_SQL = f"""
SELECT * EXCLUDE (event_time),
       (floor(epoch(processing_end_time)) - floor(epoch(processing_start_time)))::BIGINT
           AS duration_s
FROM {_kind_sql("ingest_log")} ORDER BY processing_start_time DESC NULLS LAST
"""


def host_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host startup, whether it followed a shutdown or a crash, and the downtime."""
    return fleet.downtimes(_read_telemetry(spark, data_dir))


HOST_DOWNTIME_SQL = f"""
WITH lifecycle AS (
    SELECT DISTINCT host, event_time, contains(message, 'Starting') AS is_start
    FROM {_SERVER_MESSAGES} WHERE regexp_matches(message, 'Starting|Shutting')
)
SELECT host, event_time AS started_at,
       CASE lag(is_start) OVER life WHEN true THEN 'crash' WHEN false THEN 'shutdown'
            ELSE 'unknown' END AS ending,
       if(ending = 'shutdown', date_diff('second', lag(event_time) OVER life, event_time), NULL)
           AS downtime_s
FROM lifecycle WINDOW life AS (PARTITION BY host ORDER BY event_time, is_start) QUALIFY is_start
"""


def merge_write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's fleet-wide write amplification: bytes written per byte inserted."""
    return fleet.write_amplification(_read_telemetry(spark, data_dir))


MERGE_WRITE_AMPLIFICATION_SQL = f"""
SELECT coalesce(db_name, '') AS db_name, coalesce(table_name, '') AS table_name,
       coalesce(sum(size_in_bytes) FILTER (event_type = 'NewPart'), 0)::BIGINT AS inserted_bytes,
       coalesce(sum(size_in_bytes) FILTER (event_type = 'MergeParts'), 0)::BIGINT AS merged_bytes,
       coalesce(sum(size_in_bytes) FILTER (event_type = 'DownloadPart'), 0)::BIGINT
           AS replicated_bytes,
       sum(size_in_bytes) / nullif(inserted_bytes, 0) AS amplification
FROM {_kind_sql("part_log")} WHERE event_type IN ('NewPart', 'MergeParts', 'DownloadPart')
GROUP BY 1, 2
"""
