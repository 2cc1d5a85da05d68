"""Reports on the fleet's data files."""

from pyspark.sql import DataFrame, SparkSession

from logweir.queries.sql_parts import size_text_sql
from logweir.reports import storage
from logweir.sources.feeds import read_feed


def _read_storage_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "storage_parts")


def parts_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions of the trips table in descending order of active file count."""
    return storage.fragmentation(
        _read_storage_parts(spark, data_dir), "default", "trips"
    )


PARTS_PER_PARTITION_SQL = """
SELECT host, db_name, table_name, partition_name, sum(row_total)::BIGINT AS row_total,
       count(*) AS part_count
FROM storage_parts WHERE active = 1 AND db_name = 'default' AND table_name = 'trips'
GROUP BY ALL ORDER BY part_count DESC
"""


def table_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row, size and compression statistics for each table in the default database."""
    return storage.database_summary(_read_storage_parts(spark, data_dir), "default")


TABLE_STORAGE_SQL = f"""
WITH totals AS (
    SELECT host, table_name, count(*) AS part_count,
           count(DISTINCT partition_name) AS partition_count, sum(marks)::BIGINT AS marks,
           sum(row_total)::BIGINT AS row_total,
           sum(data_compressed_bytes)::BIGINT AS compressed_bytes,
           sum(data_uncompressed_bytes)::BIGINT AS uncompressed_bytes
    FROM storage_parts WHERE active <> 0 AND db_name = 'default' GROUP BY ALL
)
SELECT *, {size_text_sql("compressed_bytes")} AS compressed_text,
       {size_text_sql("uncompressed_bytes")} AS uncompressed_text,
       round_even(10000 * compressed_bytes::HUGEINT / nullif(uncompressed_bytes, 0), 0) / 100
           AS percentage
FROM totals ORDER BY host, table_name
"""


def table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk usage of the visits table and its projection on each host."""
    return storage.table_sizes(_read_storage_parts(spark, data_dir), "visits_order")


TABLE_SIZE_SQL = f"""
SELECT host, table_name, sum(bytes_on_disk)::BIGINT AS size_bytes,
       {size_text_sql("size_bytes")} AS size_text
FROM storage_parts WHERE active <> 0 AND table_name LIKE 'visits_order' GROUP BY host, table_name
"""


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each partition of the 'partitioned' table, for backup planning."""
    return storage.sizes_by_partition(
        _read_storage_parts(spark, data_dir), "partitioned"
    )


PARTITION_SIZES_SQL = f"""
SELECT host, partition_name, sum(bytes_on_disk)::BIGINT AS size_bytes,
       {size_text_sql("size_bytes")} AS size_text
FROM storage_parts WHERE table_name = 'partitioned' GROUP BY host, partition_name
"""


def part_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk that stores each active file of the tiered table 'test'."""
    return storage.placement(_read_storage_parts(spark, data_dir), "test")


PART_PLACEMENT_SQL = """
SELECT host, db_name, part_name, disk_name FROM storage_parts
WHERE active = 1 AND table_name = 'test'
"""


def table_usage_vs_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each table's query activity with its disk usage."""
    log_df = read_feed(spark, data_dir, "query_log")
    return storage.usage_against_storage(log_df, _read_storage_parts(spark, data_dir))


TABLE_USAGE_VS_STORAGE_SQL = """
WITH uses AS (
    SELECT full_name, count(*) FILTER (query_kind = 'Select') AS selects,
           count(*) FILTER (query_kind = 'Insert') AS inserts,
           max(event_time) FILTER (query_kind = 'Select') AS last_selected
    FROM query_log, unnest(list_distinct(table_names)) AS used(full_name)
    WHERE log_type = 'QueryFinish' GROUP BY full_name
), files AS (
    SELECT db_name || '.' || table_name AS full_name, count(*) AS parts, sum(bytes_on_disk) AS bytes
    FROM storage_parts WHERE active = 1 GROUP BY full_name
)
SELECT full_name, coalesce(selects, 0) AS select_count, coalesce(inserts, 0) AS insert_count,
       last_selected, coalesce(parts, 0) AS active_parts, coalesce(bytes, 0)::BIGINT AS size_bytes
FROM uses FULL JOIN files USING (full_name)
"""


def replica_row_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partitions whose row counts differ across the replicas of a shard."""
    return storage.replica_mismatches(_read_storage_parts(spark, data_dir))


REPLICA_ROW_MISMATCH_SQL = """
WITH held AS (
    SELECT shard_name, db_name, table_name, partition_name, host,
           coalesce(sum(row_total) FILTER (active = 1), 0)::BIGINT AS held
    FROM (SELECT DISTINCT shard_name, host FROM storage_parts)
    JOIN (SELECT DISTINCT shard_name, db_name, table_name, partition_name FROM storage_parts)
        USING (shard_name)
    LEFT JOIN storage_parts USING (shard_name, db_name, table_name, partition_name, host)
    GROUP BY ALL
)
SELECT shard_name, db_name, table_name, partition_name, count(*) AS replica_count,
       min(held) AS min_rows, max(held) AS max_rows, first(host ORDER BY held, host) AS lagging_host
FROM held GROUP BY ALL HAVING min_rows <> max_rows
"""


def replica_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of finished SELECT queries across each shard's replicas."""
    log_df = read_feed(spark, data_dir, "query_log")
    return storage.replica_balance(log_df, _read_storage_parts(spark, data_dir))


REPLICA_LOAD_BALANCE_SQL = """
SELECT shard_name, host, count(*) OVER shard AS replica_count, count(query_id) AS select_count,
       coalesce(sum(read_rows), 0)::BIGINT AS read_rows,
       select_count / nullif(sum(count(query_id)) OVER shard, 0) AS select_share
FROM (SELECT DISTINCT shard_name, host FROM storage_parts)
LEFT JOIN (FROM query_log WHERE log_type = 'QueryFinish' AND query_kind = 'Select') USING (host)
GROUP BY shard_name, host WINDOW shard AS (PARTITION BY shard_name)
"""
