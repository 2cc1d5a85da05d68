"""Table maintenance queries: each loads a feed into a table, runs a job and returns the result."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.utc import month_key_sql, utc_date_sql
from logweir.jobs.page_hits import HITS_BY_TIME
from logweir.maintenance.backup import back_up_partition, restore_partition
from logweir.maintenance.cleanup import reclaim_space
from logweir.maintenance.compaction import compact
from logweir.maintenance.inventory import take_inventory
from logweir.maintenance.mutations import apply_mutations, submit_mutation
from logweir.maintenance.retention import expire
from logweir.maintenance.tiering import Tier, TieredTable
from logweir.plans.scratch import materialize, create_scratch_folder
from logweir.queries.common import AS_OF
from logweir.queries.lookups import QUERY_LOG_BY_DAY
from logweir.reports.fleet import filter_by_kind
from logweir.sources import schemas
from logweir.sources.feeds import read_feed
from logweir.storage import escape_glob
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

VIEWS_BY_MONTH = TableSpec(
    f"{schemas.HOURLY_VIEWS}, month_key int",
    order_by=("domain_name", "event_time"),
    partition_by="month_key",
    derived={"month_key": month_key_sql("event_time")},
)

TEXT_LOG_BY_DAY = TableSpec(
    """host string, event_date date, event_time timestamp, thread_name string, logger_name string,
    message string""",
    order_by=("event_time",),
    partition_by="event_date",
    derived={"event_date": utc_date_sql("event_time")},
)

HITS_BY_DAY = TableSpec(
    f"{schemas.PAGE_HITS}, partition_date date",
    order_by=("inserted_at",),
    partition_by="partition_date",
    derived={"partition_date": utc_date_sql("inserted_at")},
)


def _files_per_partition(table: Table) -> dict[str, int]:
    partitions = table.partitions.items()
    return {
        value: sum(folder.file_total for folder in folders)
        for value, folders in partitions
    }


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the views table and return monthly totals with file counts before and after."""
    table = Table.create(
        spark, create_scratch_folder(spark, "hourly-views"), VIEWS_BY_MONTH
    )
    table.append_each(read_feed(spark, data_dir, "hourly_views"), "batch_no")
    file_counts = {"files_before": _files_per_partition(table)}
    compact(table)
    file_counts["files_after"] = _files_per_partition(table)

    monthly_df = (
        table.read()
        .groupBy("month_key")
        .agg(
            F.count("*").alias("row_total"),
            F.count_distinct("domain_name").alias("domain_total"),
            F.zeroifnull(F.sum("count_views")).alias("view_total"),
        )
    )
    for column, counts in file_counts.items():
        counts_by_month = F.map_from_arrays(
            F.lit(list(counts)).cast("array<int>"), F.lit(list(counts.values()))
        )
        monthly_df = monthly_df.withColumn(
            column, counts_by_month[F.col("month_key")].cast("bigint")
        )
    return monthly_df


def text_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 30-day retention policy to the server log and return the remaining rows."""
    table = Table.create(
        spark, create_scratch_folder(spark, "text-log"), TEXT_LOG_BY_DAY
    )
    table.append(
        filter_by_kind(read_feed(spark, data_dir, "node_telemetry"), "text_log")
    )
    expire(table, "event_date", timedelta(days=30), AS_OF)
    return table.read()


TEXT_LOG_RETENTION_SQL = """
SELECT host, event_time::DATE AS event_date, event_time,
       text_log.thread_name, text_log.logger_name, text_log.message
FROM node_telemetry WHERE kind = 'text_log' AND event_time::DATE > DATE '2024-05-04'
"""


def _build_age_tiers(folder: str, **seconds: int) -> list[Tier]:
    tiers = (
        Tier(name, timedelta(seconds=age), f"{folder}/{name}")
        for name, age in seconds.items()
    )
    return [Tier("default"), *tiers]


def tier_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move page hits at least 20 seconds old to cold storage and return each hit with its tier."""
    scratch_dir = create_scratch_folder(spark, "tiers")
    table = Table.create(spark, f"{scratch_dir}/default", HITS_BY_TIME)
    table.append(read_feed(spark, data_dir, "page_hits"))
    tiered_table = TieredTable(
        table, "inserted_at", _build_age_tiers(scratch_dir, cold=20)
    )
    tiered_table.apply_rules(AS_OF)
    table.purge()
    return tiered_table.read()


TIER_BY_AGE_SQL = """
SELECT insert_seq, page_id, url, visits, inserted_at,
       if(inserted_at <= TIMESTAMP '2024-06-03 17:59:40', 'cold', 'default') AS tier
FROM page_hits
"""


def retier_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page hit's storage tier before and after adding a warm tier to the rules."""
    scratch_dir = create_scratch_folder(spark, "tiers")
    table = Table.create(spark, f"{scratch_dir}/default", HITS_BY_TIME)
    old_tiered_table = TieredTable(
        table, "inserted_at", _build_age_tiers(scratch_dir, cold=20)
    )
    old_tiered_table.append(read_feed(spark, data_dir, "page_hits"), AS_OF)
    old_tiers_df = old_tiered_table.read().select(
        "insert_seq", F.col("tier").alias("old_tier")
    )
    old_tiers_df = materialize(old_tiers_df, "old-tiers")
    new_tiered_table = TieredTable(
        table, "inserted_at", _build_age_tiers(scratch_dir, warm=10, cold=20)
    )
    new_tiered_table.apply_rules(AS_OF)
    table.purge()
    joined_df = new_tiered_table.read().join(old_tiers_df, "insert_seq")
    return joined_df.select("insert_seq", "page_id", "inserted_at", "old_tier", "tier")


RETIER_AFTER_RULE_CHANGE_SQL = """
SELECT insert_seq, page_id, inserted_at,
       if(inserted_at <= TIMESTAMP '2024-06-03 17:59:40', 'cold', 'default') AS old_tier,
       CASE WHEN inserted_at <= TIMESTAMP '2024-06-03 17:59:40' THEN 'cold'
            WHEN inserted_at <= TIMESTAMP '2024-06-03 17:59:50' THEN 'warm'
            ELSE 'default' END AS tier
FROM page_hits
"""


def _disk_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily row and byte totals for all data files under `folder`, active or not."""
    files_df = spark.read.schema("event_time timestamp").parquet(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    event_date = F.expr(utc_date_sql("event_time")).alias("event_date")
    files_df = files_df.groupBy(
        event_date, "_metadata.file_path", "_metadata.file_size"
    ).count()
    daily_df = files_df.groupBy("event_date").agg(
        F.sum("count").alias("disk_rows"), F.sum("file_size").alias("disk_bytes")
    )
    return materialize(daily_df, "on-disk")


def reclaim_table_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the space reclaimed per day of the server log after compaction, expiry and tiering."""
    scratch_dir = create_scratch_folder(spark, "reclaim")
    grace_period = timedelta(days=1)
    table = Table.create(spark, f"{scratch_dir}/default", TEXT_LOG_BY_DAY)
    log_df = filter_by_kind(read_feed(spark, data_dir, "node_telemetry"), "text_log")
    table.append_each(
        log_df.withColumn("sender", F.pmod(F.xxhash64("host"), 3)), "sender"
    )
    initial_counts_df = _disk_usage_by_day(spark, scratch_dir).selectExpr(
        "event_date", "disk_rows AS stored_rows"
    )

    compact(table)
    expire(table, "event_date", timedelta(days=30), AS_OF, grace=grace_period)
    tiered_table = TieredTable(
        table, "event_time", _build_age_tiers(scratch_dir, cold=20)
    )
    tiered_table.apply_rules(AS_OF)
    reclaim_space(spark, table.location, grace_period)
    bytes_before_df = _disk_usage_by_day(spark, scratch_dir).selectExpr(
        "event_date", "disk_bytes AS bytes_before"
    )
    reclaim_space(spark, table.location, timedelta(0))

    tier_counts_df = (
        tiered_table.read()
        .groupBy("event_date")
        .pivot("tier", ["default", "cold"])
        .count()
    )
    daily_df = initial_counts_df.join(bytes_before_df, "event_date").join(
        tier_counts_df, "event_date", "left"
    )
    return daily_df.join(
        _disk_usage_by_day(spark, scratch_dir), "event_date", "left"
    ).select(
        "event_date",
        "stored_rows",
        F.zeroifnull("default").alias("default_rows"),
        F.zeroifnull("cold").alias("cold_rows"),
        F.zeroifnull("disk_rows").alias("disk_rows"),
        (F.col("bytes_before") - F.zeroifnull("disk_bytes")).alias("freed_bytes"),
    )


def backup_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the query log's 2024-06-01 partition and return the rows of the verified backup."""
    scratch_dir = create_scratch_folder(spark, "backup")
    table = Table.create(spark, f"{scratch_dir}/query_log", QUERY_LOG_BY_DAY)
    table.append(read_feed(spark, data_dir, "query_log"))
    backup = back_up_partition(table, "2024-06-01", f"{scratch_dir}/backup")
    return backup.read().select(
        "query_id",
        "host",
        "log_type",
        "event_date",
        "event_time_microseconds",
        "query_text",
        "memory_usage",
        "written_rows",
        F.array_size(F.map_keys("profile_events")).alias("counter_total"),
    )


BACKUP_PARTITION_SQL = """
SELECT query_id, host, log_type, event_date, event_time_microseconds, query_text, memory_usage,
       written_rows, cardinality(profile_events)::INT AS counter_total
FROM query_log WHERE event_date = DATE '2024-06-01'
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, file and byte counts per partition and column of the page hits table."""
    scratch_dir = create_scratch_folder(spark, "inventory")
    table = Table.create(spark, f"{scratch_dir}/page_hits", HITS_BY_DAY)
    table.append_each(read_feed(spark, data_dir, "page_hits"), "batch_no")
    inventory = take_inventory(table, f"{scratch_dir}/listings")
    return inventory.columns.read().select(
        F.col("partition_name").cast("date").alias("partition_date"),
        "col_name",
        "row_total",
        "null_total",
        "file_total",
        F.col("data_compressed_bytes").alias("compressed_bytes"),
        F.col("data_uncompressed_bytes").alias("uncompressed_bytes"),
    )


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, drop and restore one daily partition, then return all stored page hits."""
    scratch_dir = create_scratch_folder(spark, "restore")
    table = Table.create(spark, f"{scratch_dir}/page_hits", HITS_BY_DAY)
    table.append(read_feed(spark, data_dir, "page_hits"))
    backup = back_up_partition(table, "2024-06-01", f"{scratch_dir}/backup")
    table.commit(drop=table.partition_folders(["2024-06-01"]))
    table.purge()
    restore_partition(table, backup)
    return table.read()


RESTORE_FROM_BACKUP_SQL = "SELECT *, inserted_at::DATE AS partition_date FROM page_hits"


def hits_apply_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page hits after an update and a delete submitted before the later batches arrived."""
    hits_df = read_feed(spark, data_dir, "page_hits")
    table = Table.create(spark, create_scratch_folder(spark, "mutations"), HITS_BY_DAY)
    table.append(hits_df.filter("batch_no <= 2"))
    submit_mutation(table, "url IS NULL", ["url = ''", "visits = 0"])
    delete_predicate = "visits = 0 AND inserted_at < TIMESTAMP '2024-06-01 00:00:00Z'"
    submit_mutation(table, delete_predicate, delete=True)
    table.append(hits_df.filter("batch_no > 2"))
    apply_mutations(table)
    return table.read().drop("partition_date")


HITS_APPLY_MUTATIONS_SQL = """
FROM (
    SELECT * REPLACE (if(batch_no <= 2, coalesce(url, ''), url) AS url,
                      if(batch_no <= 2 AND url IS NULL, 0, visits) AS visits)
    FROM page_hits
)
WHERE (batch_no <= 2 AND visits = 0 AND inserted_at < TIMESTAMP '2024-06-01') IS NOT TRUE
"""
