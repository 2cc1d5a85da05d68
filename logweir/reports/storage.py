"""Table size, fragmentation and placement reports built from the hosts' data part metadata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.readable import format_size
from logweir.reports.log_rows import is_finished, is_finished_select


def _is_active() -> Column:
    return F.col("active") == 1


def _aggregate_sizes(parts: DataFrame, group_key: str) -> DataFrame:
    sizes = parts.groupBy("host", group_key).agg(
        F.sum("bytes_on_disk").alias("size_bytes")
    )
    return sizes.withColumn("size_text", format_size("size_bytes"))


def fragmentation(parts: DataFrame, database: str, table: str) -> DataFrame:
    """Count rows and active parts per host and partition, sorted by part count descending.

    `database` and `table` are LIKE patterns.
    """
    group_keys = ["host", "db_name", "table_name", "partition_name"]
    matches_name = F.col("db_name").like(database) & F.col("table_name").like(table)
    by_partition = parts.filter(_is_active() & matches_name).groupBy(group_keys)
    counts = by_partition.agg(
        F.sum("row_total").alias("row_total"), F.count("*").alias("part_count")
    )
    return counts.orderBy(F.desc("part_count"), *group_keys)


def database_summary(parts: DataFrame, database: str) -> DataFrame:
    """Summarize active parts, partitions, marks, rows, sizes and compression per host and table."""
    active_parts = parts.filter((F.col("active") != 0) & (F.col("db_name") == database))
    table_stats = active_parts.groupBy("host", "table_name").agg(
        F.count("*").alias("part_count"),
        F.count_distinct("partition_name").alias("partition_count"),
        F.sum("marks").alias("marks"),
        F.sum("row_total").alias("row_total"),
        F.sum("data_compressed_bytes").alias("compressed_bytes"),
        F.sum("data_uncompressed_bytes").alias("uncompressed_bytes"),
    )
    scaled_bytes = F.col("compressed_bytes").cast("decimal(19,0)") * 100
    percentage = F.bround(F.try_divide(scaled_bytes, "uncompressed_bytes"), 2)
    return table_stats.orderBy("host", "table_name").withColumns(
        {
            "compressed_text": format_size("compressed_bytes"),
            "uncompressed_text": format_size("uncompressed_bytes"),
            "percentage": percentage.cast("double"),
        }
    )


def table_sizes(parts: DataFrame, table: str) -> DataFrame:
    """Sum the disk usage of active parts per host for each table matching a LIKE pattern."""
    active_parts = parts.filter(
        (F.col("active") != 0) & F.col("table_name").like(table)
    )
    return _aggregate_sizes(active_parts, "table_name")


def sizes_by_partition(parts: DataFrame, table: str) -> DataFrame:
    """Sum disk usage per host and partition, including inactive parts, which still use space."""
    return _aggregate_sizes(
        parts.filter(F.col("table_name") == table), "partition_name"
    )


def placement(parts: DataFrame, table: str) -> DataFrame:
    """Return the disk that stores each active part of a table."""
    active_parts = parts.filter(_is_active() & (F.col("table_name") == table))
    return active_parts.select("host", "db_name", "part_name", "disk_name")


def usage_against_storage(log: DataFrame, parts: DataFrame) -> DataFrame:
    """Report SELECT and INSERT counts and disk usage per table, to find large unread tables."""
    full_name = F.explode(F.array_distinct("table_names")).alias("full_name")
    accesses = log.filter(is_finished()).select(full_name, "query_kind", "event_time")
    active_parts = parts.filter(_is_active()).select(
        F.concat("db_name", F.lit("."), "table_name").alias("full_name"),
        "bytes_on_disk",
    )
    combined = accesses.filter(F.col("full_name").isNotNull()).unionByName(
        active_parts, allowMissingColumns=True
    )
    is_select = F.col("query_kind") == "Select"
    return combined.groupBy("full_name").agg(
        F.count_if(is_select).alias("select_count"),
        F.count_if(F.col("query_kind") == "Insert").alias("insert_count"),
        F.max(F.when(is_select, F.col("event_time"))).alias("last_selected"),
        F.count("bytes_on_disk").alias("active_parts"),
        F.zeroifnull(F.sum("bytes_on_disk")).alias("size_bytes"),
    )


def replica_mismatches(parts: DataFrame) -> DataFrame:
    """Find partitions whose row counts differ between the replicas of a shard.

    A replica with no parts in a partition counts as 0 rows. To avoid generating every
    replica-partition pair, each shard's replicas are numbered by host name. The first gap in the
    numbers present for a partition identifies its first missing replica.
    """
    shard_window = Window.partitionBy("shard_name").orderBy("host")
    replicas = (
        parts.select("shard_name", "host")
        .distinct()
        .withColumns(
            {
                "replica_no": F.row_number().over(shard_window),
                "replica_count": F.count("*").over(Window.partitionBy("shard_name")),
                "first_host": F.first("host").over(shard_window),
                "next_host": F.lead("host").over(shard_window),
            }
        )
    )
    partition_keys = ["shard_name", "db_name", "table_name", "partition_name"]
    row_counts = parts.groupBy(*partition_keys, "host").agg(
        F.sum(F.when(_is_active(), F.col("row_total")).otherwise(0)).alias("held")
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_keys).orderBy("replica_no")
    )
    numbered = row_counts.join(replicas, ["shard_name", "host"]).withColumn(
        "before_gap", F.when(F.col("replica_no") == row_number, row_number)
    )
    first_missing = F.coalesce(F.max_by("next_host", "before_gap"), F.min("first_host"))
    has_missing = F.count("*") < F.max("replica_count")
    zero_if_missing = F.when(has_missing, F.lit(0).cast("bigint"))
    lagging_replica = F.least(
        F.min(F.struct("held", "host")),
        F.when(
            has_missing,
            F.struct(zero_if_missing.alias("held"), first_missing.alias("host")),
        ),
    )
    partition_stats = numbered.groupBy(partition_keys).agg(
        F.max("replica_count").alias("replica_count"),
        lagging_replica["held"].alias("min_rows"),
        F.greatest(F.max("held"), zero_if_missing).alias("max_rows"),
        lagging_replica["host"].alias("lagging_host"),
    )
    return partition_stats.filter(F.col("min_rows") != F.col("max_rows"))


def replica_balance(log: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each replica's share of its shard's finished SELECTs, to check read load balancing.

    The replica list comes from `parts`, so replicas that served no queries are still included.
    """
    by_host = log.filter(is_finished_select()).groupBy("host")
    host_stats = by_host.agg(
        F.count("*").alias("select_count"), F.sum("read_rows").alias("read_rows")
    )
    replicas = (
        parts.select("shard_name", "host")
        .distinct()
        .join(host_stats, "host", "left")
        .fillna(0)
    )
    shard_window = Window.partitionBy("shard_name")
    return replicas.select(
        "shard_name",
        "host",
        F.count("*").over(shard_window).alias("replica_count"),
        "select_count",
        "read_rows",
        F.try_divide("select_count", F.sum("select_count").over(shard_window)).alias(
            "select_share"
        ),
    )
