"""Host activity reports built from the telemetry feed of logs and polled snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.arithmetic import finite_or_null
from logweir.functions.nested import join_array, null_to_empty
from logweir.functions.readable import format_duration, format_size
from logweir.functions.utc import HOUR, MINUTE, timestamp_literal, floor_timestamp
from logweir.operators.nearby import count_events_around
from logweir.operators.ranking import rows_at_greatest
from logweir.operators.running import aggregate_preceding_rows
from logweir.plans.ranges import sort_evenly
from logweir.plans.sizing import materialize_if_large
from logweir.reports.log_rows import timestamp_before, is_failure

# Recommended insert batch size. Smaller batches create parts faster than a host can merge them.
MIN_INSERT_ROWS = 10_000
MAX_INSERT_ROWS = 500_000

# Keywords that identify startup and shutdown messages in the server log.
STARTUP_KEYWORD = "Starting"
SHUTDOWN_KEYWORD = "Shutting"

# Maps each event type that writes a data part to the output column for its total bytes.
WRITE_EVENTS = {
    "NewPart": "inserted_bytes",
    "MergeParts": "merged_bytes",
    "DownloadPart": "replicated_bytes",
}


def filter_by_kind(telemetry: DataFrame, kind: str) -> DataFrame:
    """Select `host`, `event_time` and the fields of one kind, pruning other kinds' columns."""
    return telemetry.filter(F.col("kind") == kind).select(
        "host", "event_time", f"{kind}.*"
    )


def get_latest_poll(telemetry: DataFrame, kind: str) -> DataFrame:
    """Return the rows from each host's latest poll of the given kind."""
    return rows_at_greatest(filter_by_kind(telemetry, kind), "host", "event_time")


def _get_new_parts(telemetry: DataFrame) -> DataFrame:
    new_parts = filter_by_kind(telemetry, "part_log").filter(
        F.col("event_type") == "NewPart"
    )
    return new_parts.withColumns(
        {
            "db_name": null_to_empty("db_name"),
            "table_name": null_to_empty("table_name"),
            "minute_start": floor_timestamp("event_time", MINUTE),
        }
    )


def _get_server_messages(telemetry: DataFrame) -> DataFrame:
    from_server = (F.col("thread_name") == "server-main") & (
        F.col("logger_name") == "Application"
    )
    return filter_by_kind(telemetry, "text_log").filter(from_server)


def new_files_per_minute(
    telemetry: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Aggregate inserted parts, rows and bytes per minute and table across all hosts."""
    recent_parts = _get_new_parts(telemetry).filter(
        F.col("event_time") > timestamp_before(as_of, lookback)
    )
    minute_stats = recent_parts.groupBy("minute_start", "table_name").agg(
        F.count("*").alias("new_parts"),
        F.zeroifnull(F.sum("row_total")).alias("written_rows"),
        F.zeroifnull(F.sum("size_in_bytes")).alias("size_bytes"),
    )
    sorted_stats = minute_stats.orderBy("minute_start", F.desc("table_name"))
    return sorted_stats.withColumn("size_text", format_size("size_bytes"))


def insert_pressure(telemetry: DataFrame, parts: DataFrame) -> DataFrame:
    """Report under- and oversized inserts, the peak minute and active parts per host and table."""
    table_keys = ["host", "db_name", "table_name"]
    minute_stats = (
        _get_new_parts(telemetry)
        .groupBy(*table_keys, "minute_start")
        .agg(
            F.count("*").alias("inserts"),
            F.count_if(F.col("row_total") < MIN_INSERT_ROWS).alias("small"),
            F.count_if(F.col("row_total") > MAX_INSERT_ROWS).alias("large"),
        )
    )
    active_parts = parts.filter(F.col("active") == 1).select(*table_keys, "active")
    peak_sort_key = F.when(
        F.col("inserts") > 0, F.struct(-F.col("inserts"), "minute_start")
    )
    by_table = minute_stats.unionByName(active_parts, allowMissingColumns=True).groupBy(
        table_keys
    )
    return by_table.agg(
        F.sum("inserts").alias("insert_count"),
        F.sum("small").alias("small_inserts"),
        F.sum("large").alias("large_inserts"),
        F.max("inserts").alias("peak_per_minute"),
        F.min(peak_sort_key)["minute_start"].alias("peak_minute"),
        F.count("active").alias("active_parts"),
    ).filter(F.col("insert_count") > 0)


def column_compression(columns: DataFrame, database: str) -> DataFrame:
    """Aggregate column sizes into byte totals and a compression ratio per host and table."""
    db_columns = columns.filter(F.col("db_name") == database)
    table_stats = db_columns.groupBy(
        "host", null_to_empty("table_name").alias("table_name")
    ).agg(
        F.zeroifnull(F.sum("data_compressed_bytes")).alias("compressed_bytes"),
        F.zeroifnull(F.sum("data_uncompressed_bytes")).alias("uncompressed_bytes"),
    )
    return table_stats.orderBy("host", "table_name").withColumns(
        {
            "compressed_text": format_size("compressed_bytes"),
            "uncompressed_text": format_size("uncompressed_bytes"),
            "ratio": F.try_divide("compressed_bytes", "uncompressed_bytes"),
        }
    )


def current_compression(telemetry: DataFrame, database: str) -> DataFrame:
    """Report compression for a database's tables as of each host's latest poll."""
    return column_compression(get_latest_poll(telemetry, "column_sizes"), database)


def unfinished_mutations(telemetry: DataFrame) -> DataFrame:
    """List in-progress mutations with their remaining parts and latest failure reason."""
    unfinished = get_latest_poll(telemetry, "mutations").filter(F.col("is_done") == 0)
    return unfinished.select(
        "host",
        "db_name",
        "table_name",
        "command",
        "create_time",
        "parts_to_do",
        join_array("parts_to_do_names").alias("parts_to_do_list"),
        "latest_fail_reason",
    )


def merge_forecast(telemetry: DataFrame, table: str | None = None) -> DataFrame:
    """Estimate each running merge's remaining time from its progress so far, shortest first."""
    merges = get_latest_poll(telemetry, "merges")
    if table is not None:
        merges = merges.filter(F.col("table_name") == table)
    eta_seconds = finite_or_null(F.try_divide("elapsed", "progress") - F.col("elapsed"))
    with_eta = merges.withColumn("eta_seconds", eta_seconds)
    return sort_evenly(with_eta, F.asc_nulls_last("eta_seconds")).select(
        "host",
        "db_name",
        "table_name",
        F.rint("elapsed").alias("elapsed_s"),
        F.bround("progress", 4).alias("done_share"),
        "eta_seconds",
        format_duration(F.col("eta_seconds")).alias("eta_text"),
        "num_parts",
        "result_part_name",
    )


def statements_in_flight(telemetry: DataFrame) -> DataFrame:
    """Return the queries running on each host at its latest poll."""
    return get_latest_poll(telemetry, "processes").withColumnRenamed(
        "event_time", "polled_at"
    )


def memory_in_flight(telemetry: DataFrame) -> DataFrame:
    """Count running queries and sum their memory usage per host and poll."""
    polls = filter_by_kind(telemetry, "processes").withColumnRenamed(
        "event_time", "polled_at"
    )
    totals = polls.groupBy("host", "polled_at").agg(
        F.count("*").alias("query_count"),
        F.zeroifnull(F.sum("memory_usage")).alias("memory_bytes"),
    )
    return totals.withColumn("memory_text", format_size("memory_bytes"))


def open_connections(telemetry: DataFrame) -> DataFrame:
    """Sum open connections across all protocols per host and poll."""
    gauges = filter_by_kind(telemetry, "gauges").filter(
        F.col("metric").endswith("Connection")
    )
    by_poll = gauges.groupBy("host", F.col("event_time").alias("polled_at"))
    return by_poll.agg(F.zeroifnull(F.sum("metric_value")).alias("connections"))


def restarts(telemetry: DataFrame, since: datetime) -> DataFrame:
    """Return startup and shutdown messages from all hosts after `since`, newest first."""
    message = F.col("message")
    is_lifecycle = message.contains(STARTUP_KEYWORD) | message.contains(
        SHUTDOWN_KEYWORD
    )
    events = _get_server_messages(telemetry).filter(
        is_lifecycle & (F.col("event_time") > timestamp_literal(since))
    )
    return sort_evenly(
        events.select("host", "event_time", "message"), F.desc("event_time")
    )


def failures_around_starts(
    telemetry: DataFrame, log: DataFrame, span_seconds: int = 600
) -> DataFrame:
    """Count failed queries just before and after each host startup, with the top exception code."""
    startup_keys = ["host", "event_time"]
    startup_logs = _get_server_messages(telemetry).filter(
        F.col("message").contains(STARTUP_KEYWORD)
    )
    startups = materialize_if_large(
        startup_logs.select(startup_keys).distinct(), "host-starts"
    )
    failures = log.filter(is_failure())
    code_counts = count_events_around(
        startups, failures, *startup_keys, "exception_code", span_seconds
    )
    failure_count = F.col("before") + F.col("after")
    frequency_sort_key = F.when(
        failure_count > 0, F.struct(-failure_count, "exception_code")
    )
    all_startups = code_counts.unionByName(startups, allowMissingColumns=True)
    return all_startups.groupBy("host", F.col("event_time").alias("started_at")).agg(
        F.zeroifnull(F.sum("before")).alias("errors_before"),
        F.zeroifnull(F.sum("after")).alias("errors_after"),
        F.min(frequency_sort_key)["exception_code"].alias("top_code"),
    )


def file_timings(queue_log: DataFrame) -> DataFrame:
    """Add processing time in seconds to the entries of any file queue log, newest first."""
    start_time = F.col("processing_start_time")
    end_time = F.col("processing_end_time")
    with_duration = queue_log.withColumn(
        "duration_s", F.unix_seconds(end_time) - F.unix_seconds(start_time)
    )
    return sort_evenly(with_duration, start_time.desc_nulls_last())


def ingested_files(telemetry: DataFrame) -> DataFrame:
    """Return the row count, status and duration of each file in the ingest log, newest first."""
    return file_timings(filter_by_kind(telemetry, "ingest_log").drop("event_time"))


def downtimes(telemetry: DataFrame) -> DataFrame:
    """For each host startup, report how the server last stopped and how long it was down.

    `ending` is 'shutdown', 'crash' if the startup follows another startup, or 'unknown' for the
    host's first event. A shutdown with the same timestamp as a startup is ordered before it.
    """
    message = F.col("message")
    is_startup = message.contains(STARTUP_KEYWORD)
    is_shutdown = message.contains(SHUTDOWN_KEYWORD)
    lifecycle_logs = _get_server_messages(telemetry).filter(is_startup | is_shutdown)
    events = lifecycle_logs.select(
        "host", "event_time", is_startup.alias("is_start")
    ).distinct()
    with_sequence = events.withColumn(
        "sequence", F.unix_micros("event_time") * 2 + F.col("is_start").cast("int")
    )
    event = F.struct("event_time", "is_start")
    with_previous = aggregate_preceding_rows(
        with_sequence, ["host"], "sequence", HOUR * 10**6, F.max, last=event
    )
    stopped_at = F.when(~F.col("last.is_start"), F.col("last.event_time"))
    stop_reason = F.when(F.col("last.is_start"), "crash").when(
        stopped_at.isNotNull(), "shutdown"
    )
    return with_previous.filter("is_start").select(
        "host",
        F.col("event_time").alias("started_at"),
        stop_reason.otherwise("unknown").alias("ending"),
        (F.unix_seconds("event_time") - F.unix_seconds(stopped_at)).alias("downtime_s"),
    )


def write_amplification(telemetry: DataFrame) -> DataFrame:
    """Compute inserted, merged and replicated bytes and the write amplification per table.

    A high `amplification` means that inserts are too small and merges account for most writes.
    """
    events = filter_by_kind(telemetry, "part_log").filter(
        F.col("event_type").isin(*WRITE_EVENTS)
    )
    table_keys = [null_to_empty(name).alias(name) for name in ("db_name", "table_name")]
    size = F.zeroifnull("size_in_bytes")
    byte_totals = [
        F.sum(F.when(F.col("event_type") == event_type, size).otherwise(0)).alias(name)
        for event_type, name in WRITE_EVENTS.items()
    ]
    ratio = F.try_divide(sum(map(F.col, WRITE_EVENTS.values())), "inserted_bytes")
    return (
        events.groupBy(table_keys).agg(*byte_totals).withColumn("amplification", ratio)
    )
