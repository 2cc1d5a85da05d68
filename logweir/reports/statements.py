"""Cost and execution reports for individual queries and normalized query patterns."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.nested import join_array
from logweir.functions.readable import format_quantity, format_size
from logweir.functions.text import (
    contains_ignore_case,
    fingerprint,
    like_ignore_case,
    normalize_statement,
)
from logweir.functions.utc import to_utc
from logweir.operators.ranking import top_places
from logweir.plans.ranges import sort_evenly
from logweir.plans.skew import in_skewed_bucket
from logweir.reports.log_rows import (
    BYTES_FROM_CACHE,
    BYTES_FROM_STORAGE,
    MONITORING_ACCOUNT,
    ROW_KEY,
    timestamp_before,
    is_terminal_event,
    is_failure,
    is_finished,
    is_finished_select,
    profile_counter,
)

# Grouping key for the runs that belong to the same client query.
_STATEMENT = ("initial_query_id", "initial_query_start_time")


def _latest(runs: DataFrame, count: int) -> DataFrame:
    tiebreakers = [F.desc("event_time_microseconds"), "query_id", "host"]
    return top_places(runs, count, "initial_query_start_time", *tiebreakers)


def _duration_text() -> Column:
    return F.concat(F.col("query_duration_ms").cast("string"), F.lit(" ms")).alias(
        "query_duration"
    )


def get_latest_query_id(log: DataFrame) -> str | None:
    """Return the query ID of the latest log row, or None if the log is empty."""
    latest_row = (
        log.orderBy(F.desc("event_time_microseconds"), "query_id")
        .select("query_id")
        .first()
    )
    return latest_row and latest_row["query_id"]


def latest_scans(log: DataFrame, tables: Sequence[str], count: int = 2) -> DataFrame:
    """Return marks, rows and duration for the latest single-table SELECTs on any of `tables`."""
    table = F.get("table_names", 0)
    is_target_scan = (F.size("table_names") == 1) & table.isin(list(tables))
    scans = log.filter(is_finished_select() & is_target_scan)
    latest = _latest(scans, count).withColumn(
        "selected_rows", profile_counter("SelectedRows")
    )
    return latest.select(
        "place",
        "query_text",
        table.alias("table_name"),
        profile_counter("SelectedMarks").alias("selected_marks"),
        format_quantity("selected_rows").alias("selected_rows"),
        _duration_text(),
    )


def latest_memory_use(
    log: DataFrame, tables: Sequence[str], count: int = 3
) -> DataFrame:
    """Return duration and memory usage for the latest finished queries on any of `tables`."""
    runs = log.filter(
        is_finished() & F.arrays_overlap("table_names", F.lit(list(tables)))
    )
    return _latest(runs, count).select(
        "place",
        "query_id",
        "query_text",
        _duration_text(),
        format_size("memory_usage").alias("memory_text"),
    )


def memory_per_statement(
    log: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=1),
    excluded_user: str = MONITORING_ACCOUNT,
) -> DataFrame:
    """Count recent SELECTs and sum their memory per exact text and user, highest memory first."""
    is_recent = F.col("event_time") >= timestamp_before(as_of, lookback)
    selects = log.filter(
        is_finished_select() & is_recent & (F.col("user_name") != excluded_user)
    )
    group_keys = ["normalized_query_hash", "query_text", "user_name"]
    totals = selects.groupBy(group_keys).agg(
        F.count("*").alias("query_count"), F.sum("memory_usage").alias("memory_total")
    )
    return sort_evenly(totals, F.desc("memory_total"))


def runs_of_shape(log: DataFrame, shape_hash: int) -> DataFrame:
    """List a query pattern's finished runs with row, CPU wait and byte metrics, oldest first."""
    query_hash = F.lit(Decimal(shape_hash)).cast("decimal(20,0)")
    runs = log.filter(
        is_finished() & (F.col("normalized_query_hash") == query_hash)
    ).select(
        "query_id",
        "host",
        "event_time_microseconds",
        "read_rows",
        "read_bytes",
        "query_duration_ms",
        "result_rows",
        profile_counter("OSCPUWaitMicroseconds").alias("cpu_wait_us"),
        profile_counter(BYTES_FROM_CACHE).alias("read_from_cache"),
        profile_counter(BYTES_FROM_STORAGE).alias("read_from_storage"),
    )
    formatted_sizes = {
        name: format_size(name) for name in ("read_from_cache", "read_from_storage")
    }
    return sort_evenly(runs, "event_time_microseconds").withColumns(formatted_sizes)


def heaviest_rows(log: DataFrame, count: int = 10) -> DataFrame:
    """Return the top log rows by memory usage, with their user and system CPU time."""
    tiebreakers = [F.desc("event_time_microseconds"), "query_id", "host", "log_type"]
    return top_places(log, count, "memory_usage", *tiebreakers).select(
        "place",
        "log_type",
        "event_time",
        "initial_query_id",
        "normalized_query_hash",
        "memory_usage",
        format_size("memory_usage").alias("memory_text"),
        profile_counter("UserTimeMicroseconds").alias("user_cpu"),
        profile_counter("SystemTimeMicroseconds").alias("system_cpu"),
    )


def keyword_usage(
    log: DataFrame, keyword: str, as_of: datetime, count: int = 1000
) -> DataFrame:
    """Rank table lists by the number of finished SELECTs with `keyword` on the `as_of` UTC date."""
    is_today = F.col("event_date") == F.lit(to_utc(as_of).date())
    has_keyword = contains_ignore_case(F.col("query_text"), keyword)
    selects = log.filter(is_finished_select() & is_today & has_keyword)
    counts = selects.groupBy(join_array("table_names").alias("table_list")).agg(
        F.count("*").alias("query_count")
    )
    return counts.orderBy(F.desc("query_count"), "table_list").limit(count)


def projections_used(log: DataFrame, query_id: str | None) -> DataFrame:
    """Return all log rows for `query_id` with the projections the query used."""
    return log.filter(F.col("query_id") == F.lit(query_id)).select(
        "query_id",
        "host",
        "log_type",
        "query_text",
        join_array("projections").alias("projection_list"),
    )


def settings_used(log: DataFrame, text_pattern: str) -> DataFrame:
    """List settings of finished queries whose text matches an ASCII case-insensitive LIKE pattern.

    A query with no settings produces one row with a null name and value.
    """
    runs = log.filter(
        is_finished() & like_ignore_case(F.col("query_text"), text_pattern)
    )
    settings = F.explode_outer("query_settings").alias("setting_name", "setting_value")
    return runs.select("query_id", "host", "event_time_microseconds", settings)


def statement_shapes(log: DataFrame) -> DataFrame:
    """Count log rows per fingerprint, grouping queries that differ only in their literals.

    Rows are pre-aggregated by query text, so each distinct text is normalized only once.
    """
    text_counts = log.groupBy("query_text").count()
    patterns = text_counts.groupBy(
        normalize_statement(F.col("query_text")).alias("normalized_text")
    ).agg(F.sum("count").alias("log_rows"), F.count("*").alias("distinct_texts"))
    query_fingerprint = fingerprint(F.col("normalized_text")).alias("fingerprint")
    return patterns.select(
        "normalized_text", query_fingerprint, "log_rows", "distinct_texts"
    )


def _subtotals_per_run(runs: DataFrame) -> DataFrame:
    """Deduplicate runs, partitioned and sorted by client query to avoid a shuffle when summing."""
    tiebreakers = [
        name for name in runs.columns if name not in (*_STATEMENT, "host", "duration")
    ]
    host_window = Window.partitionBy(*_STATEMENT, "host").orderBy(
        F.desc("duration"), *tiebreakers
    )
    row_number = F.row_number().over(host_window)
    flagged_runs = runs.repartition(*_STATEMENT).withColumns(
        {
            "runs": F.lit(1),
            "is_first_of_host": row_number == 1,
            "failures": F.when(F.col("failed"), 1).otherwise(0),
            "longest_of_host": F.first("duration").over(host_window),
            # The window spec covers every column, so only exact duplicates share a rank.
            "is_copy": row_number > F.rank().over(host_window),
        }
    )
    return flagged_runs.filter(~F.col("is_copy"))


def _subtotals_per_host(runs: DataFrame) -> DataFrame:
    """Aggregate distinct runs per client query and host, in stages that spread out skewed keys."""
    by_host = runs.distinct().groupBy(*_STATEMENT, "host")
    return by_host.agg(
        F.count("*").alias("runs"),
        F.lit(True).alias("is_first_of_host"),
        F.count_if("failed").alias("failures"),
        F.max("duration").alias("longest_of_host"),
        F.sum("read_rows").alias("read_rows"),
        F.sum("memory_usage").alias("memory_usage"),
    )


def _statement_totals(subtotals: DataFrame) -> DataFrame:
    slowest = F.min(F.struct(F.bitwise_not("longest_of_host"), "host"))
    return subtotals.groupBy(*_STATEMENT).agg(
        F.sum("runs").alias("run_count"),
        F.count_if("is_first_of_host").alias("host_count"),
        F.sum("failures").alias("failed_runs"),
        F.sum("read_rows").alias("read_rows_total"),
        F.sum("memory_usage").alias("memory_total"),
        F.max("longest_of_host").alias("max_duration_ms"),
        slowest["host"].alias("slowest_host"),
    )


def fan_out_costs(log: DataFrame) -> DataFrame:
    """Report total resource usage and the slowest host for each query that ran on multiple hosts.

    Log rows are deduplicated. Partial aggregation barely reduces queries with few runs, so runs
    are shuffled once, by client query. Only runs in skewed buckets, detected by a separate pass
    over the keys, are pre-aggregated per host.
    """
    duration = F.col("query_duration_ms").alias("duration")
    metrics = ["read_rows", "memory_usage", duration, is_failure().alias("failed")]
    runs = log.filter(is_terminal_event()).select(*ROW_KEY, *_STATEMENT, *metrics)
    is_skewed = in_skewed_bucket(runs, *_STATEMENT)
    non_skewed_totals = _statement_totals(_subtotals_per_run(runs.filter(~is_skewed)))
    skewed_totals = _statement_totals(_subtotals_per_host(runs.filter(is_skewed)))
    return non_skewed_totals.union(skewed_totals).filter(F.col("host_count") >= 2)


def lost_runs(
    log: DataFrame, as_of: datetime, patience: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find runs started at least `patience` before `as_of` with no end event, e.g. after a crash.

    Clients reuse query IDs, so runs are keyed by query ID, host and initial query start time.
    """
    runs = log.groupBy("query_id", "host", "initial_query_start_time").agg(
        F.min("event_time_microseconds").alias("started_at"),
        F.min("normalized_query_hash").alias("normalized_query_hash"),
        F.bool_or(is_terminal_event()).alias("has_ended"),
    )
    is_overdue = F.col("started_at") <= timestamp_before(as_of, patience)
    return runs.filter(is_overdue & ~F.col("has_ended")).drop("has_ended")
