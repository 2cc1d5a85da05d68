"""Reports on query volume, latency and resource usage across the fleet over time."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import collapse_whitespace, contains_ignore_case
from logweir.functions.utc import (
    HOUR,
    MINUTE,
    to_utc,
    timestamp_literal,
    floor_timestamp,
)
from logweir.operators.quantiles import exact_quantiles, timing_quantile
from logweir.operators.running import aggregate_preceding_rows
from logweir.operators.sketches import approx_distinct_count
from logweir.operators.sparkbar import sparkbars
from logweir.operators.totals import with_total_group
from logweir.plans.scratch import materialize
from logweir.plans.sizing import materialize_if_large
from logweir.reports.log_rows import (
    BYTES_FROM_CACHE,
    BYTES_FROM_STORAGE,
    ROW_KEY,
    SERVICE_ACCOUNTS,
    timestamp_before,
    hour_start,
    is_terminal_event,
    is_failure,
    is_finished,
    is_finished_select,
    profile_counter,
)

# Maps each query kind in the hourly counts to its output column.
KIND_COLUMNS = {
    "Insert": "insert_rows",
    "AsyncInsertFlush": "async_insert_flush_rows",
    "Select": "select_rows",
    "KillQuery": "kill_query_rows",
    "System": "system_rows",
    "Create": "create_rows",
    "Show": "show_rows",
    "Drop": "drop_rows",
    "Backup": "backup_rows",
    "Alter": "alter_rows",
    "Describe": "describe_rows",
    "Delete": "delete_rows",
    "Explain": "explain_rows",
}

QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

SAMPLE_CHARACTERS = 100

_SLOT_SECONDS = 10 * MINUTE
_HOURLY_GROUP_KEYS = ["is_total", "hour_start"]
_QUERY_HASH_COLUMN = "normalized_query_hash"


def _get_user_selects(
    log: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Project the load metrics of finished SELECTs by non-internal users in the lookback period."""
    in_period = F.col("event_time").between(
        timestamp_before(as_of, lookback), timestamp_literal(as_of)
    )
    is_user_query = ~contains_ignore_case(F.col("user_name"), "internal")
    return log.filter(is_finished_select() & in_period & is_user_query).select(
        hour_start(),
        _QUERY_HASH_COLUMN,
        F.col("query_duration_ms").alias("duration"),
        F.col("memory_usage").alias("mem"),
        profile_counter("OSCPUVirtualTimeMicroseconds").alias("cpu"),
        profile_counter("OSCPUWaitMicroseconds").alias("cpu_wait"),
    )


def hourly_load(
    log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute hourly user SELECT counts and exact duration, memory, CPU and CPU wait quantiles.

    Rows are sorted by hour, followed by a grand total. The total's `qps` also divides by 3,600
    seconds, so it is the sum of the hourly rates rather than a true rate. The log is scanned once,
    and quantiles are computed from a materialized six-column projection.
    """
    projected = materialize(_get_user_selects(log, as_of, lookback), "user-selects")
    selects = with_total_group(projected, "hour_start")
    metrics = ["duration", "mem", "cpu", "cpu_wait"]
    counts = selects.groupBy(_HOURLY_GROUP_KEYS).agg(
        F.count_distinct(_QUERY_HASH_COLUMN).alias("unique_queries"),
        F.count("*").alias("query_count"),
        F.rint(F.count("*") / HOUR).cast("bigint").alias("qps"),
    )
    unpivoted = selects.select(
        *_HOURLY_GROUP_KEYS, F.posexplode(F.array(metrics)).alias("measure", "amount")
    )
    quantiles = exact_quantiles(
        unpivoted, [*_HOURLY_GROUP_KEYS, "measure"], "amount", QUANTILE_LEVELS
    )

    agg_exprs = [
        F.max(name).alias(name) for name in counts.columns[len(_HOURLY_GROUP_KEYS) :]
    ] + [
        F.expr(f"max(if(measure = {index}, `{stat}`, NULL)) AS {metric}_{stat}")
        for index, metric in enumerate(metrics)
        for stat in ("min", *QUANTILE_LEVELS, "max")
    ]
    combined = counts.unionByName(quantiles, allowMissingColumns=True)
    return (
        combined.groupBy(_HOURLY_GROUP_KEYS).agg(*agg_exprs).orderBy(_HOURLY_GROUP_KEYS)
    )


def hourly_load_approx(
    log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute hourly load in a single pass, using approximate quantiles and distinct counts."""
    quantile_exprs = [
        F.percentile_approx(metric, list(QUANTILE_LEVELS.values()), QUANTILE_ACCURACY)[
            index
        ]
        .cast("double")
        .alias(f"{metric}_{level}")
        for metric in ("duration", "mem")
        for index, level in enumerate(QUANTILE_LEVELS)
    ]
    by_hour = with_total_group(
        _get_user_selects(log, as_of, lookback), "hour_start"
    ).groupBy(_HOURLY_GROUP_KEYS)
    return by_hour.agg(
        F.count("*").alias("query_count"),
        approx_distinct_count(F.col(_QUERY_HASH_COLUMN)).alias("unique_queries"),
        *quantile_exprs,
    ).orderBy(_HOURLY_GROUP_KEYS)


def _in_time_slots(slot_starts: set[int]) -> Column:
    """Build a range predicate for the time slots that can be pushed down to the scan."""
    event_time = F.col("event_time")
    to_ts = lambda seconds: F.timestamp_seconds(F.lit(seconds))
    ranges = (
        (event_time >= to_ts(start)) & (event_time < to_ts(start + _SLOT_SECONDS))
        for start in sorted(slot_starts)
    )
    return reduce(or_, ranges, F.lit(False))


def latency_trends(
    log: DataFrame,
    as_of: datetime,
    days_back: int = 2,
    trivial_ms: float = 5,
    count: int = 100,
    width: int = 100,
    excluded_users: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Chart p90 latency and volume in 10-minute slots for the most frequent query patterns.

    Patterns with a median p90 of at most `trivial_ms` are excluded. Only the top `count` patterns
    get charts and a sample query from their last slot, keeping query text out of large shuffles.
    """
    start_date = to_utc(as_of).date() - timedelta(days=days_back)
    filtered = log.filter(
        (F.col("event_date") >= F.lit(start_date))
        & ~F.col("user_name").isin(list(excluded_users))
    )
    with_slot = filtered.withColumn(
        "slot", F.unix_seconds(floor_timestamp("event_time", _SLOT_SECONDS))
    )
    slot_stats = timing_quantile(
        with_slot, [_QUERY_HASH_COLUMN, "slot"], "query_duration_ms", 0.9
    )
    slot_stats = materialize_if_large(slot_stats, "latency-slots")
    # Each pattern has at most 144 slots per day, so the input to the median is bounded.
    pattern_stats = slot_stats.groupBy(_QUERY_HASH_COLUMN).agg(
        F.sum("row_total").alias("log_rows"),
        F.median("quantile").alias("median_p90"),
        F.max("slot").alias("last_slot"),
    )
    sort_order = [F.desc("log_rows"), F.asc(_QUERY_HASH_COLUMN)]
    non_trivial = pattern_stats.filter(F.col("median_p90") > trivial_ms)
    top_patterns_arrow = non_trivial.orderBy(sort_order).limit(count).toArrow()
    top_patterns = F.broadcast(
        log.sparkSession.createDataFrame(top_patterns_arrow, pattern_stats.schema)
    )

    bar_columns = {"latency_bar": "quantile", "count_bar": "row_total"}
    charts = sparkbars(
        slot_stats.join(top_patterns, _QUERY_HASH_COLUMN),
        [_QUERY_HASH_COLUMN],
        "slot",
        bar_columns,
        width,
    )
    last_slot_rows = with_slot.filter(
        _in_time_slots(set(top_patterns_arrow["last_slot"].to_pylist()))
    )
    last_runs = last_slot_rows.join(top_patterns, _QUERY_HASH_COLUMN).filter(
        F.col("slot") >= F.col("last_slot")
    )
    samples = last_runs.groupBy(top_patterns.columns).agg(
        collapse_whitespace(F.min("query_text"))
        .substr(1, SAMPLE_CHARACTERS)
        .alias("sample_text")
    )
    trends = samples.join(charts, _QUERY_HASH_COLUMN).orderBy(sort_order).limit(count)
    return trends.select(
        _QUERY_HASH_COLUMN, "log_rows", "median_p90", *bar_columns, "sample_text"
    )


def latency_changes(
    log: DataFrame,
    as_of: datetime,
    recent: timedelta = timedelta(days=1),
    baseline: timedelta = timedelta(days=7),
    excluded_users: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    """Compare each query pattern's recent p90 latency and rows read with the preceding baseline.

    Log rows are deduplicated. Runs are pre-aggregated by duration to limit skew, so the task for
    a hot key processes only its distinct durations.
    """
    event_time = F.col("event_time")
    duration = F.col("query_duration_ms")
    in_periods = event_time.between(
        timestamp_before(as_of, recent + baseline), timestamp_literal(as_of)
    )
    runs = log.filter(
        is_finished() & in_periods & ~F.col("user_name").isin(list(excluded_users))
    )
    runs = runs.select(
        *ROW_KEY, _QUERY_HASH_COLUMN, event_time, duration, "read_rows"
    ).distinct()
    periods = {
        "baseline": event_time < timestamp_before(as_of, recent),
        "recent": event_time >= timestamp_before(as_of, recent),
    }
    read_rows = F.col("read_rows").cast("decimal(28,0)")
    histogram = runs.groupBy(_QUERY_HASH_COLUMN, duration).agg(
        *(F.count_if(in_period).alias(name) for name, in_period in periods.items()),
        *(
            F.sum(F.when(in_period, read_rows)).alias(f"{name}_read")
            for name, in_period in periods.items()
        ),
    )
    pattern_window = Window.partitionBy(_QUERY_HASH_COLUMN)

    def compute_p90(period: str) -> Column:
        reaches_p90 = 10 * F.sum(period).over(
            pattern_window.orderBy(duration)
        ) >= 9 * F.sum(period).over(pattern_window)
        return F.min(F.when(reaches_p90 & (F.col(period) > 0), duration)).over(
            pattern_window
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.when(denominator > 0, numerator / denominator)

    with_p90 = histogram.withColumns(
        {f"{name}_p90": compute_p90(name) for name in periods}
    )
    comparable = with_p90.dropna(subset=["baseline_p90", "recent_p90"])
    avg_read_rows = {
        name: F.sum(f"{name}_read").cast("double") / F.sum(name) for name in periods
    }
    return comparable.groupBy(_QUERY_HASH_COLUMN).agg(
        *(F.sum(name).alias(f"{name}_runs") for name in periods),
        *(F.max(f"{name}_p90").alias(f"{name}_p90") for name in periods),
        safe_divide(F.max("recent_p90"), F.max("baseline_p90")).alias("slowdown"),
        F.sum((duration > F.col("baseline_p90")).cast("int") * F.col("recent")).alias(
            "slow_runs"
        ),
        safe_divide(avg_read_rows["recent"], avg_read_rows["baseline"]).alias(
            "read_growth"
        ),
    )


def kinds_per_hour(
    log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count log rows per hour and query kind. Start and end events are counted separately."""
    recent_log = log.filter(
        F.col("event_time").between(
            timestamp_before(as_of, lookback), timestamp_literal(as_of)
        )
    )
    count_exprs = [
        F.count_if(F.col("query_kind") == kind).alias(name)
        for kind, name in KIND_COLUMNS.items()
    ]
    return recent_log.groupBy(hour_start()).agg(*count_exprs).orderBy("hour_start")


def errors_per_hour(
    log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Count failures per hour and exception code."""
    failures = log.filter(
        is_failure() & (F.col("event_time") > timestamp_before(as_of, lookback))
    )
    counts = failures.groupBy(hour_start(), "exception_code").agg(
        F.count("*").alias("error_count")
    )
    return counts.orderBy("hour_start", "exception_code")


def insert_batch_sizes(
    log: DataFrame,
    query_id: str | None,
    as_of: datetime,
    id_lookback: timedelta = timedelta(hours=5),
    lookback: timedelta = timedelta(hours=10),
) -> DataFrame:
    """Report hourly log rows, failures and mean rows written for the text of a recent query ID."""
    event_time = F.col("event_time")
    id_matches = log.filter(
        (F.col("query_id") == F.lit(query_id))
        & (event_time > timestamp_before(as_of, id_lookback))
    )
    query_text = id_matches.agg(F.min("query_text")).scalar()
    runs = log.filter(
        (F.col("query_text") == query_text)
        & (event_time > timestamp_before(as_of, lookback))
    )
    written_rows = F.when(is_finished() & ~is_failure(), F.zeroifnull("written_rows"))
    hourly_stats = runs.groupBy(hour_start()).agg(
        F.count("*").alias("log_rows"),
        F.count_if(is_failure()).alias("failed_rows"),
        F.avg(written_rows).alias("avg_rows_per_insert"),
    )
    return hourly_stats.orderBy("hour_start")


def concurrency_peaks(log: DataFrame) -> DataFrame:
    """Compute peak query concurrency and peak memory usage per host and hour.

    Polling misses short spikes, so concurrency is reconstructed from each run's end time and
    duration. Log rows are deduplicated. Memory is the sum of the individual runs' peaks, so it is
    an upper bound.
    """
    runs = log.filter(is_terminal_event() & (F.col("query_duration_ms") > 0))
    distinct_runs = runs.select(
        *ROW_KEY, "query_duration_ms", "memory_usage"
    ).distinct()
    sign = F.col("sign")
    offset_from_end = F.when(sign == 1, F.col("query_duration_ms") * 1000).otherwise(0)
    endpoints = distinct_runs.withColumn("sign", F.explode(F.lit([1, -1])))
    # Emit a zero-delta event at each hour boundary a run crosses, so it counts in that hour too.
    hour_us = HOUR * 10**6
    end_us = F.unix_micros("event_time_microseconds")
    start_us = end_us - F.col("query_duration_ms") * 1000
    next_hour_us = start_us - F.pmod(start_us, hour_us) + hour_us
    hour_boundaries = F.when(
        (sign == 1) & (next_hour_us < end_us),
        F.sequence(next_hour_us, end_us - 1, F.lit(hour_us)),
    )
    timestamps = F.array_prepend(
        F.coalesce(hour_boundaries, F.array()), end_us - offset_from_end
    )
    events = endpoints.select("*", F.posexplode(timestamps).alias("place", "micros"))
    events = events.withColumn("sign", F.when(F.col("place") == 0, sign).otherwise(0))
    deltas = events.groupBy("host", "micros").agg(
        F.count_if(sign == 1).alias("starts"),
        F.sum(sign).alias("runs"),
        F.sum(sign * F.col("memory_usage")).alias("memory"),
    )
    sum_columns = {"runs_before": F.col("runs"), "memory_before": F.col("memory")}
    running_totals = aggregate_preceding_rows(
        deltas, ["host"], "micros", MINUTE * 10**6, F.sum, **sum_columns
    )
    non_idle = running_totals.filter(F.zeroifnull("runs_before") + F.col("runs") > 0)
    non_idle = non_idle.withColumn("event_time", F.timestamp_micros("micros"))
    return non_idle.groupBy("host", hour_start()).agg(
        F.sum("starts").alias("started_runs"),
        F.max(F.zeroifnull("runs_before") + F.col("runs")).alias("peak_runs"),
        F.max(F.zeroifnull("memory_before") + F.col("memory")).alias("peak_memory"),
    )


def cache_use(log: DataFrame) -> DataFrame:
    """Compute bytes read from disk cache and storage, and the cache hit ratio, per host and day."""
    by_host_day = log.filter(is_finished()).groupBy("host", "event_date")
    totals = by_host_day.agg(
        F.sum(profile_counter(BYTES_FROM_CACHE)).alias("cache_bytes"),
        F.sum(profile_counter(BYTES_FROM_STORAGE)).alias("storage_bytes"),
    )
    total_bytes = F.col("cache_bytes") + F.col("storage_bytes")
    return totals.withColumn("hit_ratio", F.try_divide("cache_bytes", total_bytes))
